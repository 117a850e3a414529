"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

The angle between two vectors is at least the difference and at most the sum of
their angles to any third direction.  Every vector's angles to a few reference
directions are stored, so each anchor and vector have an interval for the cosine
between them, and with their lengths one for their inner product.  Intervals of
whole ranges of vectors decide which ranges an anchor is sent to, and intervals
of single vectors which products are worked out there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.row_maps import fields, map_rows
from cohortkit.session import fresh_folder

REFERENCES = 8
SAMPLE_ROWS = 1000  # rows that the reference directions are picked from; any directions give right results
BUCKET_ROWS = 4096
ANCHOR_ROWS = 256
MOST_RANGES = 1024
NO_ID = 2**63 - 1
# Angles are stored in single precision; intervals are widened by more than it can be wrong.
ANGLE_ERROR = 1e-5
WHOLE, REAL, DATA = T.LongType(), T.DoubleType(), T.BinaryType()


def pack(block: np.ndarray) -> bytes:
    """Whole numbers in four bytes each if they fit, else in eight."""
    return block.astype("<i4" if np.abs(block).max(initial=0) < 2**31 else "<f8").tobytes()


def unpack(data: bytes, rows: int, width: int) -> np.ndarray:
    return np.frombuffer(data, "<i4" if len(data) == 4 * rows * width else "<f8").reshape(rows, width).astype(float)


def pick_references(sample: np.ndarray) -> np.ndarray:
    """Unit vectors far apart from each other: each next one is the row least like those picked before."""
    lengths = np.linalg.norm(sample, axis=1)
    units = sample[lengths > 0] / lengths[lengths > 0, None]
    if not len(units):
        return np.eye(1, sample.shape[1])
    chosen = [units[0]]
    while len(chosen) < min(REFERENCES, len(units)):
        chosen.append(units[np.argmin((units @ np.array(chosen).T).max(axis=1))])
    return np.array(chosen)


@dataclass
class Cone:
    """Vectors given by intervals: their angles to the references (last axis) and their lengths."""

    least_angles: np.ndarray
    most_angles: np.ndarray
    least_length: np.ndarray
    most_length: np.ndarray

    @classmethod
    def around(cls, angles: np.ndarray, lengths: np.ndarray) -> Cone:
        return cls(angles.min(axis=0), angles.max(axis=0), lengths.min(), lengths.max())


def score_bounds(angles: np.ndarray, lengths: np.ndarray, cone: Cone) -> tuple[np.ndarray, np.ndarray]:
    """The least and the highest inner product that vectors may have with those of a cone."""
    apart = np.maximum(cone.least_angles - angles, angles - cone.most_angles).max(axis=-1) - ANGLE_ERROR
    around = np.minimum(angles + cone.most_angles, 2 * np.pi - angles - cone.least_angles).min(axis=-1) + ANGLE_ERROR
    highest, least = np.cos(np.maximum(apart, 0)), np.cos(np.minimum(around, np.pi))
    margin = 1e-9 * lengths * cone.most_length
    return (
        lengths * np.where(least < 0, cone.most_length, cone.least_length) * least - margin,
        lengths * np.where(highest > 0, cone.most_length, cone.least_length) * highest + margin,
    )


@dataclass
class Rows:
    """Vectors of one width with their row numbers, ids, labels, lengths and angles to the references."""

    numbers: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    lengths: np.ndarray
    angles: np.ndarray
    vectors: np.ndarray

    def to_columns(self) -> tuple[int, bytes, ...]:
        whole = np.stack([self.numbers, self.ids, self.labels]).tobytes()
        return self.vectors.shape[1], whole, self.lengths.tobytes(), self.angles.tobytes(), pack(self.vectors)

    @classmethod
    def from_columns(cls, width: int, whole: bytes, lengths: bytes, angles: bytes, vectors: bytes) -> Rows:
        numbers = np.frombuffer(whole, np.int64).reshape(3, -1)
        n = numbers.shape[1]
        measured = np.frombuffer(angles, np.float32).reshape(n, -1).astype(float)
        return cls(*numbers, np.frombuffer(lengths), measured, unpack(vectors, n, width))

    def take(self, at: np.ndarray) -> Rows:
        return Rows(*(part[at] for part in vars(self).values()))


PACKED = (("width", WHOLE), ("whole", DATA), ("lengths", DATA), ("angles", DATA), ("vectors", DATA))
SINGLE = ["width", "row", "id", "label", "length", "angles", "vector"]


def gather(rows: Iterator[tuple], size: int) -> Iterator[tuple[Rows, list[tuple]]]:
    """Blocks of up to ``size`` rows of one width, with what each row has beyond the columns in ``SINGLE``."""
    held: list[tuple] = []

    def block() -> tuple[Rows, list[tuple]]:
        width, numbers, ids, labels, lengths, angles, vectors, *_ = zip(*held)
        measured = np.array([np.frombuffer(a, np.float32) for a in angles])
        values = np.concatenate([unpack(v, 1, width[0]) for v in vectors])
        whole = (np.array(part, np.int64) for part in (numbers, ids, labels))
        return Rows(*whole, np.array(lengths), measured, values), [row[len(SINGLE) :] for row in held]

    for row in rows:
        if held and (len(held) == size or row[0] != held[0][0]):
            yield block()
            held = []
        held.append(row)
    if held:
        yield block()


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, equal ones by smaller id."""
    if len(scores) > k:
        enough = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return enough[np.lexsort((ids[enough], -scores[enough]))[:k]]
    return np.lexsort((ids, -scores))


def best_of_label(anchors: Rows, q: int, others: Rows, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scoring rows of the anchor's label: positions and scores."""
    same = np.flatnonzero((others.labels == anchors.labels[q]) & (others.numbers != anchors.numbers[q]))
    if len(same) > 4 * k:
        cone = Cone(others.angles[same], others.angles[same], others.lengths[same], others.lengths[same])
        highest = score_bounds(anchors.angles[q], anchors.lengths[q], cone)[1]
        first = np.argpartition(-highest, k - 1)[:k]
        # The scores of the most promising rows are the bar for all others.
        same = same[highest >= (others.vectors[same[first]] @ anchors.vectors[q]).min()]
    scores = others.vectors[same] @ anchors.vectors[q]
    chosen = best(scores, others.ids[same], k)
    return same[chosen], scores[chosen]


def within_windows(
    anchors: Rows, q: int, windows: np.ndarray, others: Rows, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of the anchor's score windows: its number, and the ``k`` highest rows of other labels within it."""
    cone = Cone(others.angles, others.angles, others.lengths, others.lengths)
    least, highest = score_bounds(anchors.angles[q], anchors.lengths[q], cone)
    overlaps = (highest[:, None] >= windows[:, 0]) & (least[:, None] <= windows[:, 1])
    rows = np.flatnonzero(overlaps.any(axis=1) & (others.labels != anchors.labels[q]))
    scores = others.vectors[rows] @ anchors.vectors[q]
    for number, (low, high) in enumerate(windows):
        inside = np.flatnonzero((scores >= low) & (scores <= high))
        chosen = inside[best(scores[inside], others.ids[rows[inside]], k)]
        yield number, rows[chosen], scores[chosen]


def measured_vectors(vectors: DataFrame, is_anchor: Column, id_column: str, label_column: str, vector_column: str) -> DataFrame:
    """Usable vectors, one a row, with their angles to the reference directions, written to the shared work folder."""
    spark, folder = vectors.sparkSession, fresh_folder(vectors.sparkSession, "measured")
    values = F.col(vector_column).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(finite & (F.size(values) > 0) & F.col(label_column).isNotNull()).select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.xxhash64(label_column).alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), values.alias("vector"),
    )
    samples: dict[int, list] = {}
    for (vector,) in usable.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE_ROWS).collect():
        samples.setdefault(len(vector), []).append(vector)
    references = {width: pick_references(np.array(sample)) for width, sample in samples.items()}

    def measure(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, label, anchor, values in rows:
            vector = np.array(values)
            length = float(np.linalg.norm(vector))
            directions = references.get(len(vector), np.eye(1, len(vector)))
            angles = np.arccos(np.clip(directions @ vector / (length or 1.0), -1, 1))
            nearest = int(angles.argmin())
            yield (len(vector), key, label, anchor, length, nearest, float(angles[nearest]), angles.astype(np.float32).tobytes(), pack(vector))

    schema = fields(("width", WHOLE), ("id", WHOLE), ("label", WHOLE), ("is_anchor", T.BooleanType()), ("length", REAL),
                    ("nearest", WHOLE), ("angle", REAL), ("angles", DATA), ("vector", DATA))
    map_rows(usable, measure, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
) -> DataFrame:
    """Hard negatives for every row where ``is_anchor`` holds and each of its positives.

    Scores are inner products with the anchor; equal scores rank by smaller id,
    a null id last.  Positives are the highest scoring other rows of the
    anchor's label.  Negatives of a positive are the highest scoring rows of
    other labels between ``least_percent`` and ``most_percent`` of its score; a
    positive with a score below 0 has none.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score`` (long).

    Components are whole numbers; scores are exact below 2^53.  Rows with a null
    label, and vectors that are null, empty, or hold a null, infinite or
    undefined component take no part.  Vectors meet only those of as many
    components.  Rows that repeat an id are rows of their own.  Anchors without
    positives or negatives have no rows in the result.  An empty table gives
    none.
    """
    spark, folder = vectors.sparkSession, fresh_folder(vectors.sparkSession, "negatives")
    measured = measured_vectors(vectors, is_anchor, id_column, label_column, vector_column)
    n_ranges = min(MOST_RANGES, max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    order = ["width", "label", "nearest", "angle", "row"]

    def to_buckets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block, _ in gather(rows, BUCKET_ROWS):
            yield TaskContext.get().partitionId(), *block.to_columns()

    sorted_rows = measured.repartitionByRange(n_ranges, *order).sortWithinPartitions(*order).select(SINGLE)
    map_rows(sorted_rows, to_buckets, fields(("range", WHOLE), *PACKED)).write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")

    def outline(rows: Iterator[tuple]) -> Iterator[tuple]:
        for part, width, whole, lengths, angles in rows:
            numbers, length = np.frombuffer(whole, np.int64).reshape(3, -1), np.frombuffer(lengths)
            cone = Cone.around(np.frombuffer(angles, np.float32).reshape(len(length), -1).astype(float), length)
            labels = numbers[2]
            yield (part, width, int(labels.min()), int(labels.max()), cone.least_angles.tolist(), cone.most_angles.tolist(),
                   float(cone.least_length), float(cone.most_length))

    reals = T.ArrayType(REAL)
    outlines = map_rows(buckets.select("range", "width", "whole", "lengths", "angles"), outline, fields(
        ("range", WHOLE), ("width", WHOLE), ("first", WHOLE), ("last", WHOLE), ("low", reals), ("high", reals),
        ("shortest", REAL), ("longest", REAL)))
    angle = F.posexplode(F.arrays_zip("low", "high")).alias("reference", "angle")
    per_angle = outlines.select("range", "width", "first", "last", "shortest", "longest", angle).groupBy(
        "range", "width", "reference").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("angle.low").alias("low"),
        F.max("angle.high").alias("high"), F.min("shortest").alias("shortest"), F.max("longest").alias("longest"))
    # At most MOST_RANGES ranges for each width, with REFERENCES rows each.
    ranges: dict[tuple[int, int], list] = {}
    for row in per_angle.orderBy("range", "width", "reference").collect():
        ranges.setdefault((row["range"], row["width"]), []).append(row)
    outlined = [
        (part, width, rows[0]["first"], rows[0]["last"],
         Cone(np.array([r["low"] for r in rows]), np.array([r["high"] for r in rows]), rows[0]["shortest"], rows[0]["longest"]))
        for (part, width), rows in ranges.items()
    ]

    def ask_for_positives(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block, _ in gather(rows, ANCHOR_ROWS):
            for part, width, first, last, _ in outlined:
                at = np.flatnonzero((block.labels >= first) & (block.labels <= last))
                if width == block.vectors.shape[1] and len(at):
                    yield part, *block.take(at).to_columns()

    def find_positives(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            anchors, others = Rows.from_columns(*row[:5]), Rows.from_columns(*row[5:])
            for q in range(len(anchors.numbers)):
                at, scores = best_of_label(anchors, q, others, positives)
                for i, score in zip(at, scores.tolist()):
                    yield int(anchors.numbers[q]), int(score), int(others.ids[i]), int(others.numbers[i])

    names = [name for name, _ in PACKED]

    def meet(asked: DataFrame, *extra: str) -> DataFrame:
        others = buckets.select("range", "width", *[F.col(name).alias(f"other_{name}") for name in names])
        return asked.join(others, ["range", "width"]).select(*names, *[f"other_{name}" for name in names], *extra)

    anchor_rows = measured.where("is_anchor").select(SINGLE)
    asked = map_rows(anchor_rows.repartition("label", "row").sortWithinPartitions("width"), ask_for_positives, fields(("range", WHOLE), *PACKED))
    by_score = [F.desc("score"), "id", "other"]
    near = map_rows(meet(asked), find_positives, fields(("row", WHOLE), ("score", WHOLE), ("id", WHOLE), ("other", WHOLE)))
    place = F.row_number().over(Window.partitionBy("row").orderBy(*by_score))
    found = near.withColumn("place", place).where(F.col("place") <= positives)
    found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("positives")).write.parquet(
        f"{folder}/positives"
    )

    def windows_of(positives: list) -> np.ndarray:
        scores = np.array([p["score"] for p in positives], np.int64)
        return np.stack([-(-least_percent * scores // 100), most_percent * scores // 100], axis=1)

    def ask_for_negatives(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block, extra in gather(rows, ANCHOR_ROWS):
            known = [found for (found,) in extra]
            windows = [windows_of(found) for found in known]
            low, high = (np.array([pick(w[:, side]) for w in windows]) for side, pick in enumerate((np.min, np.max)))
            for part, width, first, last, cone in outlined:
                if width == block.vectors.shape[1]:
                    least, highest = score_bounds(block.angles, block.lengths, cone)
                    only_own = (block.labels == first) & (block.labels == last)
                    at = np.flatnonzero((highest >= low) & (least <= high) & ~only_own)
                    if len(at):
                        yield part, *block.take(at).to_columns(), [known[i] for i in at]

    def find_negatives(rows: Iterator[tuple]) -> Iterator[tuple]:
        for row in rows:
            anchors, others = Rows.from_columns(*row[:5]), Rows.from_columns(*row[5:10])
            for q, known in enumerate(row[10]):
                for number, at, scores in within_windows(anchors, q, windows_of(known), others, negatives):
                    positive = known[number]
                    for i, score in zip(at, scores.tolist()):
                        yield (int(anchors.numbers[q]), int(anchors.ids[q]), positive["place"], positive["id"],
                               positive["score"], int(score), int(others.ids[i]), int(others.numbers[i]))

    stored = spark.read.parquet(f"{folder}/positives")
    with_positives = anchor_rows.join(stored, "row").select(*SINGLE, "positives").sortWithinPartitions("width")
    known_type = T.ArrayType(stored.schema["positives"].dataType)
    asked = map_rows(with_positives, ask_for_negatives, fields(("range", WHOLE), *PACKED, ("known", known_type)))
    near = map_rows(meet(asked, "known"), find_negatives, fields(
        ("row", WHOLE), ("anchor_id", WHOLE), ("place", WHOLE), ("positive_id", WHOLE), ("positive_score", WHOLE),
        ("score", WHOLE), ("id", WHOLE), ("other", WHOLE)))
    rank = F.row_number().over(Window.partitionBy("row", "place").orderBy(*by_score))
    return near.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        F.nullif("anchor_id", F.lit(NO_ID)).alias("anchor_id"),
        F.nullif("positive_id", F.lit(NO_ID)).alias("positive_id"),
        "rank",
        F.nullif("id", F.lit(NO_ID)).alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
