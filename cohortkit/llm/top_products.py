"""Exact search for the largest inner products, pruned by vector length.

Candidates are grouped into buckets of similar length.  A query first meets the
longest vectors; its k-th best score there is a bound that every later result
has to reach.  For a bucket, that bound and the lengths give the least cosine a
candidate needs.  Above 1, the bucket is skipped.  If it is high, few candidates
are near enough to the query in its largest coordinates, and only these are
multiplied.  Else the bucket's vectors that are long enough are all multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.row_maps import fields, map_rows
from cohortkit.session import fresh_folder

BUCKET_ROWS = 4096
QUERY_ROWS = 1024
FIRST_ROWS = 1024
NO_ID = 2**63 - 1
# Least cosine from which a bucket is pruned by coordinates, and how many of these are looked at.
STEEP_COSINE = 0.8
COORDINATES = 3


def near_in_coordinates(units: np.ndarray, query: np.ndarray, cosine: float) -> np.ndarray:
    """Rows of ``units`` that may reach ``cosine`` with the unit vector ``query``, judged by its largest coordinates.

    Of two unit vectors at that cosine, a coordinate ``x`` of one allows the
    other ``x * cosine`` give or take ``sqrt((1 - x^2) * (1 - cosine^2))``.
    """
    near = np.arange(len(units))
    for axis in np.argsort(-np.abs(query))[:COORDINATES]:
        x, slack = query[axis], np.sqrt(max(0.0, (1 - query[axis] ** 2) * (1 - cosine**2))) + 1e-9
        values = units[near, axis] * np.sign(x)
        # A cosine above the least one moves the allowed middle outwards, so only the lower side is certain.
        near = near[values >= abs(x) * cosine - slack]
    return near


def best_of(scores: np.ndarray, ids: np.ndarray, k: int, bound: float) -> np.ndarray:
    """Positions of the ``k`` highest scores from ``bound`` on, equal ones by smaller id."""
    if len(scores) > k:
        bound = max(bound, np.partition(scores, len(scores) - k)[len(scores) - k])
    found = np.flatnonzero(scores >= bound)
    return found[np.lexsort((ids[found], -scores[found]))[:k]]


def block_products(
    bucket: np.ndarray, bucket_lengths: np.ndarray, queries: np.ndarray, query_lengths: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query that the bucket can serve: its position, the rows looked at, and their inner products.

    The bucket's rows are sorted by falling length.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        least_lengths = np.where(bounds > 0, bounds / query_lengths, 0.0) * (1 - 1e-9)
        cosines = np.where(bounds > 0, least_lengths / bucket_lengths[0], 0.0)
    long_enough = np.searchsorted(-bucket_lengths, -least_lengths, "right")
    steep = (cosines >= STEEP_COSINE) & (cosines <= 1)
    if steep.any():
        units = bucket / np.maximum(bucket_lengths, 1e-300)[:, None]
        for q in np.flatnonzero(steep):
            rows = near_in_coordinates(units[: long_enough[q]], queries[q] / query_lengths[q], cosines[q])
            yield q, rows, bucket[rows] @ queries[q]
    flat = np.flatnonzero(cosines < STEEP_COSINE)
    if len(flat):
        reach = int(long_enough[flat].max())
        products = queries[flat] @ bucket[:reach].T
        for q, scores in zip(flat, products):
            rows = np.arange(long_enough[q])
            yield q, rows, scores[: len(rows)]


def matrix(vectors: bytes, width: int) -> np.ndarray:
    return np.frombuffer(vectors, np.float64).reshape(-1, width)


def pack_blocks(rows: Iterator[tuple], size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Gather rows (width, row, id, vector) into blocks of one width: width, rows, ids and vectors."""
    held: list[tuple] = []

    def block() -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        width, numbers, ids, vectors = zip(*held)
        return width[0], np.array(numbers, np.int64), np.array(ids, np.int64), np.array(vectors, np.float64)

    for row in rows:
        if held and (len(held) == size or row[0] != held[0][0]):
            yield block()
            held = []
        held.append(row)
    if held:
        yield block()


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner products for each row where ``is_query`` holds, itself excluded.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``
    (double, exact while whole numbers stay below 2^53).  Equal scores are
    ranked by smaller id, a null id last.  A query with fewer than ``k`` other
    rows gets all of them.

    Vectors that are null, empty, or hold a null, infinite or undefined
    component take no part.  Vectors meet only those of as many components.
    Rows that repeat an id are rows of their own, as queries and as results.
    An empty table gives none.  Ids are whole numbers.  The vectors are written
    to the shared work folder once, so that their row numbers are fixed.
    """
    spark, folder = vectors.sparkSession, fresh_folder(vectors.sparkSession, "vectors")
    values = F.col(vector_column).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors.where(finite & (F.size(values) > 0)).select(
        F.size(values).alias("width"),
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
        values.alias("vector"),
        F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)).alias("length"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    ).write.parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")
    columns = ["width", "row", "id", "vector"]
    # A fixed number of the longest vectors gives every query its first bound.
    longest = list(pack_blocks(iter(stored.orderBy(F.desc("length"), "row").select(columns).limit(FIRST_ROWS).collect()), FIRST_ROWS))
    shards = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = ["width", F.desc("length"), F.xxhash64("row")]

    def buckets(rows: Iterator[tuple]) -> Iterator[tuple]:
        shard = TaskContext.get().partitionId()
        for width, numbers, ids, block in pack_blocks(rows, BUCKET_ROWS):
            lengths = np.linalg.norm(block, axis=1)
            falling = np.argsort(-lengths, kind="stable")
            parts = (numbers[falling], ids[falling], block[falling])
            yield width, shard, float(lengths.max()), *(part.tobytes() for part in parts)

    def queries(rows: Iterator[tuple]) -> Iterator[tuple]:
        for width, numbers, ids, block in pack_blocks(rows, QUERY_ROWS):
            bounds = np.full(len(block), -np.inf)
            for first_width, first_rows, _, first in longest:
                if first_width == width and len(first) > k:
                    products = np.where(numbers[:, None] == first_rows, -np.inf, block @ first.T)
                    # The same product may be rounded otherwise in a matrix of another shape.
                    rounding = 4 * width * np.finfo(float).eps * np.linalg.norm(first, axis=1).max()
                    least_score = np.partition(products, -k, axis=1)[:, -k] - rounding * np.linalg.norm(block, axis=1)
                    bounds = np.maximum(bounds, least_score)
            with np.errstate(divide="ignore", invalid="ignore"):
                least = np.where(bounds > 0, bounds / np.linalg.norm(block, axis=1), 0.0) * (1 - 1e-9)
            for shard, reach in reaches.get(width, []):
                at = np.flatnonzero(least <= reach)
                if len(at):
                    yield width, shard, float(least[at].min()), *(part[at].tobytes() for part in (numbers, ids, block, bounds))

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        for width, row_bytes, id_bytes, vector_bytes, q_rows, q_ids, q_vectors, q_bounds in rows:
            numbers, ids = np.frombuffer(row_bytes, np.int64), np.frombuffer(id_bytes, np.int64)
            own, own_ids = np.frombuffer(q_rows, np.int64), np.frombuffer(q_ids, np.int64)
            bucket, block, bounds = matrix(vector_bytes, width), matrix(q_vectors, width), np.frombuffer(q_bounds)
            lengths = [np.linalg.norm(of, axis=1) for of in (bucket, block)]
            for q, at, scores in block_products(bucket, lengths[0], block, lengths[1], bounds):
                other = numbers[at] != own[q]
                at, scores = at[other], scores[other]
                chosen = best_of(scores, ids[at], k, bounds[q])
                found = at[chosen]
                for score, number, key in zip(scores[chosen].tolist(), numbers[found].tolist(), ids[found].tolist()):
                    yield int(own[q]), int(own_ids[q]), score, key, number

    whole, real, data = T.LongType(), T.DoubleType(), T.BinaryType()
    map_rows(
        stored.repartitionByRange(shards, *order).sortWithinPartitions(*order).select(columns),
        buckets,
        fields(("width", whole), ("shard", whole), ("longest", real), ("rows", data), ("ids", data), ("vectors", data)),
    ).write.parquet(f"{folder}/buckets")
    packed = spark.read.parquet(f"{folder}/buckets")
    # Queries are sent only to the shards, at most one for each task, whose longest vector can reach their bound.
    reaches: dict[int, list[tuple[int, float]]] = {}
    for width, shard, reach in packed.groupBy("width", "shard").agg(F.max("longest")).collect():
        reaches.setdefault(width, []).append((shard, reach))
    asked = map_rows(
        stored.where("is_query").repartitionByRange(*order).sortWithinPartitions(*order).select(columns),
        queries,
        fields(("width", whole), ("shard", whole), ("least", real), ("q_rows", data), ("q_ids", data), ("q_vectors", data), ("q_bounds", data)),
    )
    meetings = packed.join(asked, ["width", "shard"]).where("longest >= least")
    found = map_rows(
        meetings.select("width", "rows", "ids", "vectors", "q_rows", "q_ids", "q_vectors", "q_bounds"),
        search,
        fields(("query", whole), ("query_id", whole), ("score", real), ("id", whole), ("row", whole)),
    )
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        F.nullif("query_id", F.lit(NO_ID)).alias("query_id"),
        "rank",
        F.nullif("id", F.lit(NO_ID)).alias(id_column),
        "score",
    )
