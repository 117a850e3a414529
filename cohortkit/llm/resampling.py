"""Draw the documents of a corpus that are most like a target, by importance resampling over hashed n-grams.

Each document and each target text is a bag of n-grams: all runs of one to
``longest`` consecutive words, hashed into buckets by CRC-32.  A bucket's gain
is the logarithm of how much more often the target uses it than the corpus.  A
document's weight is the sum of its n-grams' gains.  Random noise on top (the
Gumbel trick) makes the highest scores a draw without replacement, in which a
document's chance grows with the exponential of its weight.

No n-gram is ever cut out or hashed by itself.  A text, its words joined by one
space, is scanned once, and the running CRC is kept at every word's two ends.
The CRC of any run of words follows from the two at its ends: shifting the first
by the run's length and adding the second cancels all that lies before the run.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.row_maps import fields, map_rows
from cohortkit.session import fresh_folder

CRC_POLYNOMIAL = 0xEDB88320
# ASCII digits, letters (lower-cased) and all bytes beyond ASCII belong to words; the rest separates them.
NORMALISED = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def shift_tables() -> np.ndarray:
    """For each k, what 2^k zero bytes make of a CRC: a table for each of its four bytes (32 x 4 x 256)."""

    def apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
        return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]

    one_byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one_byte = np.where(one_byte & 1, one_byte >> 1 ^ np.uint32(CRC_POLYNOMIAL), one_byte >> 1)
    values = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    tables = [one_byte[values & 255] ^ values >> 8]
    while len(tables) < 32:
        tables.append(apply(tables[-1], tables[-1]))
    return np.array(tables)


SHIFTS = shift_tables()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC as it would be after so many zero bytes more."""
    crcs = crcs.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        rows = np.flatnonzero(lengths >> k & 1)
        crc, table = crcs[rows], SHIFTS[k]
        crcs[rows] = table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]
    return crcs


def ngram_crcs(text: str | None, longest: int) -> tuple[int, np.ndarray]:
    """How many words a text has, and the CRC-32 of each of its runs of one to ``longest`` words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(NORMALISED).split()
    starts, ends, crc = [], [], 0
    for word in words:
        starts.append(crc)
        crc = zlib.crc32(word, crc)
        ends.append(crc)
        crc = zlib.crc32(b" ", crc)
    start_crcs, end_crcs = np.array(starts, np.uint32), np.array(ends, np.uint32)
    end_at = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    start_at = np.concatenate([[0], end_at[:-1] + 1])[: len(words)]
    runs = [
        end_crcs[n - 1 :] ^ shifted(start_crcs[: len(words) - n + 1], end_at[n - 1 :] - start_at[: len(words) - n + 1])
        for n in range(1, min(longest, len(words)) + 1)
    ]
    return len(words), np.concatenate(runs) if runs else start_crcs


def hash_ngrams(docs: DataFrame, buckets: int, longest: int) -> DataFrame:
    """``id``, ``words`` and the bucket of every n-gram (``grams``) for rows of an id and a text."""
    width = np.min_scalar_type(buckets - 1)

    def convert(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            words, crcs = ngram_crcs(text, longest)
            yield key, words, (crcs % np.uint32(buckets)).astype(width).tobytes()

    return map_rows(
        docs, convert, fields(("id", docs.schema[0].dataType), ("words", T.LongType()), ("grams", T.BinaryType()))
    )


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams lie in each bucket; every task adds up its own first."""
    width = np.min_scalar_type(buckets - 1)

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        total = np.zeros(buckets, np.int64)
        for (grams,) in rows:
            total += np.bincount(np.frombuffer(grams, width), minlength=buckets)
        yield from ((int(bucket), int(total[bucket])) for bucket in np.flatnonzero(total))

    per_task = map_rows(hashed.select("grams"), count, fields(("bucket", T.LongType()), ("n", T.LongType())))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in per_task.groupBy("bucket").agg(F.sum("n")).collect():  # one row per bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in the target over that in the corpus, rounded down."""
    buckets = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def number_in_order(spark: SparkSession, rows: DataFrame, order: list, folder: str) -> DataFrame:
    """``rows`` with ``place``, their number from 1 in ``order``.

    Each task sorts a range of the rows and numbers them; the numbers of rows in
    the ranges before are added after the sorted rows are written.
    """
    position = F.monotonically_increasing_id()
    part, within = F.shiftright(position, 33), position.bitwiseAND((1 << 33) - 1)
    ranges = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumns(
        {"part": part, "within": within}
    ).write.parquet(f"{folder}/sorted")
    ordered = spark.read.parquet(f"{folder}/sorted")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    sizes = ordered.groupBy("part").agg(F.count("*").alias("n"))
    sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).write.parquet(f"{folder}/before")
    placed = ordered.join(spark.read.parquet(f"{folder}/before"), "part")
    return placed.withColumn("place", F.col("before") + F.col("within") + 1).drop("part", "within", "before")


def resample_towards(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those most like the texts of ``target``.

    Returns a row per document: the id column, ``n_features`` (its n-grams,
    repeats included), ``weight`` (their gains in thousandths, added up),
    ``score`` (weight and noise) and ``rank``, from 1 for the highest score, null
    for documents not drawn.  The noise depends on ``seed`` and the id only, so
    the same documents give the same draw.  Equal scores rank by smaller id, a
    null id last.

    A null or empty text has no n-grams and weight 0.  Repeated rows are drawn
    one by one.  With an empty target all weights come from the corpus alone.
    An empty table gives none.  ``docs`` may have any other columns.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "resampling")
    hash_ngrams(docs.select(id_column, text_column), buckets, longest).write.parquet(f"{folder}/grams")
    hashed = spark.read.parquet(f"{folder}/grams")
    wanted = hash_ngrams(target.select(F.lit(0), text_column), buckets, longest)
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))
    width = np.min_scalar_type(buckets - 1)

    def weigh(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, words, grams in rows:
            found = np.frombuffer(grams, width)
            yield key, words, len(found), int(gains[found].sum())

    long = T.LongType()
    schema = fields(("id", hashed.schema["id"].dataType), ("words", long), ("n_features", long), ("weight", long))
    drawn_number = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_number.cast("double") + 0.5) / 2.0**32)))
    scored = map_rows(hashed, weigh, schema).withColumn("score", F.col("weight") + noise)
    order = [F.col("words") < min_words, F.desc("score"), F.col("id").isNull(), F.col("id")]
    placed = number_in_order(spark, scored, order, folder)
    eligible = hashed.where(F.col("words") >= min_words).count()
    return placed.select(
        F.col("id").alias(id_column),
        "n_features",
        "weight",
        "score",
        F.when(F.col("place") <= eligible * percent // 100, F.col("place")).alias("rank"),
    )
