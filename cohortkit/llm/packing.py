"""Pack documents into training sequences whose lengths are powers of two.

Every document is cut into pieces as its token count is written in binary:
first as many pieces of the longest length as fit, then at most one piece of
each shorter power of two.  A piece is a whole sequence, so no sequence holds
two documents and none needs padding.  Sequences of equal length have
consecutive ids and form a bucket from which batches of one shape are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.byte_bpe import load_byte_bpe
from cohortkit.llm.row_maps import fields, map_rows
from cohortkit.session import fresh_folder


def binary_lengths(n_tokens: int, longest: int) -> list[int]:
    """``n_tokens`` as a sum of powers of two, none above ``longest``, in falling order."""
    rest = n_tokens % longest
    return [longest] * (n_tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def document_pieces(docs: DataFrame, vocabulary_file: str, longest: int, end_id: int) -> DataFrame:
    """Cut the documents (id, text): one row per piece, numbered within its task and length."""

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        vocabulary, task = load_byte_bpe(vocabulary_file), TaskContext.get().partitionId()
        made = {1 << b: 0 for b in range(longest.bit_length())}
        for key, text in rows:
            ids, start = np.append(vocabulary.encode(text), np.uint32(end_id)).astype("<u4"), 0
            for length in binary_lengths(len(ids), longest):
                yield key, start, length, ids[start : start + length].tobytes(), len(ids), task, made[length]
                start, made[length] = start + length, made[length] + 1

    long = T.LongType()
    schema = fields(
        ("id", docs.schema[0].dataType), ("start", long), ("length", long), ("tokens", T.BinaryType()),
        ("doc_tokens", long), ("task", long), ("position", long),
    )
    return map_rows(docs, cut, schema)


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    longest: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Sequences of at most ``longest`` tokens (a power of two), one row per piece.

    Returns the id column, ``start`` (the document's tokens before the piece),
    ``length``, ``tokens`` (little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset``, which is 0 as a piece fills its sequence.
    Each document ends in ``end_id``.  Sequence ids run from 0 without gaps,
    bucket by bucket from the shortest length to the longest.

    A null or empty text is one piece that holds the end id alone.  Repeated
    rows and null ids are packed like any other row.  An empty table gives none.
    Pieces are written to the shared work folder once, since their numbers
    must not change when a task is run again.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "pieces")
    narrow = docs.select(F.col(id_column), F.col(text_column))
    document_pieces(narrow, vocabulary_file, longest, end_id).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    # A row per task and length holds how many sequences come before: shorter ones, then those of earlier tasks.
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_task.select(
        "length", "task", F.coalesce(F.sum("n").over(before.partitionBy("length").orderBy("task")), F.lit(0)).alias("a")
    )
    shorter = (
        per_task.groupBy("length").agg(F.sum("n").alias("n"))
        .select("length", F.coalesce(F.sum("n").over(before.orderBy("length")), F.lit(0)).alias("b"))
    )
    # Written, this small table has a size that Spark knows before it plans the join with the pieces.
    earlier.join(shorter, "length").coalesce(1).write.parquet(f"{folder}/before")
    return pieces.join(spark.read.parquet(f"{folder}/before"), ["length", "task"]).select(
        F.col("id").alias(id_column),
        "start",
        "length",
        "tokens",
        "doc_tokens",
        (F.col("a") + F.col("b") + F.col("position")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
