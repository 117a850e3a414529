"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits, and near copies differ in few of them.  To find all
pairs within a radius, each fingerprint goes into ``2^(radius + 1) - 1`` tables,
under a fixed part of its bits in each.  The parts cover: every bit position has
a vector of ``radius + 1`` bits, and table ``v`` uses the positions whose vector
shares an odd number of bits with ``v``.  Any ``radius`` vectors leave some ``v``
that shares an even number with each of them, so that table's key holds none of
the differing positions and the pair meets there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.components import connected_components
from cohortkit.llm.row_maps import fields, map_rows
from cohortkit.session import fresh_folder

BITS = 64
HASH_SEED = 42
# Fingerprints of one table key up to which a task compares them with each other.
CROWDED = 4096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    A bit is 1 if it is set in more than half of the hashes of the text's word
    shingles, repeats included.  A text of fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    if not words:
        return 0
    counts, n = np.zeros(BITS, np.int64), max(1, len(words) - shingle_words + 1)
    for first in range(0, n, 8192):
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED)
            for i in range(first, min(n, first + 8192))
        ]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def covering_masks(radius: int) -> list[int]:
    """The bit masks (signed) of the tables in which all pairs within ``radius`` meet at least once."""
    tables = (1 << (radius + 1)) - 1
    vectors = [position % tables + 1 for position in range(BITS)]
    masks = (sum(1 << i for i, vector in enumerate(vectors) if (vector & v).bit_count() % 2) for v in range(1, tables + 1))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links within ``radius`` that connect all fingerprints that such links can connect, one less than these."""
    unseen = prints.view(np.uint64)  # bits of signed numbers would be counted without the sign
    while len(unseen):
        reached, unseen = [unseen[0]], unseen[1:]
        while reached and len(unseen):
            at = reached.pop()
            near = np.bitwise_count(unseen ^ at) <= radius
            found, unseen = unseen[near], unseen[~near]
            reached.extend(found)
            yield from zip([int(at.view(np.int64))] * len(found), found.view(np.int64).tolist())


def links_in_tables(entries: DataFrame, radius: int) -> DataFrame:
    """Links between fingerprints (column a) of equal ``table`` and ``key``, at most ``CROWDED`` of them for each."""

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        held = []
        for _, _, value, sharing in rows:  # the rows of a key follow one another
            held.append(value)
            if len(held) == sharing:
                yield from spanning_links(np.array(held, np.int64), radius)
                held = []

    sharing = F.count("*").over(Window.partitionBy("table", "key"))
    shared = entries.withColumn("sharing", sharing).where("sharing > 1")
    return map_rows(shared, compare, fields(("a", T.LongType()), ("b", T.LongType())))


def links_by_middle(prints: DataFrame, radius: int) -> DataFrame:
    """Links that connect fingerprints (column a) within an even ``radius``, without comparing pairs.

    Two values within the radius have a value between them, at most half the
    radius from both.  Each fingerprint names all values within half the
    radius; all that name one value are within the radius of each other and
    are linked to the smallest of them.  The work grows with their number.
    """

    def name(rows: Iterator[tuple]) -> Iterator[tuple]:
        steps = np.zeros(1, np.uint64)
        for _ in range(radius // 2):
            steps = np.unique(np.concatenate([steps, (steps[:, None] ^ (np.uint64(1) << np.arange(BITS, dtype=np.uint64))).ravel()]))
        steps = steps.view(np.int64)
        for (value,) in rows:
            yield from ((value, int(middle)) for middle in steps ^ value)

    named = map_rows(prints, name, fields(("a", T.LongType()), ("middle", T.LongType())))
    least = named.groupBy("middle").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    return named.join(least, "middle").where("a <> b").select("a", "b")


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column a) within ``radius`` bits of each other."""
    if radius % 2:
        raise ValueError("radius must be even")
    masks = F.array(*[F.lit(mask).cast("long") for mask in covering_masks(radius)])
    entries = prints.select("a", F.posexplode(masks).alias("table", "mask")).select(
        "table", F.col("a").bitwiseAND(F.col("mask")).alias("key"), "a"
    )
    spark, folder = prints.sparkSession, fresh_folder(prints.sparkSession, "links")
    counts = entries.groupBy("table", "key").agg(F.count("*").alias("n"))
    counts.where(F.col("n") > CROWDED).select("table", "key").write.parquet(f"{folder}/crowded")
    crowded = spark.read.parquet(f"{folder}/crowded")
    entries.join(crowded, ["table", "key"], "left_semi").select("a").distinct().write.parquet(f"{folder}/under-crowded")
    links_in_tables(entries.join(crowded, ["table", "key"], "left_anti"), radius).distinct().write.parquet(f"{folder}/links")
    by_middle = links_by_middle(spark.read.parquet(f"{folder}/under-crowded"), radius)
    return spark.read.parquet(f"{folder}/links").union(by_middle)


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Each document's fingerprint (16 hexadecimal digits) and the smallest id of its group of near duplicates.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits, and a group holds all that links connect.  Equal fingerprints are
    compared once, however many documents share them.  ``radius`` is even.

    Texts that are null or without words have fingerprint 0 and are linked like
    others.  Repeated rows each get a row.  A null id is never the smallest; a
    group of null ids has a null ``component_id``.  An empty table gives none.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "fingerprints")
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def fingerprints(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((key, fingerprint(text, shingle_words)) for key, text in rows)

    schema = fields(("id", narrow.schema["id"].dataType), ("a", T.LongType()))
    map_rows(narrow, fingerprints, schema).write.parquet(folder)
    stored = spark.read.parquet(folder)
    distinct = stored.groupBy("a").agg(F.min("id").alias("least_id"))
    roots = connected_components(fingerprint_links(distinct.select("a"), radius))
    rooted = distinct.join(roots, distinct["a"] == roots["node"], "left").select(
        "a", "least_id", F.coalesce("root", "a").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = rooted.join(least, "root").select("a", "component_id")
    return stored.join(groups, "a").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("a")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """The rows of ``docs`` but for one document, that with the smallest id, from each group of near duplicates.

    Rows with equal id and text count as one document, of which one row stays.
    A row with a null id stays only if its group has no other id.
    """
    key = F.xxhash64(id_column, text_column)
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    narrow = docs.select(F.struct(F.col(id_column).isNull(), F.col(id_column), key.alias("key")).alias("order"), F.col(text_column).alias("text"))
    first = near_duplicate_groups(narrow, "order", "text", shingle_words, radius).select("component_id.key").distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
