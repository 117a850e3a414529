"""Link documents whose sets of word shingles are nearly equal: an exact Jaccard join by grouped prefixes.

A document's shingles are put in one global order, rare ones first.  Two sets
that are alike enough must then share a shingle among their first few, their
prefixes.  Documents with the same prefix and size form one group.  Groups that
share a prefix shingle are filtered by size, by the shingle's place and by a
parity of their members' shingles.  Only what is left is expanded to documents
and compared in full.

Thousands of near copies share their shingles, and all pairs of them would be too
many.  So groups are first compared with one pivot for each shingle.  What this
connects needs no more comparing: the join that follows looks at all pairs that
are left, those between documents not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.components import connected_components
from cohortkit.llm.row_maps import fields, map_rows
from cohortkit.session import fresh_folder

# How common a shingle is comes from counts by the first bits of its hash, so the order needs the same memory for any corpus.
ORDER_BITS = 18
PIVOT_ROUNDS = 3
LONG = T.LongType()


def shingle_hashes(text: str | None, shingle_words: int) -> np.ndarray:
    """Hashes of the distinct shingles of a text, sorted; one for a text of fewer words, none without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(min(len(words), 1), len(words) - shingle_words + 1)
    found = np.zeros(n, np.uint64)
    for i in range(min(shingle_words, len(words))):
        found = (found ^ found >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + hashes[i : i + n]
    return np.unique((found ^ found >> np.uint64(32)) * np.uint64(0x94D049BB133111EB))


def commonness(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """For each value of a hash's first bits: eight times the logarithm of how many documents' shingles have it."""

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        total, held, size = np.zeros(1 << ORDER_BITS, np.int64), [], 0
        for (text,) in rows:
            held.append((shingle_hashes(text, shingle_words) >> np.uint64(64 - ORDER_BITS)).astype(np.int64))
            size += len(held[-1])
            if size >= 1 << ORDER_BITS:
                total, held, size = total + np.bincount(np.concatenate(held), minlength=1 << ORDER_BITS), [], 0
        if held:
            total += np.bincount(np.concatenate(held), minlength=1 << ORDER_BITS)
        yield from ((int(at), int(total[at])) for at in np.flatnonzero(total))

    counts = np.zeros(1 << ORDER_BITS)
    per_task = map_rows(docs, count, fields(("at", LONG), ("n", LONG)))
    for at, n in per_task.groupBy("at").agg(F.sum("n")).collect():  # 2^ORDER_BITS rows at most
        counts[at] = n
    return np.minimum(255, 8 * np.log2(counts + 1)).astype(np.uint8)


def prefix_rows(docs: DataFrame, common: np.ndarray, shingle_words: int, percent: int) -> DataFrame:
    """A row per document: its number of shingles (``n``), hashes of its set and of its group, its prefix and parities.

    Shingles are dealt to about as many places as there are shingles, by the last bits of their hashes.  A bit of
    ``parities`` tells whether its place has an odd number of them, and ``brief`` the same for 256 places.
    """

    def describe(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text, source in rows:
            hashes = shingle_hashes(text, shingle_words)
            n = len(hashes)
            ordered = hashes[np.argsort(common[hashes >> np.uint64(64 - ORDER_BITS)], kind="stable")]
            prefix = ordered[: n + 1 - -(-percent * n // 100)] if n else ordered
            places = 1 << max(8, n.bit_length() - 1)
            odd = np.bincount((hashes & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
            parities = np.packbits(odd.astype(np.uint8)).view(np.int64)
            brief = np.bitwise_xor.reduce(parities.reshape(-1, 4), axis=0).tolist()
            group = xxhash.xxh3_64_intdigest(prefix.tobytes(), n)
            both = np.array([xxhash.xxh3_64_intdigest(hashes.tobytes()), group], np.uint64).view(np.int64).tolist()
            yield key, source, n, *both, prefix.view(np.int64).tolist(), parities.tolist(), brief

    return map_rows(docs, describe, fields(
        ("id", docs.schema["id"].dataType), ("source", LONG), ("n", LONG), ("set", LONG), ("group", LONG),
        ("prefix", T.ArrayType(LONG)), ("parities", T.ArrayType(LONG)), ("brief", T.ArrayType(LONG))))


def differing_parities(a: Column, b: Column) -> Column:
    """In how many places one set has an odd number of shingles and the other an even one.

    Of two sets with different numbers of places, the halves of the larger are
    put together first.  If it has over twice as many, nothing is known: 0.
    """

    def differ(x: Column, y: Column) -> Column:
        return x.bitwiseXOR(y)

    def folded(of: Column, places: Column) -> Column:
        halves = F.zip_with(F.slice(of, 1, places), F.slice(of, places + 1, places), differ)
        return F.when(F.size(of) > places, halves).otherwise(of)

    places = F.least(F.size(a), F.size(b))
    counts = F.transform(F.zip_with(folded(a, places), folded(b, places), differ), lambda x: F.bit_count(x).cast("int"))
    known = F.greatest(F.size(a), F.size(b)) <= 2 * places
    return F.when(known, F.aggregate(counts, F.lit(0), lambda total, x: total + x)).otherwise(0)


def few_differ(differing: Column, percent: int) -> Column:
    """Whether sets ``a`` and ``b`` with so many differing parities can reach the similarity.

    Sets differ in all shingles that they don't share, and in no more parities than that.
    """
    total = F.col("a.n") + F.col("b.n")
    return (100 + percent) * (total - differing) >= 2 * percent * total


def sizes_allow(percent: int) -> Column:
    """Whether groups ``a`` and ``b`` can reach the similarity, by their sizes and the positions of a shared shingle."""
    total = F.col("a.n") + F.col("b.n")
    before = F.least("a.position", "b.position")
    after = F.least(F.col("a.n") - F.col("a.position"), F.col("b.n") - F.col("b.position"))
    return (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")) & (
        (100 + percent) * (before + after) >= percent * total)


def may_be_first(percent: int) -> Column:
    """Whether entries ``a`` and ``b`` can be the first shingle that two sets share, if the sets reach the similarity.

    Before their first one they share nothing, so what follows must be enough.
    A pair that shares the shingles before these too is found by those.
    """
    after = F.least(F.col("a.n") - F.col("a.position"), F.col("b.n") - F.col("b.position"))
    return ((100 + percent) * after >= percent * (F.col("a.n") + F.col("b.n"))) & ~F.coalesce(
        F.col("a.previous") == F.col("b.previous"), F.lit(False))


class Candidates:
    """Distinct sets of a corpus, the groups they form, and which of them are known to be connected."""

    def __init__(self, stored: DataFrame, docs: DataFrame, shingle_words: int, percent: int):
        self.spark, self.docs, self.shingle_words, self.percent = stored.sparkSession, docs, shingle_words, percent
        self.folder = fresh_folder(self.spark, "jaccard")
        rest = ["n", "group", "parities", "brief"]
        self.sets = self.kept("sets", stored.where("n > 0").groupBy("set").agg(
            F.min("source").alias("source"), *[F.any_value(name).alias(name) for name in rest]))
        self.groups = self.kept("groups", stored.where("n > 0").groupBy("group").agg(
            F.any_value("n").alias("n"), F.any_value("prefix").alias("prefix"), F.min("set").alias("first")))
        entries = self.groups.select("group", "n", "prefix", F.posexplode("prefix").alias("position", "shingle"))
        entries = entries.withColumn("previous", F.get("prefix", F.col("position") - 1)).drop("prefix")
        shared = entries.groupBy("shingle").agg(F.count("*").alias("groups")).where("groups > 1")
        self.entries = self.kept("entries", entries.join(shared, "shingle", "left_semi"))
        self.links = self.spark.createDataFrame([], "a long, b long")
        self.roots = self.spark.createDataFrame([], "node long, root long")

    def kept(self, name: str, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def labelled(self, sets: DataFrame) -> DataFrame:
        """Sets with the ``root`` of all that they are connected to, which is their own hash if there is nothing."""
        return sets.join(self.roots, sets["set"] == self.roots["node"], "left").withColumn("root", F.coalesce("root", "set")).drop("node")

    def compare(self, name: str, pairs: DataFrame) -> None:
        """Compare pairs of sets (``a``, ``b``) in full, and connect those that are alike enough."""
        pairs = self.kept(f"{name}-pairs", pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        ends = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
        sources = self.kept(f"{name}-sources", self.sets.join(ends, "set", "left_semi").select("set", "source"))
        texts = self.docs.join(sources, "source").groupBy("set").agg(F.any_value("text").alias("text"))
        shingle_words = self.shingle_words
        shingles = self.kept(f"{name}-shingles", map_rows(
            texts,
            lambda rows: ((key, shingle_hashes(text, shingle_words).view(np.int64).tolist()) for key, text in rows),
            fields(("set", LONG), ("shingles", T.ArrayType(LONG)))))
        first = shingles.select(F.col("set").alias("a"), F.col("shingles").alias("of_a"))
        second = shingles.select(F.col("set").alias("b"), F.col("shingles").alias("of_b"))
        shared = F.size(F.array_intersect("of_a", "of_b"))
        alike = (100 + self.percent) * shared >= self.percent * (F.size("of_a") + F.size("of_b"))
        found = self.kept(f"{name}-links", pairs.join(first, "a").join(second, "b").where(alike).select("a", "b"))
        if found.isEmpty():
            return
        self.links = self.links.union(found)
        self.roots = self.kept(f"{name}-roots", connected_components(self.links))

    def apart(self, pairs: DataFrame) -> DataFrame:
        """Pairs of sets ``a`` and ``b`` that are not yet connected and may be alike."""
        differing = differing_parities(F.col("a.parities"), F.col("b.parities"))
        return pairs.where((F.col("a.root") != F.col("b.root")) & few_differ(differing, self.percent)).select(
            F.col("a.set").alias("a"), F.col("b.set").alias("b"))

    def compare_with_pivots(self, turn: int) -> None:
        """Compare the first set of each group with that of one group for each shingle, and with the group's other sets."""
        drawn = F.xxhash64("group", F.lit(turn))
        pivots = self.entries.groupBy("shingle").agg(F.min(F.struct(drawn.alias("drawn"), "group", "n", "position")).alias("p"))
        pivots = pivots.select("shingle", "p.*")
        near = self.entries.alias("a").join(pivots.alias("b"), F.col("a.shingle") == F.col("b.shingle")).where(
            (F.col("a.group") != F.col("b.group")) & sizes_allow(self.percent))
        near = near.select(F.col("a.group").alias("one"), F.col("b.group").alias("other")).distinct()
        sets = self.labelled(self.sets)
        first = sets.join(self.groups.select(F.col("first").alias("set")), "set", "left_semi")
        between = near.join(first.alias("a"), F.col("one") == F.col("a.group")).join(
            first.alias("b"), F.col("other") == F.col("b.group"))
        within = sets.alias("a").join(first.alias("b"), F.col("a.group") == F.col("b.group"))
        self.compare(f"pivots{turn}", self.apart(between).union(self.apart(within)))

    def compare_the_rest(self) -> None:
        """Compare all sets that share a prefix shingle or a group and are not yet connected."""
        sets = self.labelled(self.sets)
        spans = self.kept("spans", sets.groupBy("group").agg(F.min("root").alias("least"), F.max("root").alias("most")))
        mixed = self.entries.join(spans, "group").groupBy("shingle").agg(F.min("least").alias("l"), F.max("most").alias("m"))
        entries = self.entries.join(mixed.where("l < m"), "shingle", "left_semi").drop("n")
        left = self.kept("rest", entries.join(sets.select("group", "set", "n", "root", "brief"), "group"))
        words = [F.bit_count(F.get("a.brief", F.lit(i)).bitwiseXOR(F.get("b.brief", F.lit(i)))) for i in range(4)]
        near = left.alias("a").join(left.alias("b"), F.col("a.shingle") == F.col("b.shingle")).where(
            (F.col("a.set") < F.col("b.set")) & (F.col("a.root") != F.col("b.root")) & sizes_allow(self.percent)
            & may_be_first(self.percent) & few_differ(sum(words[1:], words[0]), self.percent))
        near = near.select(F.col("a.set").alias("one"), F.col("b.set").alias("other")).distinct()
        between = near.join(sets.alias("a"), F.col("one") == F.col("a.set")).join(
            sets.alias("b"), F.col("other") == F.col("b.set"))
        split = sets.join(spans.where("least < most"), "group", "left_semi")
        within = split.alias("a").join(split.alias("b"), F.col("a.group") == F.col("b.group")).where("a.set < b.set")
        self.compare("rest", self.apart(between).union(self.apart(within)))


def similar_documents(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's number of distinct shingles (``n_shingles``) and the smallest id it is connected to (``component_id``).

    Two documents are linked if the shingles they share are at least
    ``percent`` of those that either has.  Documents with the same shingles are
    compared once.  Words are cut at ASCII white space and ASCII letters are
    lower-cased; shingles are told apart by 64-bit hashes.

    A text of fewer words than a shingle is one shingle.  Texts that are null or
    without words are linked to nothing and have their own id.  Repeated rows
    each get a row.  A null id is never the smallest; a group of null ids has a
    null ``component_id``.  An empty table gives none.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "shingles")
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("source"))
    prefix_rows(narrow, commonness(narrow.select("text"), shingle_words), shingle_words, percent).write.parquet(folder)
    stored = spark.read.parquet(folder)
    candidates = Candidates(stored, narrow, shingle_words, percent)
    for turn in range(PIVOT_ROUNDS):
        candidates.compare_with_pivots(turn)
    candidates.compare_the_rest()
    least = candidates.labelled(stored.where("n > 0").groupBy("set").agg(F.min("id").alias("id")))
    components = least.groupBy("root").agg(F.min("id").alias("component_id")).join(least.select("set", "root"), "root")
    joined = stored.where("n > 0").join(components.select("set", "component_id"), "set")
    alone = stored.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return joined.select("id", "n", "component_id").union(alone).select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id")
