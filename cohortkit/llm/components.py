"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.session import fresh_folder


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns a, b) is connected to: ``node``, ``root``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  The number of
    steps grows with the logarithm of a component's size.  Both steps are a
    grouped minimum and a join, so a node with very many links is split over
    tasks.  Each step's links are written to the shared work folder.  Nodes
    without a link to another node are not in the result.
    """
    spark, folder, step = links.sparkSession, fresh_folder(links.sparkSession, "components"), 0

    def kept(frame: DataFrame) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{step}"
        frame.distinct().write.parquet(path)
        stored = spark.read.parquet(path)
        return stored, stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()[:]

    # a is always the larger node of a link.
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, seen = kept(ordered)
    while seen[0]:
        step += 1
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large, _ = kept(large)
        step += 1
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (
            large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least.select("a", F.col("least").alias("b")))
        )
        before = seen
        current, seen = kept(small)
        if seen == before:
            break
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
