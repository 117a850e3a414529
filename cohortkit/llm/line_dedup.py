"""Remove lines that many sites share, such as notices and menus.

How far a line has spread is counted with one HyperLogLog sketch of its sites
per line hash; sketches merge as Spark aggregates.  Where a sketch can't tell
whether the line has reached the threshold, its sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.session import fresh_folder

SKETCH_LG_K = 12
# Five standard errors of a sketch with 2^12 registers: 5 * 1.04 / sqrt(2^12).
SKETCH_MARGIN = 0.08


def text_without(text: Column, positions: Column) -> Column:
    """``text`` without the lines at ``positions`` (from 0): the runs of lines between them, joined."""
    lines = F.split(text, "\n")
    cuts = F.concat(F.array(F.lit(-1)), F.array_sort(positions), F.array(F.size(lines)))
    runs = F.transform(
        F.sequence(F.lit(0), F.size(positions)),
        lambda i: F.slice(lines, F.get(cuts, i) + 2, F.get(cuts, i + 1) - F.get(cuts, i) - 1),
    )
    return F.array_join(F.flatten(runs), "\n")


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of lines seen on at least ``min_sites`` sites, with the first document that has each (``keeper``).

    ``lines`` has a row per line: ``document``, ``line`` (hash), ``site`` (hash) and ``id``.
    """
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LG_K)).alias("sites"),
        F.min(F.struct(F.col("id").isNull(), "id", "document")).alias("first"),
    ).select("line", "sites", F.col("first.document").alias("keeper"))
    near = spread.where(F.col("sites").between(min_sites * (1 - SKETCH_MARGIN) - 1, min_sites * (1 + SKETCH_MARGIN) + 1))
    exact = (
        lines.join(near, "line", "left_semi").select("line", "site").distinct()
        .groupBy("line").agg(F.count("site").alias("exact_sites"))
    )
    counted = spread.join(exact, "line", "left")
    return counted.where(F.coalesce("exact_sites", "sites") >= min_sites).select("line", "keeper")


def remove_widespread_lines(
    docs: DataFrame,
    min_sites: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    site_column: str = "source",
) -> DataFrame:
    """``docs`` with every line removed that at least ``min_sites`` different sites hold.

    The document with the smallest id keeps its copy, so nothing is lost from
    the corpus as a whole.  Lines are compared without white space around them.
    Blank lines stay.  All rows and columns stay, and ``removed_lines`` (long)
    is added, or replaced if ``docs`` has it.

    A null text stays null, and a text that loses all its lines is empty.  Rows
    with a null site count as one site together.  Rows with equal id and text
    are treated alike; a null id comes after all others.  An empty table gives
    an empty result.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "lines")
    document = F.xxhash64(id_column, text_column)
    line = F.regexp_replace("value", r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    narrow = docs.select(
        document.alias("document"), F.col(id_column).alias("id"), F.xxhash64(site_column).alias("site"),
        F.posexplode(F.split(text_column, "\n")).alias("position", "value"),
    )
    narrow.select("document", "id", "site", "position", line.alias("value")).where("value <> ''").select(
        "document", "id", "site", "position", F.xxhash64("value").alias("line")
    ).write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    # Written, the few widespread lines have a known size, and their many copies need not meet in one task.
    widespread_lines(lines, min_sites).write.parquet(f"{folder}/widespread")
    removals = (
        lines.join(spark.read.parquet(f"{folder}/widespread"), "line").where("document <> keeper")
        .groupBy("document").agg(F.collect_set("position").alias("positions"))
    )
    text = F.col(f"row.`{text_column}`")
    joined = docs.select(F.struct("*").alias("row"), document.alias("document")).join(removals, "document", "left")
    cleaned = joined.select(
        "row",
        F.when(F.col("positions").isNull(), text).otherwise(text_without(text, F.col("positions"))).alias("cleaned"),
        F.greatest(F.size("positions"), F.lit(0)).cast("long").alias("removed"),
    )
    columns = [F.col("cleaned" if name == text_column else f"row.`{name}`").alias(name) for name in docs.columns]
    return cleaned.select(
        *[column for name, column in zip(docs.columns, columns) if name != "removed_lines"],
        F.col("removed").alias("removed_lines"),
    )
