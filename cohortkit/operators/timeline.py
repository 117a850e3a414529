"""One chronological record per patient from notes, lab results and pathology reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENTRY = ["patient_id", "event_at", "source", "record_id", "detail", "value"]
# Undated entries of a patient are numbered in parts by this many first characters of their record ids.
PART_LENGTH = 7


def entries(notes: DataFrame, labs: DataFrame, reports: DataFrame) -> DataFrame:
    """Notes, typed lab results and pathology reports as rows of one form; dates become midnight."""
    none = F.lit(None).cast("double")
    parts = [
        (notes, "note", "note_id", "note_date", "note_text", none),
        (labs, "lab", "result_id", "collected_at", "test_name", F.col("test_value_num")),
        (reports, "pathology", "report_id", "collected_at", "diagnosis", none),
    ]
    rows = [
        table.where(F.col("patient_id").isNotNull()).select(
            "patient_id", F.col(at).cast("timestamp_ntz").alias("event_at"), F.lit(source).alias("source"),
            F.col(record).alias("record_id"), F.col(detail).alias("detail"), value.alias("value"))
        for table, source, record, at, detail, value in parts
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def patient_timeline(notes: DataFrame, labs: DataFrame, reports: DataFrame) -> DataFrame:
    """Each patient's distinct entries, numbered by time, source, record, detail and value; undated ones last.

    Entries are numbered within days, and days are offset by how many entries
    come before them.  So a patient who has a third of all entries is spread
    over tasks by day; no task sorts more of one patient than a day's entries
    or the list of days.  Entries are shuffled once: equal ones are neighbours
    within their day, and the offsets are brought to where the days are.
    """
    undated = F.col("event_at").isNull()
    # The order of these columns agrees with the order of entries.  None is null, so rows can be joined by equality.
    parts = {
        "_undated": undated,
        "_day": F.coalesce(F.to_date("event_at"), F.lit("1970-01-01").cast("date")),
        "_source": F.when(undated, F.col("source")).otherwise(""),
        "_unnamed": undated & F.col("record_id").isNull(),
        "_part": F.when(undated, F.coalesce(F.substring("record_id", 1, PART_LENGTH), F.lit(""))).otherwise(""),
    }
    rows = entries(notes, labs, reports).withColumns(parts)
    within = Window.partitionBy("patient_id", *parts).orderBy(*[F.col(name).asc_nulls_last() for name in ENTRY[1:]])
    # Of equal entries, all have the rank of the first; only the first has it as its row number, too.
    placed = rows.withColumns({
        "_at": F.dense_rank().over(within), "_rank": F.rank().over(within), "_row": F.row_number().over(within)})
    numbered = placed.where(F.col("_rank") == F.col("_row")).drop("_rank", "_row")
    sizes = numbered.groupBy("patient_id", *parts).agg(F.max("_at").alias("_n"))
    earlier = Window.partitionBy("patient_id").orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("patient_id", *parts, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return numbered.join(offsets.hint("merge"), ["patient_id", *parts]).select(
        "patient_id", (F.col("_before") + F.col("_at")).alias("position"), *ENTRY[1:])
