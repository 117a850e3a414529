"""Lab result operators: typing, insert-only merges, audits, lab counts and layout.

The curated lab table is fed by an insert-only merge on result_id: a raw row
lands when its result id is null or new to the table, so the first delivery
of a result wins and later corrections are ignored.  ``first_deliveries`` is
the closed form of that merge over a whole raw table: the rows whose
_loaded_at is the least among the rows sharing their result id.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.time import ntz
from cohortkit.functions.labs import lab_file_name_ok, lab_value_number
from cohortkit.operators.sizing import LOOKUP_ROWS, PER_PATIENT_ROWS, bounded_broadcast, is_few

TYPED_COLUMNS = ("result_id", "patient_id", "test_name", "test_value_num", "collected_at")
CURATED_COLUMNS = (*TYPED_COLUMNS, "merged_at")
CURATED_SCHEMA = (
    "result_id string, patient_id string, test_name string, test_value_num double, "
    "collected_at timestamp_ntz, merged_at timestamp_ntz"
)

# A frequency sketch of this many items holds 2^20 counters; its error is at most 3.5 / 2^20 of all rows.
SKETCH_ITEMS = 3 << 18
SKETCH_MERGES = 32
# A task tells apart about so many results of landed files, however large the raw table is.
RESULTS_PER_TASK = 500_000


def _instant(value) -> F.Column:
    return ntz(value)


def type_lab_values(raw: DataFrame) -> DataFrame:
    """Every raw row with test_value typed to a double (null when not a plain number)."""
    return raw.select(
        "result_id", "patient_id", "test_name", lab_value_number(F.col("test_value")).alias("test_value_num"), "collected_at"
    )


def earliest_arrival_rows(raw: DataFrame) -> DataFrame:
    """Rows whose _loaded_at is the least among rows with their result id; null ids always kept.

    The least _loaded_at per id is a grouped minimum, pre-aggregated in every
    task.  Rows then meet it in a left semi join on (result_id, _loaded_at):
    the shuffle hashes both keys, so an id delivered many times spreads over
    partitions, and adaptive execution can split a skewed partition of the
    semi join (a window by id could do neither).  Rows with a null id never
    enter the join.
    """
    ids = raw.where(F.col("result_id").isNotNull())
    # One row per result id grows with the data, so it is shuffled, never broadcast.
    first = ids.groupBy("result_id").agg(F.min("_loaded_at").alias("_loaded_at")).hint("merge")
    kept = ids.join(first, ["result_id", "_loaded_at"], "left_semi")
    return kept.unionByName(raw.where(F.col("result_id").isNull()))


def first_deliveries(raw: DataFrame, merged_at=None) -> DataFrame:
    """The curated lab table an insert-only merge of every arrival would leave behind."""
    kept = earliest_arrival_rows(raw)
    merged = _instant(merged_at) if merged_at is not None else F.col("_loaded_at")
    return kept.select(
        "result_id", "patient_id", "test_name", lab_value_number(F.col("test_value")).alias("test_value_num"),
        "collected_at", merged.cast("timestamp_ntz").alias("merged_at"),
    )


def merge_insert_only(target_ids: DataFrame, source: DataFrame, merged_at, dedupe_source: bool = False) -> DataFrame:
    """Rows of ``source`` a MERGE ... WHEN NOT MATCHED THEN INSERT on result_id would insert.

    Every source row with a null id or an id absent from the target lands,
    repeats included.  With ``dedupe_source``, null ids are dropped and each
    new id lands once, from its first delivery (as ``dedupe_first_delivery``
    picks it).  Rows with a null id never
    enter the anti join, so they don't meet in one task.
    """
    if dedupe_source:
        source = first_delivery_rows(source)
    named = source.where(F.col("result_id").isNotNull())
    # Of the target only ids that the source has go on: where these are proven few, they are broadcast and no
    # row of the target is shuffled.
    wanted = bounded_broadcast(named.select("result_id"), LOOKUP_ROWS)
    existing = target_ids.select("result_id").join(wanted, "result_id", "left_semi").distinct()
    new = named.join(existing, "result_id", "left_anti")
    inserted = new.unionByName(source.where(F.col("result_id").isNull()))
    return type_lab_values(inserted).withColumn("merged_at", _instant(merged_at))


def merge_arrivals(target_ids: DataFrame, source: DataFrame, merged_at) -> DataFrame:
    """``merge_insert_only`` of the arrivals in ``source`` one after another: of each new id, its earliest rows land.

    Ids and their first load times are settled before the rows are looked at,
    so whole rows are shuffled once.
    """
    named = source.where(F.col("result_id").isNotNull())
    first = named.groupBy("result_id").agg(F.min("_loaded_at").alias("_loaded_at"))
    existing, wanted = target_ids.select("result_id"), named.select("result_id")
    if is_few(wanted, LOOKUP_ROWS):  # then no row of the target is shuffled that the source doesn't have
        existing = existing.join(F.broadcast(wanted), "result_id", "left_semi")
    new = first.join(existing, "result_id", "left_anti").hint("merge")
    inserted = named.join(new, ["result_id", "_loaded_at"], "left_semi").unionByName(source.where(F.col("result_id").isNull()))
    return type_lab_values(inserted).withColumn("merged_at", _instant(merged_at))


def first_delivery_rows(raw: DataFrame) -> DataFrame:
    """One raw row per non-null result id: least _loaded_at, then least test value (null last), then
    least collected_at (null last).  A grouped minimum of a struct, so it pre-aggregates in every task."""
    order = F.struct(
        F.col("_loaded_at"), F.col("test_value").isNull().alias("_no_value"), F.col("test_value"),
        F.col("collected_at").isNull().alias("_no_time"), F.col("collected_at"), F.col("patient_id"), F.col("test_name"),
    )
    ordering = ("_loaded_at", "test_value", "collected_at", "patient_id", "test_name")
    # Each column is in the struct once: it is all that is sorted and shuffled.
    others = [c for c in raw.columns if c != "result_id" and c not in ordering]
    best = F.min(F.struct(order.alias("_o"), *[F.col(c) for c in others]))
    rows = raw.where(F.col("result_id").isNotNull()).groupBy("result_id").agg(best.alias("_b"))
    return rows.select("result_id", *[
        F.col(f"_b._o.{c}" if c in ordering else f"_b.{c}").alias(c) for c in raw.columns if c != "result_id"])


def dedupe_first_delivery(raw: DataFrame) -> DataFrame:
    """The curated lab rows with source de-duplication: one typed row per non-null result id."""
    needed = raw.select("result_id", "patient_id", "test_name", "test_value", "collected_at", "_loaded_at")
    return first_delivery_rows(needed).select(
        "result_id", "patient_id", "test_name", lab_value_number(F.col("test_value")).alias("test_value_num"),
        "collected_at",
    )


def duplicate_results(raw: DataFrame) -> DataFrame:
    """Result ids with two or more rows: rows, deliveries, distinct values, first and last load.

    Distinct counts multiply their input, so they only see the ids that repeat.
    """
    rows = raw.where(F.col("result_id").isNotNull()).select("result_id", "_loaded_at", "test_value")
    repeated = rows.groupBy("result_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return (
        rows.join(repeated, "result_id", "left_semi")
        .groupBy("result_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("_loaded_at").alias("deliveries"),
            F.count_distinct("test_value").alias("distinct_values"),
            F.min("_loaded_at").alias("first_loaded_at"),
            F.max("_loaded_at").alias("last_loaded_at"),
        )
    )


def tag_ingest_path(raw: DataFrame) -> DataFrame:
    """Each raw row with its ingest path: stream (lab_results/), batch (exports/) or unknown."""
    path = (
        F.when(F.col("_file").startswith("lab_results/"), F.lit("stream"))
        .when(F.col("_file").startswith("exports/"), F.lit("batch"))
        .otherwise(F.lit("unknown"))
    )
    return raw.withColumn("ingest_path", path)


def union_ingest_paths(streamed: DataFrame, batch: DataFrame) -> DataFrame:
    """One raw lab table from the file-drop stream and the export load, tagged by path."""
    return streamed.withColumn("ingest_path", F.lit("stream")).unionByName(
        batch.withColumn("ingest_path", F.lit("batch")), allowMissingColumns=True
    )


def ingest_status(raw: DataFrame) -> DataFrame:
    """Last file ingested, last load time, number of files and of rows."""
    last = F.max(F.when(F.col("_file").isNotNull(), F.struct("_loaded_at", "_file")))
    return raw.agg(
        last["_file"].alias("last_file"),
        F.max("_loaded_at").alias("last_loaded_at"),
        F.count_distinct("_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
    )


def landed_file_audit(raw: DataFrame) -> DataFrame:
    """Per landed file: naming rule, deliveries, rows, distinct results, first and last load.

    Nearly every result of a file is another one, so results are dealt out by
    file and id before they are told apart, to more tasks the more rows there
    are.  So a task's memory doesn't grow with the table.
    """
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, raw.count() // RESULTS_PER_TASK + 1)
    landed = raw.where(F.col("_file").isNotNull())
    loads = landed.groupBy("_file", "_loaded_at").agg(F.count(F.lit(1)).alias("_n")).groupBy("_file").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("_n").alias("rows"),
        F.min("_loaded_at").alias("first_loaded_at"), F.max("_loaded_at").alias("last_loaded_at"))
    ids = landed.where(F.col("result_id").isNotNull()).select("_file", "result_id").repartition(tasks, "_file", "result_id")
    results = ids.distinct().groupBy("_file").agg(F.count(F.lit(1)).alias("_results"))
    return loads.join(results, "_file", "left").select(
        "_file", lab_file_name_ok(F.col("_file")).alias("name_ok"), "deliveries", "rows",
        F.coalesce("_results", F.lit(0)).cast("long").alias("distinct_results"), "first_loaded_at", "last_loaded_at")


def pruning_report(raw: DataFrame, value: str = "PSA", key: str = "test_name", unit: str = "_file") -> DataFrame:
    """How many storage units an equality filter on ``key`` must read, judged by each unit's key range."""
    per_key = raw.groupBy(unit, key).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(unit)
    ranged = per_key.select(
        unit, key, "_n",
        F.min(key).over(w).alias("_lo"), F.max(key).over(w).alias("_hi"),
    )
    v = F.lit(value)
    holds = F.col(unit).isNotNull() & (F.col("_lo") <= v) & (v <= F.col("_hi"))
    return ranged.agg(
        F.count_distinct(unit).alias("units"),
        F.count_distinct(F.when(holds, F.col(unit))).alias("units_read"),
        F.coalesce(F.sum(F.when(holds, F.col("_n"))), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col(key) == v, F.col("_n"))), F.lit(0)).cast("long").alias("matching_rows"),
        F.count_distinct(key).alias("key_cardinality"),
    ).select(F.lit(value).alias("key_value"), "units", "units_read", "rows_read", "matching_rows", "key_cardinality")


def labs_matching(labs: DataFrame, pattern: str = "%psa%") -> DataFrame:
    """Labs whose test name matches a case-insensitive LIKE pattern."""
    return labs.where(F.col("test_name").ilike(pattern))


def labs_named(labs: DataFrame, name: str = "PSA") -> DataFrame:
    """Labs whose test name equals ``name`` exactly (pushed down to the scan when it can be)."""
    return labs.where(F.col("test_name") == name)


def lab_counts(labs: DataFrame, current: DataFrame) -> DataFrame:
    """Labs per current patient, ranked by count; labs of unknown or null patients drop out.

    Labs are counted per patient before the join, so a patient holding a large
    share of all labs adds one row per task to the shuffle, and the join meets
    one row per patient on each side.
    """
    counts = labs.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(F.count(F.lit(1)).alias("lab_count"))
    patients = bounded_broadcast(current.select("patient_id"), PER_PATIENT_ROWS)
    return counts.join(patients, "patient_id", "left_semi").orderBy(F.col("lab_count").desc(), "patient_id")


def labs_with_current_version(labs: DataFrame, current: DataFrame) -> DataFrame:
    """Each lab with its patient's open version start; labs without a current patient drop out."""
    starts = bounded_broadcast(current.select("patient_id", F.col("valid_from").alias("patient_version_from")), PER_PATIENT_ROWS)
    return labs.join(starts, "patient_id", "inner").select(*TYPED_COLUMNS, "patient_version_from")


def approx_top_patients(labs: DataFrame, current: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` current patients with the most labs, from frequency sketches of fixed size.

    A count is off by at most a 100,000th of all labs, however many patients
    there are; it is exact while all patients fit into a sketch.  Every task
    sketches its own rows.  The sketches are merged in ``SKETCH_MERGES`` groups
    first, so no task takes in those of all tasks.
    """
    patients = bounded_broadcast(current.select("patient_id"), PER_PATIENT_ROWS)
    eligible = labs.where(F.col("patient_id").isNotNull()).join(patients, "patient_id", "left_semi").select("patient_id")
    parts = eligible.withColumn("_part", F.spark_partition_id() % SKETCH_MERGES).groupBy("_part").agg(
        F.expr(f"approx_top_k_accumulate(patient_id, {SKETCH_ITEMS})").alias("sketch"))
    merged = parts.agg(F.expr(f"approx_top_k_combine(sketch, {SKETCH_ITEMS})").alias("sketch"))
    found = merged.select(F.expr(f"inline(approx_top_k_estimate(sketch, {int(k)}))")).collect()  # k rows at most
    top = labs.sparkSession.createDataFrame([(r["item"], float(r["count"])) for r in found], "patient_id string, lab_count_est double")
    if len(found) == k:
        return top
    # A sketch leaves out patients whose counts are within its error.  Any of them may fill the remaining places.
    others = eligible.distinct().join(F.broadcast(top), "patient_id", "left_anti").limit(k - len(found))
    return top.union(others.withColumn("lab_count_est", F.lit(1.0)))


def cluster_by(df: DataFrame, keys: list[str], files: int) -> DataFrame:
    """Rows in ``files`` ranges of ``keys``, sorted; a key too frequent for one range fills several.

    A hash of the whole row comes after the keys, so that rows of one key have an order to be cut by.
    """
    spread = df.withColumn("_row", F.xxhash64(*df.columns))
    return spread.repartitionByRange(files, *keys, "_row").sortWithinPartitions(*keys, "_row").drop("_row")


def file_key_ranges(df: DataFrame, key: str) -> DataFrame:
    """Least and greatest non-null ``key`` per written file of a scanned table."""
    return df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("rows")
    )


def value_quality(raw: DataFrame) -> DataFrame:
    """Per test name: rows, values that type as numbers, non-null values that do not, and null values.

    Shows which tests report text results (such as '3+') that the numeric
    typing turns into null, before anyone relies on the curated numbers.
    """
    number = lab_value_number(F.col("test_value"))
    return raw.groupBy("test_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(number).alias("numeric"),
        F.count_if(F.col("test_value").isNotNull() & number.isNull()).alias("non_numeric"),
        F.count_if(F.col("test_value").isNull()).alias("null_values"),
    ).select("test_name", "rows", "numeric", "non_numeric", "null_values",
             (F.col("numeric") / F.col("rows")).alias("numeric_share"))


def late_arrivals(raw: DataFrame, late_days: int = 30) -> DataFrame:
    """Per landed file: rows, rows collected more than ``late_days`` before the file landed, and the longest delay.

    The insert-only merge accepts late rows whatever their age; this report
    shows how late they come, per file.
    """
    delay = F.col("_loaded_at") - F.col("collected_at")
    delay_days = F.datediff(F.col("_loaded_at"), F.col("collected_at"))
    return (
        raw.where(F.col("_file").isNotNull())
        .groupBy("_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(delay > F.expr(f"INTERVAL '{int(late_days)}' DAY")).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
