"""Patient history as a type 2 slowly changing dimension.

A snapshot run takes each patient's latest extraction and compares its site,
AJCC stage and TNM stage with the patient's open version.  A new patient opens
a version; a change (to or from null included) closes the open version and
opens a new one at the same instant; an unchanged patient and a patient absent
from the run keep their open version.  Every operator here is a pure function
of its inputs, so a run can be written to a new table version and rerun
safely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.time import ntz

TRACKED = ("primary_site", "ajcc_stage", "tnm_stage")
HISTORY_COLUMNS = ("patient_id", *TRACKED, "loaded_at", "valid_from", "valid_to")
HISTORY_SCHEMA = (
    "patient_id string, primary_site string, ajcc_stage string, tnm_stage string, "
    "loaded_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def _instant(value) -> F.Column:
    return ntz(value)


def latest_per_patient(extractions: DataFrame, order_by: str = "note_id") -> DataFrame:
    """Each patient's latest extraction: greatest ``order_by`` value as text, ties by greatest raw reply.

    Computed as a grouped maximum of a struct, so each task pre-aggregates its
    rows and a patient with a third of all notes still sends one row per task
    to the shuffle.  A null key ranks below every value.
    """
    raw = F.col("raw_json") if "raw_json" in extractions.columns else F.lit(None).cast("string")
    best = F.max(F.struct(
        F.col(order_by).alias("_k"), raw.alias("_raw"), F.col("note_id"), *[F.col(c) for c in TRACKED]
    ))
    return (
        extractions.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(best.alias("_b"))
        .select("patient_id", "_b.note_id", *[f"_b.{c}" for c in TRACKED])
    )


def _version(key: str, key_value, tracked: dict, loaded_at, valid_from, valid_to) -> F.Column:
    return F.struct(
        key_value.alias(key),
        *[value.alias(name) for name, value in tracked.items()],
        loaded_at.cast("timestamp_ntz").alias("loaded_at"),
        valid_from.cast("timestamp_ntz").alias("valid_from"),
        valid_to.cast("timestamp_ntz").alias("valid_to"),
    )


def without_run(history: DataFrame, as_of) -> DataFrame:
    """The history as it was before the run of ``as_of``: its versions are gone, and those that it closed are open."""
    at = _instant(as_of)
    reopened = F.when(F.col("valid_to") != at, F.col("valid_to")).cast("timestamp_ntz")
    return history.where(F.col("valid_from") != at).withColumn("valid_to", reopened)


def snapshot(history: DataFrame, latest: DataFrame, as_of, key: str = "patient_id",
             tracked: tuple[str, ...] = TRACKED) -> DataFrame:
    """The history after one snapshot run at ``as_of`` over ``latest`` (one row per ``key``).

    A run repeated at the same instant replaces what it did before, so it may see other rows.
    Closed versions pass through untouched.  Open versions meet the run's
    rows in one full outer join on the key, and each joined row emits the
    zero to two versions it stands for (kept, closed, opened).  Tracked
    columns compare exactly, null equal only to null.
    """
    at = _instant(as_of)
    columns = (key, *tracked, "loaded_at", "valid_from", "valid_to")
    history = without_run(history.select(*columns), as_of)
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull()).select(key, F.struct(*[F.col(c) for c in columns]).alias("o"))
    run = latest.select(key, F.struct(*[F.col(c) for c in tracked]).alias("c"))
    joined = open_.join(run, key, "full_outer")
    o, c = F.col("o"), F.col("c")
    same = F.lit(True)
    for col in tracked:
        same = same & o[col].eqNullSafe(c[col])
    has_o, has_c = o.isNotNull(), c.isNotNull()
    null_ts = F.lit(None).cast("timestamp_ntz")
    old_values = {k: o[k] for k in tracked}
    kept = F.when(has_o & (~has_c | same), _version(key, o[key], old_values, o["loaded_at"], o["valid_from"], o["valid_to"]))
    closing = F.when(has_o & has_c & ~same, _version(key, o[key], old_values, o["loaded_at"], o["valid_from"], at))
    opened = F.when(has_c & (~has_o | ~same), _version(key, F.col(key), {k: c[k] for k in tracked}, at, at, null_ts))
    emitted = joined.select(F.explode(F.filter(F.array(kept, closing, opened), lambda v: v.isNotNull())).alias("v"))
    return closed.unionByName(emitted.select("v.*"))


def check_run_order(history: DataFrame, as_of) -> None:
    """Refuse a snapshot run dated before the history's latest version start (a rerun at the same instant is fine)."""
    latest_start = history.agg(F.max("valid_from")).first()[0]
    at = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    if latest_start is not None and at < latest_start:
        raise ValueError(f"snapshot run at {at} is before the latest version start {latest_start}")


def empty_history(spark) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def current_versions(history: DataFrame) -> DataFrame:
    """The open versions: one per patient."""
    return history.where(F.col("valid_to").isNull())


def version_as_of(history: DataFrame, at) -> DataFrame:
    """Each patient's version in force at ``at`` (valid_from <= at < valid_to, open end unbounded)."""
    t = _instant(at)
    in_force = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return history.where(in_force).select("patient_id", *TRACKED, "valid_from", "valid_to")


def month_starts(first: str, last: str) -> list[dt.datetime]:
    """First instants of every month from ``first`` to ``last`` inclusive (ISO dates)."""
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def run_index(replied_at: F.Column, run_instants: list[dt.datetime]) -> F.Column:
    """Index of the first run whose as_of is after ``replied_at``; null when none is."""
    expr = None
    for i in reversed(range(len(run_instants))):
        cond = replied_at < _instant(run_instants[i])
        expr = F.when(cond, F.lit(i)) if expr is None else F.when(cond, F.lit(i)).otherwise(expr)
    return expr


def merge_latest(previous: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """Latest extraction per patient over a previous latest state and newly arrived rows.

    ``previous`` and the result keep the ordering columns (note id and raw
    reply), so the next run only has to look at its own new rows.
    """
    cols = ["patient_id", "note_id", "raw_json", *TRACKED]
    rows = arrivals.select(*cols)
    if previous is not None:
        rows = previous.select(*cols).unionByName(rows)
    best = F.max(F.struct(F.col("note_id").alias("_k"), F.col("raw_json").alias("_raw"), *[F.col(c) for c in cols[1:]]))
    return (
        rows.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(best.alias("_b"))
        .select("patient_id", *[f"_b.{c}" for c in cols[1:]])
    )


def history_from_runs(arrivals: DataFrame, run_instants: list[dt.datetime]) -> DataFrame:
    """The history that replaying snapshot runs at ``run_instants`` in order leaves, in one pass.

    ``arrivals`` are extraction rows tagged with ``_run``, the index of the
    first run that sees them.  Runs see every earlier row too, so a patient's
    latest row at run k is the running maximum over the runs up to k.  A
    version opens at the first run that sees the patient and at every run
    whose latest row differs in a tracked column from the run before; it
    closes when the next one opens.  One shuffle on patient_id, after each
    task has reduced its rows to one per patient and run; the windows then
    see at most one row per run.
    """
    cols = ["note_id", "raw_json", *TRACKED]
    best = F.max(F.struct(F.col("note_id").alias("_k"), F.col("raw_json").alias("_raw"), *[F.col(c) for c in cols]))
    per_run = (
        arrivals.where(F.col("patient_id").isNotNull() & F.col("_run").isNotNull())
        .groupBy("patient_id", "_run")
        .agg(best.alias("_b"))
    )
    by_run = Window.partitionBy("patient_id").orderBy("_run")
    running = per_run.withColumn(
        "_s", F.max("_b").over(by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    prev = F.lag("_s").over(by_run)
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col("_s")[c].eqNullSafe(prev[c])
    starts = running.withColumn("_open", prev.isNull() | ~same).where(F.col("_open"))
    instants = F.array(*[_instant(t) for t in run_instants])
    opened = starts.select(
        "patient_id", *[F.col("_s")[c].alias(c) for c in TRACKED],
        F.element_at(instants, F.col("_run") + 1).alias("valid_from"),
    )
    by_start = Window.partitionBy("patient_id").orderBy("valid_from")
    return opened.select(
        "patient_id", *TRACKED,
        F.col("valid_from").alias("loaded_at"), "valid_from",
        F.lead("valid_from").over(by_start).alias("valid_to"),
    )


def changes_by_run(history: DataFrame) -> DataFrame:
    """What each run changed: the versions that it opened, still open, and those that it closed, by its date ``run``."""
    def change(run: str, valid_to: F.Column) -> F.Column:
        kept = [F.col(name) for name in HISTORY_COLUMNS[:-1]]
        return F.struct(*kept, valid_to.alias("valid_to"), F.to_date(run).alias("run"))

    opened = change("valid_from", F.lit(None).cast("timestamp_ntz"))
    closed = F.when(F.col("valid_to").isNotNull(), change("valid_to", F.col("valid_to")))
    return history.select(F.explode(F.array_compact(F.array(opened, closed))).alias("c")).select("c.*")


def history_after(changes: DataFrame, run: dt.date | None = None) -> DataFrame:
    """The history as it stood after the run of that date (None: the last), from what each run changed."""
    seen = changes if run is None else changes.where(F.col("run") <= F.lit(run))
    return seen.groupBy(*HISTORY_COLUMNS[:-1]).agg(F.max("valid_to").alias("valid_to"))
