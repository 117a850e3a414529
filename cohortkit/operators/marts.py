"""Diagnosis, encounter and cohort marts.

Joins here meet a skewed key: one patient may hold a large share of all notes.
Per-patient sides (current versions, lab counts) have one row per patient and
are broadcast when proven small; otherwise the planner shuffles both sides and
adaptive execution splits the skewed partitions of the note side.  Outer joins
whose preserved side is the small one are split into an inner join plus an
anti join on distinct keys, so the skewed side is never the one that must be
kept whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.sizing import LOOKUP_ROWS, PER_PATIENT_ROWS, bounded_broadcast

DIAGNOSIS_COLUMNS = (
    "diagnosis_id", "patient_id", "primary_site", "primary_site_code", "ajcc_stage", "tnm_stage", "treatments", "biomarkers",
)
COHORT_COLUMNS = (
    "patient_id", "primary_site", "primary_site_code", "ajcc_stage", "tnm_stage", "treatments", "biomarkers",
    "patient_version_from",
)


def diagnoses_fact(staged: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One row per staged note and matching crosswalk label (lower-cased, untrimmed); null code when none."""
    codes = crosswalk.select(F.lower("site_label").alias("_site_key"), F.col("icdo3_code").alias("primary_site_code"))
    codes = bounded_broadcast(codes, LOOKUP_ROWS)
    notes = staged.withColumn("_site_key", F.lower("primary_site"))
    return notes.join(codes, "_site_key", "left").select(
        F.col("note_id").alias("diagnosis_id"), "patient_id", "primary_site", "primary_site_code",
        "ajcc_stage", "tnm_stage", "treatments", "biomarkers",
    )


def _version_starts(current: DataFrame) -> DataFrame:
    return current.select("patient_id", F.col("valid_from").alias("patient_version_from"))


def encounters_fact(staged: DataFrame, current: DataFrame) -> DataFrame:
    """One row per staged note with the start of its patient's current version (not an as-of join).

    Notes without a patient stay out of the join, so they never meet in one task.
    """
    starts = _version_starts(current)
    known = staged.where(F.col("patient_id").isNotNull())
    known = known.join(bounded_broadcast(starts, PER_PATIENT_ROWS), "patient_id", "left")
    none = F.lit(None).cast(starts.schema["patient_version_from"].dataType)
    unknown = staged.where(F.col("patient_id").isNull()).withColumn("patient_version_from", none)
    return known.unionByName(unknown).select(
        F.col("note_id").alias("encounter_id"), "patient_id", "primary_site", "ajcc_stage", "tnm_stage",
        "patient_version_from",
    )


def cohort_mart(current: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Every current patient with each of its diagnoses, or one row of nulls when it has none."""
    starts = _version_starts(current)
    dx = diagnoses.where(F.col("patient_id").isNotNull()).select(
        "patient_id", "primary_site", "primary_site_code", "ajcc_stage", "tnm_stage", "treatments", "biomarkers"
    )
    with_dx = dx.join(bounded_broadcast(starts, PER_PATIENT_ROWS), "patient_id", "inner")
    without_dx = starts.join(dx.select("patient_id").distinct(), "patient_id", "left_anti").select(
        "patient_id",
        *[F.lit(None).cast("string").alias(c) for c in ("primary_site", "primary_site_code", "ajcc_stage", "tnm_stage")],
        F.lit(None).cast("array<string>").alias("treatments"),
        F.lit(None).cast("array<string>").alias("biomarkers"),
        "patient_version_from",
    )
    return with_dx.select(*COHORT_COLUMNS).unionByName(without_dx.select(*COHORT_COLUMNS))


def patient_counts(rows: DataFrame, name: str) -> DataFrame:
    """Rows per non-null patient, aggregated before any join so a hot patient costs one row per task."""
    return rows.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(F.count(F.lit(1)).alias(name))


def with_lab_counts(mart: DataFrame, labs: DataFrame) -> DataFrame:
    """The mart with each patient's number of curated labs, zero when none; rows never multiply."""
    return mart.join(patient_counts(labs, "lab_count"), "patient_id", "left").select(
        *COHORT_COLUMNS, F.coalesce("lab_count", F.lit(0)).cast("long").alias("lab_count")
    )


def unmapped_sites(diagnoses: DataFrame) -> DataFrame:
    """Extracted sites without a crosswalk code, with their diagnoses and distinct patients."""
    return (
        diagnoses.where(F.col("primary_site").isNotNull() & F.col("primary_site_code").isNull())
        .groupBy("primary_site")
        .agg(F.count(F.lit(1)).alias("diagnoses"), F.count_distinct("patient_id").alias("patients"))
    )
