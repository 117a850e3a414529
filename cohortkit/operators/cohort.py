"""Cohort explorer queries over the cohort mart.

A stage pick is a list of stage strings matched exactly.  ``None`` means every
non-null stage present in the mart; an empty list selects nothing.  Null
stages are never in a cohort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.people import age_group, sex_group

SKETCH_LG_ENTRIES = 16  # theta sketches keep up to 2**16 hashes: exact below that, ~0.4% error above


def cohort_filter(mart: DataFrame, stages: Sequence[str] | None = None) -> DataFrame:
    """Mart rows whose ajcc_stage equals a picked value."""
    stage = F.col("ajcc_stage")
    if stages is None:
        return mart.where(stage.isNotNull())
    picked = sorted(set(stages))
    if not picked:
        return mart.where(F.lit(False))
    return mart.where(stage.isin(picked))


def stage_list(mart: DataFrame) -> DataFrame:
    """Distinct non-null stages, ascending."""
    return mart.where(F.col("ajcc_stage").isNotNull()).select("ajcc_stage").distinct().orderBy("ajcc_stage")


def _stages_selected(cohort: DataFrame, stages: Sequence[str] | None) -> F.Column:
    if stages is None:
        return F.count_distinct("ajcc_stage").cast("int")
    return F.lit(len(set(stages))).cast("int")


def cohort_summary(mart: DataFrame, stages: Sequence[str] | None = None) -> DataFrame:
    """Exact distinct patients, exact distinct sites and the number of stages picked."""
    cohort = cohort_filter(mart, stages)
    return cohort.agg(
        F.count_distinct("patient_id").alias("patients"),
        F.count_distinct("primary_site").alias("sites"),
        _stages_selected(cohort, stages).alias("stages_selected"),
    )


def patients_by_stage(mart: DataFrame, stages: Sequence[str] | None = None) -> DataFrame:
    """Distinct patients per picked stage (a patient counts at every stage it has)."""
    return (
        cohort_filter(mart, stages)
        .groupBy("ajcc_stage")
        .agg(F.count_distinct("patient_id").alias("patients"))
        .orderBy("ajcc_stage")
    )


def _sketch_count(column: str) -> F.Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(column), SKETCH_LG_ENTRIES)).cast("double")


def approx_cohort_summary(mart: DataFrame, stages: Sequence[str] | None = None) -> DataFrame:
    """Cohort summary with distinct counts from mergeable theta sketches."""
    cohort = cohort_filter(mart, stages)
    return cohort.agg(
        F.coalesce(_sketch_count("patient_id"), F.lit(0.0)).alias("patients_est"),
        F.coalesce(_sketch_count("primary_site"), F.lit(0.0)).alias("sites_est"),
        _stages_selected(cohort, stages).alias("stages_selected"),
    )


def approx_patients_by_stage(mart: DataFrame, stages: Sequence[str] | None = None) -> DataFrame:
    """Patients per picked stage from theta sketches, built partially per task and merged."""
    return (
        cohort_filter(mart, stages)
        .groupBy("ajcc_stage")
        .agg(F.coalesce(_sketch_count("patient_id"), F.lit(0.0)).alias("patients_est"))
        .orderBy("ajcc_stage")
    )


def treatment_mentions(mart: DataFrame, stages: Sequence[str] | None = None) -> DataFrame:
    """One row per element of the picked rows' treatment lists (null elements kept, empty lists none)."""
    return cohort_filter(mart, stages).select("patient_id", "ajcc_stage", F.explode("treatments").alias("treatment"))


def treatment_counts(mart: DataFrame, stages: Sequence[str] | None = None) -> DataFrame:
    """Mentions per treatment, compared exactly; null treatments form one group."""
    return treatment_mentions(mart, stages).groupBy("treatment").agg(F.count(F.lit(1)).alias("n"))


def top_treatments(mart: DataFrame, stages: Sequence[str] | None = None, n_top: int = 15) -> DataFrame:
    """The ``n_top`` most mentioned treatments, ties by treatment text, nulls last, ranked from 1."""
    order = [F.col("n").desc(), F.col("treatment").asc_nulls_last()]
    top = treatment_counts(mart, stages).orderBy(*order).limit(n_top)
    # The window runs over at most n_top rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "treatment", "n")


def _fill_pct(column: str) -> F.Column:
    # 100 * filled / total rounded half away from zero to one decimal, in exact integer arithmetic.
    tenths = F.expr(f"(2000 * count(`{column}`) + count(1)) div (2 * count(1))")
    return F.when(F.count(F.lit(1)) > 0, tenths / F.lit(10.0))


FILL_RATE_COLUMNS = {"primary_site": "site_fill_pct", "ajcc_stage": "stage_fill_pct"}


def fill_rates(mart: DataFrame, columns: dict[str, str] = FILL_RATE_COLUMNS) -> DataFrame:
    """Percent of rows where each column is not null (output name per column); null on an empty input."""
    return mart.agg(*[_fill_pct(c).alias(name) for c, name in columns.items()])


def dashboard_metrics(mart: DataFrame, stages: Sequence[str] | None = None, n_top: int = 15) -> DataFrame:
    """Every explorer panel for one pick as a long (panel, label, value) table."""
    summary = cohort_summary(mart, stages).select(F.inline(F.array(
        *[F.struct(F.lit("summary").alias("panel"), F.lit(k).alias("label"), F.col(k).cast("double").alias("value"))
          for k in ("patients", "sites", "stages_selected")]
    )))
    by_stage = patients_by_stage(mart, stages).select(
        F.lit("patients_by_stage").alias("panel"), F.col("ajcc_stage").alias("label"), F.col("patients").cast("double").alias("value")
    )
    top = top_treatments(mart, stages, n_top).select(
        F.lit("top_treatments").alias("panel"), F.coalesce("treatment", F.lit("(null)")).alias("label"),
        F.col("n").cast("double").alias("value"),
    )
    fills = fill_rates(mart).select(F.inline(F.array(
        F.struct(F.lit("fill_rate").alias("panel"), F.lit("primary_site").alias("label"), F.col("site_fill_pct").alias("value")),
        F.struct(F.lit("fill_rate").alias("panel"), F.lit("ajcc_stage").alias("label"), F.col("stage_fill_pct").alias("value")),
    ))).where(F.col("value").isNotNull())
    return summary.unionByName(by_stage).unionByName(top).unionByName(fills)


def baseline_table(mart: DataFrame, demographics: DataFrame, notes: DataFrame, stages: Sequence[str] | None = None) -> DataFrame:
    """How the patients at each stage divide by sex, vital status and age at their first dated note.

    Every characteristic comes from one row per patient and is counted in the
    same pass; ``percent`` is the share of the stage's patients.
    """
    patients = cohort_filter(mart, stages).select("ajcc_stage", "patient_id").distinct()
    first_notes = notes.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(F.min("note_date").alias("first_note"))
    known = demographics.select("patient_id", "birth_date", "sex", "vital_status")
    joined = patients.join(known, "patient_id", "left").join(first_notes, "patient_id", "left")
    values = {
        "sex": sex_group(F.col("sex")), "vital_status": F.coalesce("vital_status", F.lit("unknown")),
        "age_group": age_group(F.col("birth_date"), F.col("first_note")),
    }
    described = joined.select("ajcc_stage", F.inline(F.array(*[
        F.struct(F.lit(name).alias("characteristic"), value.alias("value")) for name, value in values.items()])))
    counted = described.groupBy("ajcc_stage", "characteristic", "value").agg(F.count(F.lit(1)).alias("patients"))
    total = F.sum("patients").over(Window.partitionBy("ajcc_stage", "characteristic"))  # a few values each
    return counted.withColumn("percent", 100 * F.col("patients") / total)
