"""Prescreening for a clinical trial: which patients meet its entry criteria, as far as the registry can tell."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import normalised
from cohortkit.functions.time import full_years


@dataclass(frozen=True)
class Trial:
    """Entry criteria.  The defaults are those of a trial for advanced lung cancer with an EGFR mutation."""

    site_code: str = "C34"  # start of the site codes that count
    stages: str = r"^(III|IV)[ABC]?\z"
    biomarker: str = "egfr"
    excluded_treatment: str = "osimertinib"
    least_age: int = 18
    age_on: dt.date = dt.date(2027, 1, 1)
    kidney_test: str = "Creatinine"
    most_kidney_value: float = 1.5


def lists(items: Column, item: str) -> Column:
    """Whether a list holds an item, without regard to case and outer white space; false for a null list."""
    return F.coalesce(F.exists(items, lambda x: F.coalesce(normalised(x) == item, F.lit(False))), F.lit(False))


def prescreen(diagnoses: DataFrame, demographics: DataFrame, labs: DataFrame, trial: Trial = Trial()) -> DataFrame:
    """Per patient with a diagnosis of the trial's site: every criterion, and whether the patient is a candidate.

    A criterion is null when nothing is known about it.  One that is false
    excludes the patient; else one that is null leaves the case unclear.  All
    of a patient's diagnoses and results are reduced by aggregates that start
    before the shuffle.
    """
    at_site = F.coalesce(F.col("primary_site_code").startswith(trial.site_code), F.lit(False))
    cases = diagnoses.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.max(at_site).alias("_at_site"),
        F.max(F.when(at_site, F.col("ajcc_stage").rlike(trial.stages))).alias("stage_ok"),
        F.max(at_site & lists(F.col("biomarkers"), trial.biomarker)).alias("marker_ok"),
        (~F.max(lists(F.col("treatments"), trial.excluded_treatment))).alias("untreated_ok"),
    ).where("_at_site")
    old_enough = F.coalesce(full_years(F.col("birth_date"), F.lit(trial.age_on)) >= trial.least_age, F.lit(False))
    people = demographics.select(
        "patient_id", F.when(F.col("birth_date").isNotNull(), old_enough).alias("adult_ok"),
        F.when(F.col("vital_status") == "alive", True).when(F.col("vital_status") == "deceased", False).alias("alive_ok"))
    results = labs.where(
        (F.col("test_name") == trial.kidney_test) & F.col("patient_id").isNotNull()
        & F.col("test_value_num").isNotNull() & F.col("collected_at").isNotNull())
    latest = results.groupBy("patient_id").agg(F.max(F.struct("collected_at", "test_value_num")).alias("_latest"))
    kidneys = latest.select("patient_id", (F.col("_latest.test_value_num") <= trial.most_kidney_value).alias("kidney_ok"))
    joined = cases.join(people, "patient_id", "left").join(kidneys, "patient_id", "left")
    criteria = ["stage_ok", "marker_ok", "untreated_ok", "adult_ok", "alive_ok", "kidney_ok"]
    met = F.array(*criteria)
    status = F.when(F.array_contains(F.array_compact(met), False), "excluded").when(
        F.exists(met, lambda x: x.isNull()), "unclear").otherwise("candidate")
    return joined.select("patient_id", *criteria, status.alias("status"))
