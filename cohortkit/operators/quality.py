"""Data tests on the marts and the quality gate that runs them.

Each test returns its failing rows, so a failure can be inspected; the report
counts them per test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stages accepted by the cohort mart test.  Other real stages (IA, IIIC, ...)
# are reported on purpose; null passes.
ACCEPTED_STAGES = ("I", "II", "IIA", "IIB", "III", "IIIA", "IIIB", "IV")


class DataTestFailure(RuntimeError):
    """Raised after a quality report has been written when any test failed."""


def not_null_failures(diagnoses: DataFrame, mart: DataFrame) -> DataFrame:
    """Rows failing the not-null tests on diagnosis_id, diagnoses.patient_id and cohort_mart.patient_id."""
    def failing(df, model, column, diagnosis_id):
        return df.where(F.col(column).isNull()).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"),
            diagnosis_id.cast("string").alias("diagnosis_id"), F.col("patient_id"),
        )

    return (
        failing(diagnoses, "diagnoses", "diagnosis_id", F.col("diagnosis_id"))
        .unionByName(failing(diagnoses, "diagnoses", "patient_id", F.col("diagnosis_id")))
        .unionByName(failing(mart, "cohort_mart", "patient_id", F.lit(None)))
    )


def unique_failures(diagnoses: DataFrame) -> DataFrame:
    """Non-null diagnosis ids occurring more than once."""
    return (
        diagnoses.where(F.col("diagnosis_id").isNotNull())
        .groupBy("diagnosis_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def accepted_value_failures(df: DataFrame, column: str = "ajcc_stage", accepted: Sequence[str] = ACCEPTED_STAGES) -> DataFrame:
    """Non-null values outside ``accepted`` (compared exactly) with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(accepted)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def quality_report(diagnoses: DataFrame, mart: DataFrame, accepted: Sequence[str] = ACCEPTED_STAGES) -> DataFrame:
    """The five data tests with their failure counts and pass flags."""
    nulls = not_null_failures(diagnoses, mart)

    def null_count(model, column):
        return nulls.where((F.col("model") == model) & (F.col("column_name") == column)).agg(
            F.count(F.lit(1)).alias("failures")
        ).select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit("not_null").alias("test"), "failures")

    def row_count(df, model, column, test):
        return df.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"), "failures"
        )

    parts = [
        null_count("diagnoses", "diagnosis_id"),
        row_count(unique_failures(diagnoses), "diagnoses", "diagnosis_id", "unique"),
        null_count("diagnoses", "patient_id"),
        null_count("cohort_mart", "patient_id"),
        row_count(accepted_value_failures(mart, "ajcc_stage", accepted), "cohort_mart", "ajcc_stage", "accepted_values"),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select("model", "column_name", "test", F.col("failures").cast("long"), (F.col("failures") == 0).alias("passed"))
