"""Parallel read of a relational table over JDBC, sliced by ranges of a text key.

Spark's numeric ``partitionColumn`` slicing does not apply to a text key such
as patient_id, so the read is split by ``predicates``: one WHERE clause per
slice, built from boundary values, plus one for null keys.  Every row
satisfies exactly one clause, whatever the key distribution and however the
database sorts text, so slices neither drop nor repeat rows; a heavy key range
only makes one slice larger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.storage import VersionedTable

DEMOGRAPHICS_COLUMNS = ("patient_id", "birth_date", "sex", "postal_prefix", "vital_status", "source_updated_at")


def _literal(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def key_range_predicates(column: str, boundaries: list[str]) -> list[str]:
    """WHERE clauses that split all rows into disjoint slices at the ``boundaries``.

    A row belongs to the first boundary that is greater than its key, or to the
    last slice.  Each clause names the boundaries before it, so slices stay
    disjoint where the database sorts otherwise than Python, by case for example.
    """
    bounds = [_literal(value) for value in sorted(set(boundaries))]
    if not bounds:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    reached = [f"{column} >= {bound}" for bound in bounds]
    clauses = [" AND ".join([*reached[:i], f"{column} < {bound}"]) for i, bound in enumerate(bounds)]
    return [*clauses, " AND ".join(reached), f"{column} IS NULL"]


def sample_boundaries(spark: SparkSession, url: str, table: str, column: str, properties: dict,
                      slices: int, sample_rows: int = 10_000) -> list[str]:
    """Boundaries from a sample of about ``sample_rows`` keys, evenly spaced in key order."""
    keys = spark.read.jdbc(url, f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL) keys", properties=properties)
    total = keys.count()
    if total == 0:
        return []
    fraction = min(1.0, sample_rows / total)
    sample = sorted(r[0] for r in keys.sample(fraction=fraction, seed=17).collect())
    step = max(1, len(sample) // slices)
    return sample[step::step][: slices - 1]


def load_demographics(spark: SparkSession, url: str, table: str, properties: dict, target: VersionedTable,
                      key: str = "patient_id", slices: int = 8, boundaries: list[str] | None = None) -> DataFrame:
    """Read the demographics table in key-range slices and overwrite the raw demographics table."""
    bounds = boundaries if boundaries is not None else sample_boundaries(spark, url, table, key, properties, slices)
    source = spark.read.jdbc(url, table, predicates=key_range_predicates(key, bounds), properties=properties)
    return target.write(source.select(*DEMOGRAPHICS_COLUMNS))
