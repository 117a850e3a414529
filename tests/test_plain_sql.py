"""Jobs against their plain SQL versions, run by DuckDB over the same raw tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from cohortkit.plans import jobs
from cohortkit.plans.sql_versions import plain_sql
from tests import brute

TABLES = ["clinical_notes", "lab_results_raw", "model_replies", "gold_labels", "pathology_files", "file_events",
          "patient_demographics", "site_crosswalk"]


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(plain_sql()))
def test_job_matches_plain_sql(spark, tables_dir, duck, name):
    cursor = duck.execute(plain_sql()[name])
    columns = [d[0] for d in cursor.description]
    expected = brute.bag([dict(zip(columns, row)) for row in cursor.fetchall()], columns)
    got = getattr(jobs, name)(spark, tables_dir)
    assert got.columns == columns
    assert brute.spark_bag(got, columns) == expected
