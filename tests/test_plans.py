"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from cohortkit.operators import cohort, history, labs, marts
from cohortkit.plans import jobs
from cohortkit.plans.registry import RegistryBuild


def plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def small_build(spark, data_root):
    return RegistryBuild(spark, f"{data_root}/sf0.001")


def test_equality_filter_reaches_the_scan(spark, data_root):
    curated = jobs.curated_labs(spark, f"{data_root}/sf0.001")
    text = plan(labs.labs_named(curated))
    assert "EqualTo(test_name,PSA)" in text
    assert "EqualTo" not in plan(labs.labs_matching(curated)).split("PushedFilters")[1].split("\n")[0]


def test_counts_aggregate_before_the_shuffle(spark, data_root, small_build):
    curated = jobs.curated_labs(spark, f"{data_root}/sf0.001")
    text = plan(labs.lab_counts(labs.labs_named(curated), small_build.current_versions))
    assert "partial_count" in text
    assert plan(history.latest_per_patient(small_build.extractions)).count("partial_max") >= 1


def test_mart_queries_read_only_their_columns(small_build):
    text = plan(cohort.patients_by_stage(small_build.cohort_mart))
    read_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas == ["ReadSchema: struct<patient_id:string,ajcc_stage:string>"]
    assert "IsNotNull(ajcc_stage)" in text


def test_lookup_is_broadcast_and_top_k_is_bounded(small_build):
    assert "BroadcastHashJoin" in plan(marts.diagnoses_fact(small_build.staged, small_build.crosswalk))
    assert "TakeOrderedAndProject" in plan(cohort.top_treatments(small_build.cohort_mart))


def test_merging_a_small_batch_never_shuffles_the_curated_table(spark):
    from cohortkit.operators.labs import merge_insert_only
    from cohortkit.session import fresh_folder

    path = fresh_folder(spark, "curated-plan")
    spark.range(50_000).selectExpr("concat('R', id) result_id").write.parquet(path)
    batch = spark.createDataFrame([("R1", None, None, None, None), ("new", None, None, None, None)],
                                  "result_id string, patient_id string, test_name string, test_value string, collected_at timestamp_ntz")
    merged = merge_insert_only(spark.read.parquet(path), batch, "2027-01-01 00:00:00")
    assert [row["result_id"] for row in merged.collect()] == ["new"]
    lines = merged._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].splitlines()
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line)
    above = [line for line in reversed(lines[:scan])]
    # The first thing done with the table's ids is the join with the batch's, which are broadcast.
    assert "Join" in next(line for line in above if "Join" in line or "Exchange" in line)
