"""The nightly registry build as one job.

Order: extraction table (full refresh), site crosswalk, patient snapshot,
then the diagnoses, encounters and cohort marts that read it, then the five
data tests.  The snapshot runs before the marts, so a first run works and
later runs never lag a snapshot behind.  A failing data test marks the run
failed in its run record after the marts and the report are written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.quality import DataTestFailure
from cohortkit.plans.registry import RegistryBuild

@dataclass
class NightlyRun:
    root: str
    cohort_mart: DataFrame
    quality_report: DataFrame
    failed_tests: list
    status: str


def run_nightly(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                root: str | None = None, raise_on_failure: bool = True,
                replied_before: dt.datetime | None = None) -> NightlyRun:
    """Build all tables under ``root`` as of a moment, by default now.

    Runs on one ``root`` continue its patient history and its run log, and
    replace all other tables.  With ``replied_before``, later replies are left
    out, as if they had not arrived.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    build = RegistryBuild(spark, tables_dir, root=root, snapshot_runs=(as_of,), load_crosswalk=True,
                          replied_before=replied_before)
    build.extraction_store
    build.crosswalk
    build.history
    build.diagnoses
    build.encounters
    mart = build.cohort_mart
    report = build.quality_report(fail=False)
    status = build.record_run(as_of)
    if raise_on_failure and build.failed_tests:
        raise DataTestFailure(f"nightly build at {as_of} failed data tests: {build.failed_tests}")
    return NightlyRun(build.root, mart, report, build.failed_tests, status)


def run_series(spark: SparkSession, tables_dir: str, runs: list[tuple[dt.datetime, dt.datetime | None]], root: str) -> DataFrame:
    """Nightly runs in order on one stored warehouse, each given by its date and the date up to which replies had arrived.

    Returns the warehouse's run log.  A run whose data tests fail is marked
    there and doesn't stop later ones.
    """
    for as_of, replied_before in runs:
        run_nightly(spark, tables_dir, as_of, root, raise_on_failure=False, replied_before=replied_before)
    return RegistryBuild(spark, tables_dir, root=root).run_log.read()
