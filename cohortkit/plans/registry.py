"""The registry build: extraction table, patient history and the marts, written in order.

``RegistryBuild`` owns one run's folder.  Each table is written once (a new
version of a ``VersionedTable``) the first time it is needed and read back
from storage afterwards, so later steps never recompute earlier ones and a
lost executor only costs the step that was running.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.time import ntz
from cohortkit.operators import extraction as ex
from cohortkit.operators import history as hist
from cohortkit.operators import marts
from cohortkit.operators import quality
from cohortkit.session import fresh_folder
from cohortkit.sources.storage import BatchTable, VersionedTable
from cohortkit.sources.tables import read_table

# The two snapshot runs of the registry build: one early, one covering every reply.
SNAPSHOT_RUNS = (dt.datetime(2025, 1, 1), dt.datetime(2027, 6, 1))
# Monthly replay for the history backfill: first instants of 2023-02 .. 2027-03.
BACKFILL_FIRST_MONTH = "2023-02-01"
BACKFILL_LAST_MONTH = "2027-03-01"


class RegistryBuild:
    """One run of the registry build over the raw tables of ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None,
                 snapshot_runs=SNAPSHOT_RUNS, load_crosswalk: bool = False, replied_before: dt.datetime | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root or fresh_folder(spark, "registry")
        self.snapshot_runs = tuple(snapshot_runs)
        self.load_crosswalk = load_crosswalk
        self.replied_before = replied_before  # leaves out later replies; None takes all

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{name}")

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def extraction_store(self) -> DataFrame:
        """The extraction table with replied_at kept for snapshot runs (full refresh)."""
        replies = self.raw("model_replies")
        if self.replied_before is not None:
            replies = replies.where(F.col("replied_at") < ntz(self.replied_before))
        parsed = ex.extract_replies(replies, keep=("replied_at",))
        return self.table("extractions").write(parsed)

    @property
    def extractions(self) -> DataFrame:
        return self.extraction_store.select(*ex.EXTRACTION_COLUMNS)

    @property
    def staged(self) -> DataFrame:
        return ex.stage_extractions(self.extraction_store)

    @cached_property
    def crosswalk(self) -> DataFrame:
        """The site crosswalk; loaded into this run's folder (replacing it) when the build owns the seed."""
        seed = self.raw("site_crosswalk").select("site_label", "icdo3_code")
        return self.table("site_crosswalk").write(seed) if self.load_crosswalk else seed

    @cached_property
    def history(self) -> DataFrame:
        """Patient history after the snapshot runs, each run written before the next reads it.

        A build whose folder already holds a history continues it.  The last run
        covers every reply; runs before it see the replies dated before them.
        """
        store = self.table("patient_history")
        current = store.read() if store.exists() else hist.empty_history(self.spark)
        for as_of in self.snapshot_runs:
            hist.check_run_order(current, as_of)
            rows = self.extraction_store
            if as_of != self.snapshot_runs[-1]:
                rows = rows.where(F.col("replied_at") < ntz(as_of))
            current = store.write(hist.snapshot(current, hist.latest_per_patient(rows), as_of))
        return current

    @property
    def current_versions(self) -> DataFrame:
        return hist.current_versions(self.history)

    @cached_property
    def diagnoses(self) -> DataFrame:
        return self.table("fct_diagnoses").write(marts.diagnoses_fact(self.staged, self.crosswalk))

    @cached_property
    def encounters(self) -> DataFrame:
        return self.table("fct_encounter").write(marts.encounters_fact(self.staged, self.current_versions))

    @cached_property
    def cohort_mart(self) -> DataFrame:
        return self.table("cohort_data_mart").write(marts.cohort_mart(self.current_versions, self.diagnoses))

    @property
    def run_log(self) -> BatchTable:
        """One row per run on this folder: what it did to the history, and whether its data tests passed."""
        return BatchTable(self.spark, f"{self.root}/run_log")

    def record_run(self, as_of: dt.datetime) -> str:
        """Add this run to the run log; returns its status, which is failed if a data test failed."""
        status, at = "failed" if self.failed_tests else "succeeded", ntz(as_of)
        changes = self.history.agg(
            F.count_if(F.col("valid_from") == at).alias("versions_opened"),
            F.count_if(F.col("valid_to") == at).alias("versions_closed"),
            F.count(F.lit(1)).alias("versions"),
        )
        record = changes.select(
            at.alias("as_of"), F.lit(self.extraction_store.count()).alias("extractions"), "*",
            F.lit(self.cohort_mart.count()).alias("cohort_rows"),
            F.lit(len(self.failed_tests)).cast("long").alias("failed_tests"), F.lit(status).alias("status"),
        )
        self.run_log.write_batch(record, self.run_log.next_batch_id())
        return status

    def quality_report(self, fail: bool = False) -> DataFrame:
        """Run the five data tests on the written marts, write the report, optionally raise on failure."""
        report = self.table("quality_report").write(quality.quality_report(self.diagnoses, self.cohort_mart))
        failed = report.where(~F.col("passed")).select("model", "column_name", "test").collect()
        self.failed_tests = [tuple(r) for r in failed]
        if fail and failed:
            raise quality.DataTestFailure(f"data tests failed: {self.failed_tests}")
        return report
