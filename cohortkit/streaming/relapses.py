"""Watch PSA results as they arrive and keep each patient's first relapse."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.operators.progression import first_relapses, results_by_time
from cohortkit.sources.storage import BatchTable, VersionedTable

RESULTS_SCHEMA = "patient_id string, collected_at timestamp_ntz, lowest double, greatest double"
RELAPSES_SCHEMA = "patient_id string, relapse_at timestamp_ntz, psa double, nadir double"


class RelapseWatch:
    """A folder with the results seen so far (``results``), one row per relapsed patient (``relapses``) and the checkpoint.

    Results may arrive in any order.  Each micro-batch adds its results to those
    seen and works out anew the patients that it names, so a late result revises
    the stored row.  A micro-batch that is run again replaces its own results and
    changes nothing else.  Every ``compact_every`` micro-batches, the results seen
    are put together in one folder.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 20):
        self.spark, self.root, self.compact_every = spark, root.rstrip("/"), compact_every
        self.results = BatchTable(spark, f"{self.root}/results")
        self.stored = VersionedTable(spark, f"{self.root}/relapses")

    def relapses(self) -> DataFrame:
        """One row per relapsed patient, as of the last micro-batch."""
        return self.stored.read() if self.stored.exists() else self.spark.createDataFrame([], RELAPSES_SCHEMA)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of raw lab rows and revise the relapses of its patients."""
        self.results.write_batch(results_by_time(batch), batch_id)
        arrived = self.spark.read.schema(RESULTS_SCHEMA).parquet(self.results.batch_path(batch_id))
        named = arrived.select("patient_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if named.isEmpty():
                return
            seen = self.results.read(RESULTS_SCHEMA).join(named, "patient_id", "left_semi")
            others = self.relapses().join(named, "patient_id", "left_anti")
            self.stored.write(others.unionByName(first_relapses(seen)))
        finally:
            named.unpersist()
        if (batch_id + 1) % self.compact_every == 0:
            self.results.compact(batch_id, rewrite=True)

    def start(self, labs: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Run over a stream of raw lab rows; by default until all that has arrived is taken."""
        writer = labs.writeStream.foreachBatch(self.take).option("checkpointLocation", f"{self.root}/checkpoint")
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def lab_arrivals(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of a raw lab table as a stream, with the columns that the watch needs."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = path.rstrip("/").rsplit("/", 1)
    pattern = f"{folder}/{{{name}}}"  # matches the table alone; a stream takes a table of one file only by a pattern
    return reader.parquet(pattern).select("patient_id", "test_name", "test_value", F.col("collected_at").cast("timestamp_ntz"))
