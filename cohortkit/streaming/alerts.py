"""File-name alerts as a continuous job over the object-created event feed."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortkit.operators.files import file_name_alerts

FILE_EVENT_SCHEMA = (
    "event_id string, received_at timestamp_ntz, records array<struct<s3:struct<object:struct<key:string>>>>"
)


def alert_stream(spark: SparkSession, events_path: str, alerts_path: str, checkpoint: str,
                 trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append one alert per badly named object as event files land; exactly once across restarts.

    The job is stateless per event, so the Parquet file sink (whose commit log
    lives in the output folder) gives exactly-once output without a custom
    writer.
    """
    reader = spark.readStream.schema(FILE_EVENT_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    alerts = file_name_alerts(reader.parquet(events_path))
    writer = (
        alerts.writeStream.format("parquet")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()
