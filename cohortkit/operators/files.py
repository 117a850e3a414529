"""File-name checks on object-created events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.labs import EXPECTED_LAB_FILE_FORM, lab_file_name_ok

ALERT_PREFIX = "Rejected file with bad name: "


def event_keys(events: DataFrame) -> DataFrame:
    """One row per record of each event with its object key (null records give none)."""
    return events.select("event_id", F.explode("records").alias("_r")).select(
        "event_id", F.col("_r.s3.object.key").alias("key")
    )


def file_name_alerts(events: DataFrame) -> DataFrame:
    """One advisory alert per created object whose file name breaks the lab naming rule."""
    keys = event_keys(events).where(F.col("key").isNotNull())
    message = F.concat(F.lit(ALERT_PREFIX), F.col("key"), F.lit(f". Expected {EXPECTED_LAB_FILE_FORM}"))
    return keys.where(~lab_file_name_ok(F.col("key"))).select("event_id", "key", message.alias("message"))
