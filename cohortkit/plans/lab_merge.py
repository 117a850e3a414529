"""One insert-only batch merge of raw lab rows into a curated lab table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.time import ntz
from cohortkit.operators import labs
from cohortkit.sources.storage import BatchTable


def batch_merge(spark: SparkSession, raw: DataFrame, split, merged_at, root: str) -> DataFrame:
    """Curate the rows loaded before ``split`` as the existing table, then merge the rest once.

    Returns the inserted rows as appended to the table (batch 1).
    """
    split_at = ntz(split)
    table = BatchTable(spark, f"{root}/lab_results")
    existing = labs.type_lab_values(raw.where(F.col("_loaded_at") < split_at)).withColumn(
        "merged_at", F.lit(None).cast("timestamp_ntz")
    )
    table.write_batch(existing, 0)
    target = table.read(schema=labs.CURATED_SCHEMA)
    source = raw.where(F.col("_loaded_at") >= split_at)
    inserted = labs.merge_insert_only(target, source, merged_at)
    table.write_batch(inserted, 1)
    return spark.read.schema(labs.CURATED_SCHEMA).parquet(table.batch_path(1))
