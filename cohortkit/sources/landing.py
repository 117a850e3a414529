"""Landing of whole-file JSON documents (pathology reports).

Files are picked from a shared landing folder by a regular expression on
their relative path, read whole, split into one document per element of the
outer array, and appended to the raw table with their file name.  Files
already landed are skipped; files that do not parse are recorded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.documents import PATHOLOGY_FILE_PATTERN, json_documents
from cohortkit.operators.pathology import picked
from cohortkit.session import small_files_session
from cohortkit.sources.files import landed_files, relative_file
from cohortkit.sources.storage import BatchTable

RAW_DOCUMENT_SCHEMA = "doc string, _file string"
FAILED_FILE_SCHEMA = "_file string"


@dataclass
class JsonLanding:
    batch_id: int
    documents: DataFrame
    failed_files: DataFrame


def read_whole_files(spark: SparkSession, landing: str, paths: list[str]) -> DataFrame:
    """(``_file``, ``body``) of files under ``landing``, each read whole."""
    return small_files_session(spark).read.text(paths, wholetext=True).select(
        relative_file(spark, landing).alias("_file"), F.col("value").alias("body")
    )


def land_json_files(spark: SparkSession, landing: str, raw: BatchTable, failed: BatchTable,
                    pattern: str = PATHOLOGY_FILE_PATTERN) -> JsonLanding:
    """Land new picked files: documents to ``raw``, unparseable files to ``failed``.

    Files already landed are told by their names and not read again; new ones
    are parsed once for both tables.
    """
    landed = raw.read(schema=RAW_DOCUMENT_SCHEMA)
    seen = landed.select("_file").unionByName(failed.read(schema=FAILED_FILE_SCHEMA)).distinct()
    new = landed_files(spark, landing).where(picked(F.col("_file"), pattern)).join(seen, "_file", "left_anti").select("path").collect()
    batch_id = raw.next_batch_id()
    if new:
        files = read_whole_files(spark, landing, [row["path"] for row in new])
        parsed = files.select("_file", json_documents(F.col("body")).alias("docs")).persist(StorageLevel.MEMORY_AND_DISK)
    else:
        parsed = spark.createDataFrame([], "_file string, docs array<string>")
    try:
        raw.write_batch(parsed.select(F.explode("docs").alias("doc"), "_file"), batch_id)
        failed.write_batch(parsed.where(F.col("docs").isNull()).select("_file"), batch_id)
    finally:
        parsed.unpersist()
    return JsonLanding(
        batch_id,
        spark.read.schema(RAW_DOCUMENT_SCHEMA).parquet(raw.batch_path(batch_id)),
        spark.read.schema(FAILED_FILE_SCHEMA).parquet(failed.batch_path(batch_id)),
    )
