"""Physical layout jobs: rewriting a table clustered by a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.labs import cluster_by


def cluster_table(spark: SparkSession, df: DataFrame, keys: list[str], path: str, files: int | None = None) -> DataFrame:
    """Write ``df`` in files ordered by ``keys`` and read it back.

    The key ranges of two files share at most one value.  An equality filter on
    the key reads only the files that hold its value, as Parquet statistics
    skip the others; a very frequent value fills several files of usual size.
    There are as many files as the session has shuffle partitions, unless
    ``files`` says otherwise.
    """
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cluster_by(df, keys, files).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
