"""Session helpers: a local session for tests and tools, and the work folder.

Jobs that write tables need a folder every executor can reach.  On a cluster
that folder is the one named by ``spark.checkpoint.dir``; it is read from the
session and never replaced.  Only when a session has none (a local test run)
is a fresh temporary folder set as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cohortkit") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE on, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the directory already set on the
    context).  When neither is set, a local session gets a fresh
    temporary folder; on a cluster that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cohortkit-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/cohortkit/{name}-{uuid.uuid4().hex[:12]}"


def small_files_session(spark: SparkSession) -> SparkSession:
    """A session like ``spark`` for reading many small files; ``spark`` keeps its own settings.

    By default Spark lists given files with up to 10,000 tasks and reads no more
    than 32 small files in one.  Starting such a task takes longer than its
    work, so here a few tasks per core list the files, and hundreds of files
    are read in one.
    """
    session = spark.newSession()
    settings = dict(spark.conf.getAll) | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": str(256 << 10),
    }
    for key, value in settings.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def scale_settings(input_bytes: int, partition_bytes: int = 512 << 20) -> dict[str, str]:
    """Runtime SQL settings sized for jobs reading about ``input_bytes`` of Parquet.

    Shuffles start with one partition per ``partition_bytes`` of input
    (between 200 and 200,000) and adaptive execution coalesces small ones and
    splits skewed ones; scans split files at the same size, so tasks stay
    well inside executor memory at any scale.
    """
    partitions = min(200_000, max(200, -(-input_bytes // partition_bytes)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes // 2),
    }


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def apply_scale_settings(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Set ``scale_settings`` for the size of ``tables_dir`` on the session and return them."""
    settings = scale_settings(folder_bytes(spark, tables_dir))
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
