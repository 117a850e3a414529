"""Table storage on Parquet folders, without a transactional table format.

Two layouts cover every table the library writes:

* ``VersionedTable``: each full refresh writes a new ``v=<n>`` folder and the
  newest complete one (it holds ``_SUCCESS``) is the table.  A job may read the
  current version while it writes the next, which a plain overwrite of the
  folder being read cannot do.  A failed write leaves the previous version in
  place, so a rerun never sees half a table.
* ``BatchTable``: an append-only table made of ``batch=<id>`` folders.  A batch
  is written with overwrite under its own id, so replaying the same batch id
  (a retried streaming micro-batch, a rerun load) replaces it instead of adding
  rows twice.  Where a stream reads the table, ``publish_batch`` shows each
  batch once and whole, and a replay changes nothing.

Paths go through the Hadoop file system API, so the same code works on local
disk, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

NO_BATCH = 2**63  # above every batch id


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path``; empty when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def _numbered(names: list[str], prefix: str) -> list[int]:
    out = []
    for name in names:
        if name.startswith(prefix):
            tail = name[len(prefix):]
            if tail.isdigit():
                out.append(int(tail))
    return sorted(out)


class VersionedTable:
    """A table replaced as a whole on every write; readers see the newest complete version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:06d}"

    def versions(self) -> list[int]:
        done = []
        for version in _numbered(child_names(self.spark, self.path), "v="):
            if path_exists(self.spark, f"{self._version_path(version)}/_SUCCESS"):
                done.append(version)
        return done

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"table {self.path} has no complete version")
        return self.spark.read.parquet(self._version_path(versions[-1]))

    def write(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the next version, a folder per value of ``partition_by``, and return it as read back."""
        existing = _numbered(child_names(self.spark, self.path), "v=")
        version = (existing[-1] + 1) if existing else 1
        target = self._version_path(version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)


class BatchTable:
    """An append-only table whose batches are idempotent under their ids.

    ``compact`` folds every complete batch up to an id into one
    ``compact=<id>`` folder; readers then read that folder plus the later
    batches, so a long-running stream does not list and open one folder per
    micro-batch forever.  Batch folders are kept, so a request for an older
    prefix (a replayed micro-batch) still reads exactly the batches before it.

    Jobs that append to one table each name themselves as its ``writer``: batch
    ids then count per writer, and no writer replaces another's batches.  A
    full read returns the batches of all writers.
    """

    def __init__(self, spark: SparkSession, path: str, writer: str = ""):
        self.spark = spark
        self.path = path.rstrip("/")
        self.writer = f"{writer}-" if writer else ""

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={self.writer}{batch_id}"

    def _other_batches(self) -> list[str]:
        """Complete batches of the table's other writers."""
        names = [name for name in child_names(self.spark, self.path) if name.startswith("batch=")]
        others = [name for name in names if not _numbered([name], f"batch={self.writer}")]
        return [f"{self.path}/{name}" for name in sorted(others) if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS")]

    def compact_path(self, through: int) -> str:
        return f"{self.path}/compact={self.writer}{through}"

    def _complete(self, prefix: str, path_of) -> list[int]:
        return [i for i in _numbered(child_names(self.spark, self.path), prefix)
                if path_exists(self.spark, f"{path_of(i)}/_SUCCESS")]

    def batch_ids(self) -> list[int]:
        return self._complete(f"batch={self.writer}", self.batch_path)

    def compactions(self) -> list[int]:
        return self._complete(f"compact={self.writer}", self.compact_path)

    def next_batch_id(self) -> int:
        ids = _numbered(child_names(self.spark, self.path), f"batch={self.writer}")
        return (ids[-1] + 1) if ids else 0

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.batch_path(batch_id))

    def publish_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Write a batch under a hidden name and rename it when it is whole; a batch already there stays as it is.

        Returns whether this call published the batch.  A stream that reads the
        table takes each file once, so a finished batch must never be written anew.
        """
        fs, target = _fs(self.spark, self.batch_path(batch_id))
        if fs.exists(target):
            return False
        written = f"{self.path}/_writing-{uuid.uuid4().hex}"
        df.write.parquet(written)
        if fs.rename(_fs(self.spark, written)[1], target):
            return True
        if not fs.exists(target):
            raise OSError(f"could not publish {target.toString()}")
        return False

    def read_own(self, schema) -> DataFrame:
        """The complete batches of this writer alone."""
        return self.read(schema, before=NO_BATCH)

    def _paths(self, before: int | None) -> list[str]:
        ids = [i for i in self.batch_ids() if before is None or i < before]
        usable = [c for c in self.compactions() if before is None or c < before]
        others = self._other_batches() if before is None else []
        if usable:
            base = usable[-1]
            return [self.compact_path(base)] + [self.batch_path(i) for i in ids if i > base] + others
        return [self.batch_path(i) for i in ids] + others

    def read(self, schema=None, before: int | None = None) -> DataFrame | None:
        """All complete batches (or those with id below ``before``); ``None`` when there are none."""
        paths = self._paths(before)
        if not paths:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def compact(self, through: int | None = None, rewrite: bool = False) -> int | None:
        """Fold the complete batches up to ``through`` (default: all) into one folder; returns its id.

        An existing compaction of the same batches is kept unless ``rewrite``
        (a replayed batch may have rewritten the last of them).
        """
        ids = self.batch_ids()
        if through is not None:
            ids = [i for i in ids if i <= through]
        if not ids:
            return None
        last = ids[-1]
        if last in self.compactions() and not rewrite:
            return last
        # Never read the folder that is written: start from the compaction before it.
        earlier = self._paths(last) + [self.batch_path(last)]
        rows = self.spark.read.parquet(*earlier)
        rows.write.mode("overwrite").parquet(self.compact_path(last))
        return last


def materialize(spark: SparkSession, df: DataFrame, root: str, name: str, layer: str | None = None,
                kind: str = "table", default_layer: str = "staging") -> DataFrame:
    """Publish ``df`` as a view or a table of a layer.

    The layer name is used as given, trimmed, or ``default_layer`` when it is
    empty.  A view is a temporary view named ``<layer>_<name>`` that stays
    lazy; a table is written as the next version of ``<root>/<layer>/<name>``
    and returned as read back.
    """
    schema = (layer or "").strip() or default_layer
    if kind == "view":
        df.createOrReplaceTempView(f"{schema}_{name}")
        return df
    if kind != "table":
        raise ValueError(f"unknown kind {kind!r}")
    return VersionedTable(spark, f"{root.rstrip('/')}/{schema}/{name}").write(df)
