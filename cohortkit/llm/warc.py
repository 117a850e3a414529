"""A Spark data source for WARC web archives, and the archiving of pages in it.

Archives are gzip files with one member per record.  Each member names its own
length in the gzip "sl" (skip length) field, so a reader inflates a record's
headers first and jumps over payloads that nobody asked for.  Archives of other
writers, plain or without skip lengths, are read record by record.

    register(spark)
    spark.read.format("warc").load(folder).where("record_type = 'response'")

Equality, ``IN`` and prefix filters on the header columns reach the reader.
"""

from __future__ import annotations

import datetime
import gzip
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SKIP_FIELD = struct.Struct("<10sH2sHII")  # gzip header, length of extra fields, "sl", 8, member's and record's length
PARTITION_BYTES = 32 << 20
MANIFEST = "_archives"


def header_value(value: str) -> str:
    """A value for one header line: control characters are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda found: f"%{ord(found[0]):02X}", value)


def record_bytes(row: dict, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP headers of its payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (row["payload"] or b"")
    lines = [
        ("WARC-Type", row["record_type"]),
        ("WARC-Record-ID", f"<{row['record_id']}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", row["target_uri"]),
        ("WARC-Payload-Digest", row["payload_digest"] and f"sha1:{row['payload_digest']}"),
        ("WARC-Refers-To", row["refers_to"] and f"<{row['refers_to']}>"),
        ("WARC-Profile", IDENTICAL_PAYLOAD if row["record_type"] == "revisit" else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{name}: {header_value(value)}\r\n" for name, value in lines if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(record: bytes) -> bytes:
    """A gzip member that tells its own length."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(record) + deflate.flush() + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    start = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff"
    return SKIP_FIELD.pack(start, 12, b"sl", 8, SKIP_FIELD.size + len(body), len(record) & 0xFFFFFFFF) + body


def parse_headers(head: bytes) -> dict[str, str]:
    """Header names in lower case and their values; the first line is left out."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs if name}


def columns_of(headers: dict[str, str]) -> dict[str, str | None]:
    """The header columns of a record, without angle brackets and the digest's name."""
    values = {column: headers.get(name) for column, name in HEADERS.items()}
    for column in ("record_id", "refers_to"):
        values[column] = values[column] and values[column].strip("<>")
    values["payload_digest"] = values["payload_digest"] and values["payload_digest"].removeprefix("sha1:")
    return values


def read_records(source: BinaryIO, wanted: Callable[[dict], bool]) -> Iterator[tuple[dict, dict, bytes]]:
    """Columns, headers and block of each record whose header columns are ``wanted``."""
    start = source.read(SKIP_FIELD.size)
    at = 0
    while len(start) == SKIP_FIELD.size and start[:4] == b"\x1f\x8b\x08\x04" and start[12:14] == b"sl":
        size = SKIP_FIELD.unpack(start)[4]
        inflate = zlib.decompressobj(-zlib.MAX_WBITS)
        text = b""
        while b"\r\n\r\n" not in text:
            more = source.read(min(4096, at + size - source.tell()))
            if not more:
                raise ValueError("a record ends within its headers")
            text += inflate.decompress(more)
        head, _, block = text.partition(b"\r\n\r\n")
        headers = parse_headers(head)
        columns = columns_of(headers)
        if wanted(columns):
            block += inflate.decompress(source.read(at + size - source.tell()))
            yield columns, headers, block[: int(headers["content-length"])]
        at += size
        source.seek(at)
        start = source.read(SKIP_FIELD.size)
    if not start:
        return
    source.seek(at)
    plain = gzip.GzipFile(fileobj=source) if start[:2] == b"\x1f\x8b" else source
    while line := plain.readline():
        if not line.strip():
            continue
        head = line
        while (line := plain.readline()).strip():
            head += line
        headers = parse_headers(head.replace(b"\r\n", b"\n").replace(b"\n", b"\r\n"))
        columns, length = columns_of(headers), int(headers.get("content-length", 0))
        if wanted(columns):
            yield columns, headers, plain.read(length)
        else:
            plain.seek(plain.tell() + length)


def split_http(headers: dict[str, str], block: bytes) -> tuple[int, bytes | None]:
    """The full payload's length and the payload, which a revisit doesn't have."""
    http: dict[str, str] = {}
    if headers.get("content-type", "").startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        http = parse_headers(head)
    if headers.get("warc-type") == "revisit":
        return int(http.get("content-length", 0)), None
    return len(block), block


@dataclass
class ArchiveFiles(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self._path, self._tests = path.rstrip("/"), []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keep filters on header columns for the reader; hand back the others."""
        for each in filters:
            known = isinstance(each, (EqualTo, In, StringStartsWith)) and each.attribute[0] in HEADERS
            if known and len(each.attribute) == 1:
                self._tests.append((each.attribute[0], type(each), each.value))
            else:
                yield each

    def partitions(self) -> list[ArchiveFiles]:
        store, root = fs.FileSystem.from_uri(self._path)
        found = store.get_file_info(fs.FileSelector(root))
        listed = next((info.path for info in found if info.base_name == MANIFEST), None)
        if listed:
            with store.open_input_stream(listed, compression=None) as names:
                finished = set(names.read().decode().split("\n"))
            found = [info for info in found if info.base_name in finished]
        parts, size = [[]], 0
        for info in sorted(found, key=lambda info: info.path):
            if info.is_file and info.base_name.endswith((".warc", ".warc.gz")):
                if parts[-1] and size + info.size > PARTITION_BYTES:
                    parts.append([])
                    size = 0
                parts[-1].append(info.base_name)
                size += info.size
        return [ArchiveFiles(paths) for paths in parts]

    def _wanted(self, columns: dict) -> bool:
        passed = {StringStartsWith: str.startswith, In: lambda own, values: own in values, EqualTo: str.__eq__}
        return all(columns[name] is not None and passed[kind](columns[name], value) for name, kind, value in self._tests)

    def read(self, partition: ArchiveFiles) -> Iterator[tuple]:
        store, root = fs.FileSystem.from_uri(self._path)
        for name in partition.paths:
            with store.open_input_file(f"{root}/{name}") as source:
                for columns, headers, block in read_records(source, self._wanted):
                    yield *columns.values(), *split_http(headers, block)


@dataclass
class FinishedArchive(WriterCommitMessage):
    """The archive that a task has written, if it had rows."""

    name: str | None


class WarcWriter(DataSourceArrowWriter):
    """Each task writes an archive under a name of its own; the manifest lists those of finished tasks."""

    def __init__(self, path: str):
        self._path = path.rstrip("/")
        self._date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, batches: Iterator[pa.RecordBatch]) -> FinishedArchive:
        store, root = fs.FileSystem.from_uri(self._path)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                for row in batch.slice(start, 64).to_pylist():
                    out.write(gzip_member(record_bytes(row, self._date)))
        if out is None:
            return FinishedArchive(None)
        out.close()
        return FinishedArchive(name)

    def commit(self, messages: list[FinishedArchive | None]) -> None:
        store, root = fs.FileSystem.from_uri(self._path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{MANIFEST}", compression=None) as out:
            out.write("\n".join(message.name for message in messages if message and message.name).encode())


class WarcSource(DataSource):
    """``spark.read.format("warc")`` and ``write.format("warc")``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let Spark hand filters to Python sources."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def base32(digest: Column) -> Column:
    """A SHA-1 digest, given as hexadecimal digits, in the base-32 alphabet of RFC 4648."""
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_pages(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id_column: str = "page_id", html_column: str = "html"
) -> None:
    """Write a record per page to new archives in ``folder``; equal payloads are stored once.

    Of pages with the same payload of at least ``min_revisit_bytes`` bytes, the
    one with the largest id is a response and the others are revisits that name
    it.  Record ids are ``urn:page:`` and the page's id.

    A null html has an empty payload.  A null id leaves the end of the record id
    empty and counts as the smallest.  Of rows that repeat a page, the last one
    read is the response.  An empty table gives an archive folder without records.
    """
    register(pages.sparkSession)
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col("url"), payload.alias("payload")
    ).withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    responses = (
        rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
        .agg(F.max(F.struct("id", "row")).alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    revisit = F.coalesce(F.col("response.row") != F.col("row"), F.lit(False))

    def record_id(page: Column) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))

    rows.join(responses, "digest", "left").select(
        record_id(F.col("id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisit, record_id(F.col("response.id"))).alias("refers_to"),
        base32(F.col("digest")).alias("payload_digest"),
        F.col("size").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(folder)
