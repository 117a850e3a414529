"""Token id files of independent zstandard frames with a seek table.

A file holds the ids of its documents one after another as little-endian
unsigned 32-bit integers, compressed in frames that each hold whole documents
and a checksum.  Two skippable frames follow, which every zstandard reader
passes over: the documents' ids and lengths (an Arrow stream), and the seek
table of the public seekable format, which has each frame's sizes and checksum.
A reader thus finds and decompresses only the frames it needs.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.byte_bpe import load_byte_bpe
from cohortkit.llm.row_maps import fields, map_rows

INDEX_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
FRAME_BYTES = 1 << 20


def checksum(data: bytes) -> int:
    """The seek table's checksum: the low 32 bits of XXH64."""
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents to one file; ``close`` adds the document index and the seek table."""

    def __init__(self, out: BinaryIO, id_type: pa.DataType):
        self._out, self._id_type = out, id_type
        self._compress = zstandard.ZstdCompressor(write_checksum=True).compress
        self._held, self._size, self._frames = [], 0, []
        self._ids, self._lengths = [], []

    def add(self, key: object, tokens: bytes) -> None:
        self._ids.append(key)
        self._lengths.append(len(tokens) // 4)
        self._held.append(tokens)
        self._size += len(tokens)
        if self._size >= FRAME_BYTES:
            self._end_frame()

    def _end_frame(self) -> None:
        data = b"".join(self._held)
        packed = self._compress(data)
        self._out.write(packed)
        self._frames.append((len(packed), len(data), checksum(data)))
        self._held, self._size = [], 0

    def close(self) -> tuple[int, int]:
        """Finish the file; returns its documents and tokens."""
        if self._size:
            self._end_frame()
        index = pa.table({"id": pa.array(self._ids, self._id_type), "n": pa.array(self._lengths, pa.int64())})
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, index.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_table(index)
        body = stream.getvalue().to_pybytes()
        table = b"".join(struct.pack("<3I", *frame) for frame in self._frames)
        footer = struct.pack("<IBI", len(self._frames), WITH_CHECKSUMS, FOOTER_MAGIC)
        self._out.write(struct.pack("<2I", INDEX_MAGIC, len(body)) + body)
        self._out.write(struct.pack("<2I", SEEK_MAGIC, len(table) + len(footer)) + table + footer)
        return len(self._ids), sum(self._lengths)


def read_token_file(source: BinaryIO, wanted: set | None = None) -> Iterator[tuple[object, int, bytes]]:
    """Documents of a file: id, tokens before it in the file, and its tokens.

    With ``wanted`` ids, only the frames that hold one of these are read.  A
    frame whose checksum is wrong raises an error.
    """
    size = source.seek(0, 2)
    source.seek(size - 9)
    n_frames, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != FOOTER_MAGIC:
        raise ValueError("no seek table at the end of the file")
    source.seek(size - 9 - 12 * n_frames)
    frames = np.frombuffer(source.read(12 * n_frames), "<u4").reshape(-1, 3).astype(np.int64)
    index_at = int(frames[:, 0].sum())
    source.seek(index_at)
    _, index_size = struct.unpack("<2I", source.read(8))
    index = pa.ipc.open_stream(source.read(index_size)).read_all()
    lengths = index["n"].to_numpy()
    starts, ids = np.cumsum(lengths) - lengths, index["id"].to_pylist()
    packed_at, frame_starts = np.cumsum(frames[:, 0]) - frames[:, 0], np.cumsum(frames[:, 1]) - frames[:, 1]
    frame_of = np.searchsorted(frame_starts, starts * 4, "right") - 1 if n_frames else starts
    opened, data, decompress = -1, b"", zstandard.ZstdDecompressor().decompress
    for key, start, length, frame in zip(ids, starts.tolist(), lengths.tolist(), frame_of.tolist()):
        if wanted is not None and key not in wanted:
            continue
        if length and frame != opened:
            source.seek(int(packed_at[frame]))
            data, opened = decompress(source.read(int(frames[frame, 0]))), frame
            if checksum(data) != frames[frame, 2]:
                raise ValueError(f"frame {frame} is damaged")
        at = start * 4 - int(frame_starts[frame]) if length else 0
        yield key, start, data[at : at + 4 * length]


def write_token_files(
    docs: DataFrame, folder: str, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = 0
) -> None:
    """Encode documents and write their ids in ascending order of ``id_column``, each document ended by ``end_id``.

    ``folder`` is a new folder that all executors reach.  Documents are sorted
    before they are encoded, so each is encoded once.  The table ``files`` in
    the folder lists the finished files in order, with their documents and
    tokens; what a lost or repeated task left behind isn't listed.

    A null or empty text has the end id alone.  Null ids come first.  Rows with
    equal ids follow one another, in the order of their texts' hashes.  An
    empty table gives a folder without documents.
    """
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    order = [F.col("id"), F.xxhash64("text")]
    spark, id_type = docs.sparkSession, narrow.schema["id"].dataType
    n_files = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    kept = folder.rstrip("/")

    def write(rows: Iterator[tuple]) -> Iterator[tuple]:
        first = next(rows, None)
        if first is None:
            return
        from pyspark.sql.pandas.types import to_arrow_type

        vocabulary, part = load_byte_bpe(vocabulary_file), TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.zst"
        store, path = fs.FileSystem.from_uri(f"{kept}/data")
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            writer = TokenFileWriter(out, to_arrow_type(id_type))
            row = first
            while row is not None:
                writer.add(row[0], np.append(vocabulary.encode(row[1]), end_id).astype("<u4").tobytes())
                row = next(rows, None)
            counts = writer.close()
        yield part, name, *counts

    long = T.LongType()
    schema = fields(("part", long), ("name", T.StringType()), ("documents", long), ("tokens", long))
    ordered = narrow.repartitionByRange(n_files, *order).sortWithinPartitions(*order)
    map_rows(ordered, write, schema).write.parquet(f"{kept}/files")


def read_token_files(
    spark: SparkSession, folder: str, id_type: T.DataType = T.LongType(), wanted: list | None = None
) -> DataFrame:
    """Documents of a folder of token files: ``id``, ``start`` (tokens of all documents before), ``n_tokens``, ``tokens``.

    ``wanted`` is a list of ids; without it every document is returned.
    """
    kept, chosen = folder.rstrip("/"), None if wanted is None else set(wanted)

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        store, path = fs.FileSystem.from_uri(f"{kept}/data")
        for name, base in rows:
            with store.open_input_file(f"{path}/{name}") as source:
                for key, start, tokens in read_token_file(source, chosen):
                    yield key, base + start, len(tokens) // 4, tokens

    files = spark.read.parquet(f"{kept}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("part", "name", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    n_files = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = placed.repartitionByRange(n_files, "part").select("name", "base")
    long = T.LongType()
    return map_rows(spread, read, fields(("id", id_type), ("start", long), ("n_tokens", long), ("tokens", T.BinaryType())))
