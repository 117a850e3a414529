"""Run a Python generator over the rows of a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

ROWS_IN = 256
BYTES_OUT = 4 << 20
ROWS_OUT = 10_000


def fields(*named: tuple[str, T.DataType]) -> T.StructType:
    """A schema from names and types; every column may be null."""
    return T.StructType([T.StructField(name, kind) for name, kind in named])


def map_rows(frame: DataFrame, convert: Callable[[Iterator[tuple]], Iterator[tuple]], schema: T.StructType) -> DataFrame:
    """Each task passes its rows, as tuples, through ``convert`` and returns the tuples that this yields.

    Rows are read and written a few at a time, so a task holds little beyond
    what ``convert`` keeps, however long the texts are.
    """
    names = schema.fieldNames()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_IN):
                part = batch.slice(start, ROWS_IN)
                yield from zip(*(column.to_pylist() for column in part.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, held, size = to_arrow_schema(schema), [], 0

        def batch() -> pa.RecordBatch:
            columns = zip(*held)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], names=names)

        for row in convert(rows(batches)):
            held.append(row)
            size += sum(len(value) for value in row if isinstance(value, (bytes, str, list)))
            if size >= BYTES_OUT or len(held) >= ROWS_OUT:
                yield batch()
                held, size = [], 0
        if held:
            yield batch()

    return frame.mapInArrow(run, schema)
