"""Splitting landed JSON files into documents.

A landed file body is one JSON value: usually an array of report objects,
sometimes a lone object or an empty array, sometimes truncated.  The body is
validated and split by an Arrow-batched pandas UDF; each document comes back
as compact JSON with its keys, repeated ones included, in their original order
and its numbers as they were written.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# The UDFs below travel to Python workers by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Files picked from the shared landing folder: the whole relative path must match.
PATHOLOGY_FILE_PATTERN = r".*pathology.*\.json"


def whole_match(pattern: str) -> str:
    """A Java regex that matches only when ``pattern`` matches the whole string."""
    return f"^(?:{pattern})\\z"


class _Number(str):
    """A JSON number as it was written."""


class _Members(list):
    """The (key, value) pairs of a JSON object."""


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _compact(value) -> str:
    if isinstance(value, _Number):
        return value
    if isinstance(value, _Members):
        return "{" + ",".join(f"{_compact(key)}:{_compact(member)}" for key, member in value) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    text = json.dumps(value, ensure_ascii=False)
    # Half a surrogate pair has no UTF-8 form and stays escaped.
    return text if text.isascii() or not any("\ud800" <= c <= "\udfff" for c in text) else json.dumps(value)


def split_documents(body: str | None) -> list[str] | None:
    """Compact JSON of each element of an array body (or of a lone value); None when invalid."""
    if body is None:
        return None
    try:
        value = json.loads(body, object_pairs_hook=_Members, parse_int=_Number, parse_float=_Number,
                           parse_constant=_reject_constant)
        lone = isinstance(value, _Members) or not isinstance(value, list)
        return [_compact(item) for item in ([value] if lone else value)]
    except (ValueError, RecursionError):
        return None


@F.pandas_udf(ArrayType(StringType()))
def json_documents(bodies: pd.Series) -> pd.Series:
    """Vectorised ``split_documents``."""
    return bodies.map(split_documents, na_action="ignore")
