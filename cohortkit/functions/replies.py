"""Cleaning, strict parsing and projection of model replies.

A reply is meant to be one JSON object with the registry fields.  Replies
arrive fenced in Markdown code blocks, padded with white space, followed by
prose, truncated, with repeated keys or as some other JSON value.

Every step is a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Opening or closing Markdown fence, with the language tag right after it.
FENCE_PATTERN = r"```[A-Za-z]*"
# White space at either end, as Python's str.strip() sees it (Unicode spaces,
# line and paragraph separators, and the ASCII separators 0x1C-0x1F).
EDGE_SPACE_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"

STRING_FIELDS = ("primary_site", "ajcc_stage", "tnm_stage")
LIST_FIELDS = ("treatments", "biomarkers")


def clean_reply(reply: Column) -> Column:
    """Delete every code fence (with its language tag), then strip both ends."""
    return F.regexp_replace(F.regexp_replace(reply, FENCE_PATTERN, ""), EDGE_SPACE_PATTERN, "")


def parse_reply(cleaned: Column) -> Column:
    """VARIANT of a cleaned reply; null when it is not exactly one JSON value or an object repeats a key.

    Spark's parser ignores text after a value.  So the reply is parsed as the
    first of two array elements, the second being the reply's own hash: a
    reply that holds more than one value, or closes the array itself, leaves
    something else in the second place.
    """
    seal = F.xxhash64(cleaned).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), cleaned, F.lit(","), seal, F.lit("]")))
    sealed = F.filter(F.array(pair), lambda p: F.try_variant_get(p, "$[1]", "string") == seal)
    return F.variant_get(F.get(sealed, F.lit(0)), "$[0]", "variant")


def _is_type(value: Column, prefix: str) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith(prefix), F.lit(False))


def is_object(parsed: Column) -> Column:
    return _is_type(parsed, "OBJECT")


def string_value(value: Column) -> Column:
    """A VARIANT that is a JSON string, as text; null when missing, null or of another type."""
    return F.when(_is_type(value, "STRING"), F.variant_get(value, "$", "string"))


def string_field(parsed: Column, key: str) -> Column:
    """The key's value when it is a JSON string; null when missing, null or of another type."""
    return string_value(F.variant_get(parsed, f"$.{key}", "variant"))


def list_field(parsed: Column, key: str, missing: str = "empty") -> Column:
    """The key's array as strings, in order; null when not an array.

    A missing or null key gives an empty list (``missing="empty"``) or null
    (``missing="null"``).
    """
    value = F.variant_get(parsed, f"$.{key}", "variant")
    empty = F.array().cast("array<string>") if missing == "empty" else F.lit(None).cast("array<string>")
    return (
        F.when(value.isNull() | F.is_variant_null(value), empty)
        .when(_is_type(value, "ARRAY"), F.try_variant_get(value, "$", "array<string>"))
    )


def registry_fields(parsed: Column, missing_lists: str = "empty") -> list[Column]:
    """The five registry columns; all null unless the reply parsed to an object."""
    obj = is_object(parsed)
    cols = [F.when(obj, string_field(parsed, k)).alias(k) for k in STRING_FIELDS]
    cols += [F.when(obj, list_field(parsed, k, missing_lists)).alias(k) for k in LIST_FIELDS]
    return cols


def require_parsed(cleaned: Column, parsed: Column) -> Column:
    """``parsed``, or a job failure naming the first reply that is not exactly one JSON value."""
    return F.when(cleaned.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("reply is not valid JSON: "), F.substring(cleaned, 1, 200)))
                  ).otherwise(parsed)
