"""Token counts of a document's sections, from one encoding of the whole document.

Sections encoded on their own give other tokens at their edges than the whole
text does.  Here the text is encoded once, each token is mapped to the
characters it covers, and these are joined with the sections' character ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.byte_bpe import load_byte_bpe
from cohortkit.llm.row_maps import fields, map_rows


def token_spans(text: str, token_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and end of each token; a token of a part of a character covers that character."""
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1  # of each byte
    ends = np.cumsum(token_bytes)
    return character[ends - token_bytes], character[ends - 1] + 1


def tokens_per_section(starts: np.ndarray, ends: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many tokens each section gets; section ``i`` reaches from ``edges[i]`` to ``edges[i + 1]``.

    A token that crosses an edge goes to the section that holds most of its
    characters, and to the first of these if several hold as many.
    """
    first = np.searchsorted(edges, starts, "right") - 1
    last = np.searchsorted(edges, ends - 1, "right") - 1
    for token in np.flatnonzero(first != last):
        inner = np.clip(edges[first[token] : last[token] + 2], starts[token], ends[token])
        first[token] += np.argmax(np.diff(inner))
    return np.bincount(first, minlength=len(edges) - 1)


def paragraph_lengths(text: Column) -> Column:
    """The characters of each line of a text, its line end included."""
    lines = F.split(text, "\n")
    return F.transform(lines, lambda line, i: F.length(line) + (i < F.size(lines) - 1).cast("int"))


def count_section_tokens(
    docs: DataFrame,
    vocabulary_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    section_lengths: Column | None = None,
) -> DataFrame:
    """One row per section: the id, ``section`` (from 0), ``start``, ``n_chars`` and ``n_tokens``.

    Sections follow one another and cover the text; ``section_lengths`` gives
    the characters of each as an array, by default those of its lines.  The
    counts of a document's sections add up to its token count.

    An empty section has no tokens.  A null text counts as empty: one empty
    section.  Repeated rows and null ids are counted like others.  An empty
    table gives none.  Lengths that don't add up to the text raise an error.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lengths = paragraph_lengths(text) if section_lengths is None else section_lengths
    narrow = docs.select(F.col(id_column).alias("id"), text.alias("text"), lengths.cast("array<bigint>").alias("lengths"))

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        vocabulary = load_byte_bpe(vocabulary_file)
        for key, whole, sizes in rows:
            edges = np.concatenate(([0], np.cumsum(np.array(sizes or [0], np.int64))))
            if edges[-1] != len(whole):
                raise ValueError(f"sections of document {key} cover {edges[-1]} of {len(whole)} characters")
            counts = np.zeros(len(edges) - 1, np.int64)
            if whole:
                filled = np.flatnonzero(np.diff(edges))
                spans = token_spans(whole, vocabulary.token_bytes[vocabulary.encode(whole)])
                counts[filled] = tokens_per_section(*spans, np.append(edges[filled], edges[-1]))
            for section, n_tokens in enumerate(counts.tolist()):
                yield key, section, int(edges[section]), int(edges[section + 1] - edges[section]), n_tokens

    long = T.LongType()
    schema = fields(
        (id_column, narrow.schema["id"].dataType), ("section", long), ("start", long), ("n_chars", long), ("n_tokens", long)
    )
    return map_rows(narrow, count, schema)
