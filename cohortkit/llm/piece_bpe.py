"""Exact SentencePiece BPE encoding by longest matches and backtracking.

The result of merging the best-scored pair again and again is the only way to
cut a text into pieces of which every two neighbours stay as they are when they
are merged anew.  So pieces are placed from left to right, the longest match
first; a piece must agree with the one before it.  Where none does, the position
is marked as failed and the piece before is replaced by a shorter one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.llm.row_maps import fields, map_rows

SPACE = "▁"  # how the model writes a space
# Ways to cut a text into words that are encoded on their own, the finest first: letters apart from marks (_ and a
# raised two are marks), or at spaces only.  A run of spaces belongs to the word after it.
WORDS = (
    re.compile(rf"{SPACE}*(?:[^\W_²]+|(?:[^\w{SPACE}]|[_²])+)|{SPACE}+"),
    re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+"),
    re.compile(r"(?s).+"),
)
REMEMBERED = 600_000
LONGEST_REMEMBERED = 40
UNKNOWN = float("-inf")  # the score of a pair that is no piece


class PieceBpe:
    """The encoder of a SentencePiece BPE model with byte fallback and unchanged (identity) normalization."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(self.library.serialized_model_proto())
        normal = model.normalizer_spec
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if (
            model.trainer_spec.model_type != model.trainer_spec.BPE
            or normal.precompiled_charsmap
            or normal.remove_extra_whitespaces
            or any(piece.type == kinds.USER_DEFINED for piece in model.pieces)
        ):
            raise ValueError("only BPE models without normalization and user-defined pieces can be encoded")
        self._prefix = SPACE if normal.add_dummy_prefix else ""
        self._ids = {piece.piece: i for i, piece in enumerate(model.pieces) if piece.type == kinds.NORMAL}
        self._scores = {piece: model.pieces[i].score for piece, i in self._ids.items()}
        self._bytes = [self.library.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self._matches = ahocorasick.Automaton()
        for piece in self._ids:
            self._matches.add_word(piece, len(piece))
        self._matches.make_automaton()
        # The length of the longest piece that a piece begins with; a single character always counts as one.
        self._shorter = {
            piece: next((n for n in range(len(piece) - 1, 1, -1) if piece[:n] in self._ids), 1)
            for piece in self._ids
            if len(piece) > 1
        }
        # No piece may lie across a cut.
        self._cut = next(words.findall for words in WORDS if all(len(words.findall(piece)) == 1 for piece in self._ids))
        self._agreeing: dict[tuple[str, str], bool] = {}
        self._known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str | None) -> list[int]:
        """The ids of a text, as the library gives them without begin and end ids."""
        if not text:
            return []
        marked = self._prefix + text.replace(" ", SPACE)
        return list(chain.from_iterable(map(self._word, self._cut(marked))))

    def _word(self, word: str) -> tuple[int, ...]:
        ids = self._known.get(word)
        if ids is None:
            pieces = self._pieces(word)
            ids = tuple(map(self._ids.get, pieces))
            if None in ids:
                ids = tuple(chain.from_iterable(map(self._piece_ids, pieces)))
            if len(word) <= LONGEST_REMEMBERED:
                if len(self._known) >= REMEMBERED:
                    self._known.clear()
                self._known[word] = ids
        return ids

    def _piece_ids(self, piece: str) -> list[int]:
        found = self._ids.get(piece)
        return [self._bytes[b] for b in piece.encode()] if found is None else [found]

    def _pieces(self, word: str) -> list[str]:
        """Cut ``word`` by longest matches, going back where a piece doesn't agree with the one before."""
        longest = [1] * len(word)  # a character without a piece becomes bytes
        for last, length in self._matches.iter(word):
            longest[last - length + 1] = length
        failed = 0  # bit i: no cut of the rest from position i agrees
        pieces: list[str] = []
        agreeing, shorter = self._agreeing, self._shorter
        at, length, end = 0, longest[0], len(word)
        while at < end:
            before = pieces[-1] if pieces else ""
            while length:
                piece = word[at : at + length]
                if not failed >> (at + length) & 1:
                    agree = agreeing.get((before, piece))
                    if self._agree(before, piece) if agree is None else agree:
                        break
                length = shorter.get(piece, 0)
            if length:
                pieces.append(piece)
                at += length
                length = longest[at] if at < end else 0
            else:
                failed |= 1 << at
                piece = pieces.pop()
                at, length = at - len(piece), shorter.get(piece, 0)
        return pieces

    def _agree(self, before: str, piece: str) -> bool:
        """Whether merging the characters of both pieces anew gives just these two pieces."""
        agree = self._merge(before + piece) == ([before, piece] if before else [piece])
        if len(self._agreeing) >= REMEMBERED:
            self._agreeing.clear()
        self._agreeing[before, piece] = agree
        return agree

    def _merge(self, text: str) -> list[str]:
        """Merge the pair with the best score, the first of equals, until no pair is a piece."""
        parts, score = list(text), self._scores.get
        scores = [score(a + b, UNKNOWN) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > UNKNOWN:
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], UNKNOWN)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], UNKNOWN)
        return parts


@lru_cache(maxsize=2)
def load_piece_bpe(model_file: str) -> PieceBpe:
    """The encoder of a model file, read once per Python worker."""
    return PieceBpe(model_file)


def encode_and_decode(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``ids`` (the text's pieces) and ``decoded`` (the text that these give back).

    A null or empty text has no ids and decodes to an empty text.  Repeated
    rows and null ids give a row each.  An empty table gives none.
    """
    narrow = docs.select(F.col(id_column), F.col(text_column))

    def convert(rows: Iterator[tuple]) -> Iterator[tuple]:
        pieces = load_piece_bpe(model_file)
        for key, text in rows:
            ids = pieces.encode(text)
            yield key, ids, pieces.library.decode(ids) if ids else ""

    schema = fields(
        (id_column, narrow.schema[0].dataType), ("ids", T.ArrayType(T.IntegerType())), ("decoded", T.StringType())
    )
    return map_rows(narrow, convert, schema)
