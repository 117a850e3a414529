"""Byte-level BPE token ids for whole texts."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# How this family of vocabularies cuts a text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder fails on runs of about a million white characters.
LONG_RUN = 100_000
LONG_WHITE = re.compile(rf"\s{{{LONG_RUN}}}")
# The full tokenizer needs over 100 bytes of memory a token, so it gets texts in parts of about so many characters.
PART_CHARS = 1 << 17
# No token reaches over the end of a word that a space or line end follows.
WORD_END = re.compile(r"\S(?=[ \n])")

DEFAULT_VOCABULARY = "byte_bpe_50k.json"


def default_vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[str, int]:
    """The byte that each character of a stored token stands for: itself if printable, else the next one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def text_parts(text: str) -> Iterator[str]:
    """Cut a long text where its parts have the same tokens as the whole; a run without such a place stays whole."""
    start = 0
    while len(text) - start > PART_CHARS and (found := WORD_END.search(text, start + PART_CHARS - 1)):
        yield text[start : found.end()]
        start = found.end()
    yield text[start:]


class ByteBpe:
    """A byte-level BPE vocabulary in the tokenizers library's file format, with ids in the order of its merges.

    Ids equal that library's.  No special tokens are added to a text, but one
    that the text names, such as an end-of-text mark, is read as that token.
    """

    def __init__(self, vocabulary_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._full = Tokenizer.from_file(vocabulary_file)
        byte_of = byte_characters()
        stored = self._full.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(byte_of.__getitem__, token)): number for token, number in stored.items()}
        special = {token.content: number for number, token in self._full.get_added_tokens_decoder().items()}
        self.token_bytes = np.zeros(max(*ranks.values(), *special.values()) + 1, np.int64)
        for token, number in [*ranks.items(), *((name.encode(), number) for name, number in special.items())]:
            self.token_bytes[number] = len(token)
        self._fast = tiktoken.Encoding(
            os.path.basename(vocabulary_file), pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers; a null text has none."""
        text = text or ""
        if len(text) >= LONG_RUN and LONG_WHITE.search(text):
            parts = [self._full.encode(part, add_special_tokens=False).ids for part in text_parts(text)]
            return np.concatenate([np.array(ids, "<u4") for ids in parts])
        return np.array(self._fast.encode(text, allowed_special="all"), dtype="<u4")


@lru_cache(maxsize=2)
def load_byte_bpe(vocabulary_file: str) -> ByteBpe:
    """The vocabulary of a file, read once per Python worker."""
    return ByteBpe(vocabulary_file)
