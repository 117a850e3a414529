"""Token ids, packing, section counts and token files against the tokenizers themselves."""

from __future__ import annotations

import io
import os
import random
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortkit.llm import byte_bpe, token_files
from cohortkit.llm.byte_bpe import ByteBpe, default_vocabulary
from cohortkit.llm.packing import pack_documents
from cohortkit.llm.piece_bpe import PieceBpe, encode_and_decode
from cohortkit.llm.token_counts import count_section_tokens, tokens_per_section

BYTES = default_vocabulary("byte_bpe_50k.json")
PIECES = default_vocabulary("piece_bpe_32k.model")
# Texts made up for the test: runs of spaces, several scripts, names of special tokens, marks next to letters.
PARTS = [" ", "  ", "a", "the", "ing", "\n", "é", "中", "😀", "1", "0", ".", "▁", "\t", "er", "aaa", "--", "\x00", "<s>", "'s", "²", "_", "{", "\\",
         "<|endoftext|>"]


def odd_texts(n: int) -> list[str]:
    draw = random.Random(5)
    return ["", " " * 5000 + "x", "ab" * 3000] + ["".join(draw.choices(PARTS, k=draw.randint(1, 30))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i % 7 else None, text) for i, text in enumerate(odd_texts(60))] + [(3, None), (5, "same"), (5, "same")]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


@lru_cache
def full_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(BYTES)


def byte_ids(text: str | None) -> list[int]:
    return full_tokenizer().encode(text or "", add_special_tokens=False).ids


def test_byte_ids_equal_the_full_tokenizer():
    ours, texts = ByteBpe(BYTES), odd_texts(2000)
    full = Tokenizer.from_file(default_vocabulary("byte_bpe_50k.json"))
    assert [ours.encode(text).tolist() for text in texts] == [e.ids for e in full.encode_batch(texts, add_special_tokens=False)]


def test_special_tokens_in_a_text_are_one_token():
    ours, text = ByteBpe(BYTES), "a<|endoftext|>b"
    assert ours.encode(text).tolist() == [64, 50256, 65]
    assert ours.token_bytes[ours.encode(text)].tolist() == [1, 13, 1]


def test_merges_reach_every_token():
    # So merging by lowest id gives what merging by the file's list of merges gives.
    model = full_tokenizer().model
    vocabulary = full_tokenizer().get_vocab(with_added_tokens=False)
    assert all([piece.id for piece in model.tokenize(token)] == [number] for token, number in vocabulary.items())


def test_long_texts(monkeypatch):
    ours, spaces = ByteBpe(BYTES), "a" + " " * 1_200_000 + "x"
    assert ours.encode(spaces).tolist() == byte_ids(spaces)
    # From here on, all texts take the way of those with long runs, in short parts.
    for name, value in (("LONG_RUN", 0), ("LONG_WHITE", re.compile("")), ("PART_CHARS", 8)):
        monkeypatch.setattr(byte_bpe, name, value)
    for text in odd_texts(2000):
        assert "".join(byte_bpe.text_parts(text)) == text and ours.encode(text).tolist() == byte_ids(text), text


def test_pieces_equal_the_library():
    ours, library = PieceBpe(PIECES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for text in odd_texts(5000):
        assert ours.encode(text) == library.encode(text), text


def test_pieces_of_documents(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    expected = [(key, library.encode(text or ""), library.decode(library.encode(text or ""))) for key, text in docs.collect()]
    assert sorted(map(str, map(tuple, encode_and_decode(docs, PIECES).collect()))) == sorted(map(str, expected))


def test_packed_pieces_give_back_each_document(docs):
    pieces = pack_documents(docs, BYTES, longest=64).toPandas()
    assert set(pieces["length"]) <= {1 << b for b in range(7)} and set(pieces["offset"]) == {0}
    ordered = pieces.sort_values("sequence_id")
    assert ordered["sequence_id"].tolist() == list(range(len(pieces))) and ordered["length"].is_monotonic_increasing
    texts = [text for key, text in docs.collect() if key == 9]
    own = pieces[pieces["doc_id"] == 9].sort_values("start")
    assert [np.frombuffer(b"".join(own["tokens"]), "<u4").tolist()] == [[*byte_ids(text), 0] for text in texts]
    assert pieces["length"].sum() == sum(len(byte_ids(text)) + 1 for _, text in docs.collect())
    assert pack_documents(docs.limit(0), BYTES).count() == 0


def test_tokens_over_an_edge_go_to_the_longest_part():
    edges = np.array([0, 3, 6, 9])
    starts, ends = np.array([0, 2, 5, 2]), np.array([2, 6, 7, 9])
    # Within the first; mostly in the second; a tie, so the second; a tie of second and third.
    assert tokens_per_section(starts, ends, edges).tolist() == [1, 3, 0]


def test_section_counts_add_up(docs):
    counted = count_section_tokens(docs, BYTES).toPandas()
    assert counted["n_tokens"].sum() == sum(len(byte_ids(text)) for _, text in docs.collect())
    assert len(counted) == sum((text or "").count("\n") + 1 for _, text in docs.collect())


def test_token_files_read_back(spark, docs, tmp_path):
    folder = f"file://{tmp_path}/tokens"
    token_files.write_token_files(docs, folder, BYTES)
    back = token_files.read_token_files(spark, folder).toPandas().sort_values("start")
    expected = [(key, zlib.crc32(np.array([*byte_ids(text), 0], "<u4").tobytes())) for key, text in docs.collect()]
    found = [(None if key != key else int(key), zlib.crc32(data)) for key, data in zip(back["id"], back["tokens"])]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert (back["start"] == back["n_tokens"].cumsum() - back["n_tokens"]).all()
    assert back["id"].dropna().is_monotonic_increasing
    assert {row["id"] for row in token_files.read_token_files(spark, folder, wanted=[5, 9]).collect()} == {5, 9}
    token_files.write_token_files(docs.limit(0), f"{folder}-none", BYTES)
    assert token_files.read_token_files(spark, f"{folder}-none").count() == 0


def test_damaged_frames_are_noticed_and_others_still_read(monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_BYTES", 64)
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, pa.int64())
    for key in range(20):
        writer.add(key, np.full(10, key, "<u4").tobytes())
    writer.close()
    data = bytearray(out.getvalue())
    data[12] ^= 0xFF  # within the first frame
    last = list(token_files.read_token_file(io.BytesIO(data), {19}))
    assert [(key, start, np.frombuffer(ids, "<u4")[0]) for key, start, ids in last] == [(19, 190, 19)]
    with pytest.raises(Exception):
        list(token_files.read_token_file(io.BytesIO(data), {0}))
