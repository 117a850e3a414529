"""The corpus jobs and the pipeline over whole tables, against the tokenizer libraries and plain Python."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers

import corpus_pipeline
from cohortkit.llm import jobs
from tests.llm.test_simhash import plain_fingerprint, plain_groups


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows_of(spark, folder: str, table: str, *columns: str) -> list[tuple]:
    return [tuple(row) for row in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


def encoded(spark, folder: str) -> dict[int, np.ndarray]:
    vocabulary = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = rows_of(spark, folder, "documents", "doc_id", "text")
    return {key: np.array([*vocabulary.encode(text or "", add_special_tokens=False).ids, 0], "<u4") for key, text in docs}


def test_token_archive_and_packing(spark, folder):
    tokens, start, expected = encoded(spark, folder), 0, []
    for key in sorted(tokens):
        expected.append((key, start, len(tokens[key]), zlib.crc32(tokens[key].tobytes())))
        start += len(tokens[key])
    assert sorted(map(tuple, jobs.token_archive(spark, folder).collect())) == expected
    pieces, sequences, covered = jobs.packed_sequences(spark, folder).collect(), {}, dict.fromkeys(tokens, 0)
    for piece in sorted(pieces, key=lambda piece: (piece["doc_id"], piece["start"])):
        own = tokens[piece["doc_id"]]
        assert piece["start"] == covered[piece["doc_id"]] and piece["doc_tokens"] == len(own)
        covered[piece["doc_id"]] += piece["length"]
        assert piece["ids_crc32"] == zlib.crc32(own[piece["start"] : covered[piece["doc_id"]]].tobytes())
        sequences.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    assert covered == {key: len(own) for key, own in tokens.items()}
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(found[0][0] == 0 and len(found) == 1 and found[0][1].bit_count() == 1 and found[0][1] <= 1024 for found in sequences.values())


def test_piece_round_trip(spark, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = []
    for key, text in rows_of(spark, folder, "documents", "doc_id", "text"):
        ids = model.encode(text or "")
        hashes = [hashlib.sha256(part.encode()).hexdigest() for part in (",".join(map(str, ids)), model.decode(ids))]
        expected.append((key, len(ids), *hashes))
    assert sorted(map(tuple, jobs.piece_round_trip(spark, folder).collect())) == sorted(expected)


def test_archived_pages(spark, folder):
    pages = [(key, (page or "").encode()) for key, page in rows_of(spark, folder, "pages", "page_id", "html")]
    last = {}
    for key, payload in pages:
        last[payload] = max(last.get(payload, key), key)
    expected = []
    for key, payload in pages:
        digest, first = base64.b32encode(hashlib.sha1(payload).digest()).decode(), last[payload] == key
        expected.append((key, len(payload), digest, "response" if first else "revisit", None if first else last[payload]))
    assert sorted(map(tuple, jobs.archived_pages(spark, folder).collect())) == sorted(expected)


def test_similar_vectors(spark, folder):
    rows = [(key, np.array([math.floor(64 * x) for x in v])) for key, v in rows_of(spark, folder, "embeddings", "vec_id", "embedding")
            if v and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for query, vector in rows:
        if query % 20 == 0:
            scored = sorted((-int(v @ vector), key) for key, v in rows if key != query and len(v) == len(vector))
            expected += [(query, rank, key, -score) for rank, (score, key) in enumerate(scored[:20], 1)]
    assert sorted(map(tuple, jobs.similar_vectors(spark, folder).collect())) == sorted(expected)


def test_pipeline(spark, monkeypatch):
    folder, seen = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), []

    def watched(stage):
        def run(session, docs, tables_dir):
            seen.append(docs)  # what the stage before has written
            return stage(session, docs, tables_dir)

        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, watched(stage)) for name, stage in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, folder)
    docs, good, cleaned, distinct = seen
    assert docs.columns == good.columns == cleaned.columns == distinct.columns
    kept = {row["doc_id"] for row in jobs.document_quality(spark, folder).collect() if row["kept"]}
    assert {row["doc_id"] for row in good.collect()} == kept
    texts = [tuple(row) for row in cleaned.select("doc_id", "text").collect()]
    assert {key for key, _ in texts} == kept
    groups = set(plain_groups([(key, plain_fingerprint(text)) for key, text in texts]))
    assert {row["doc_id"] for row in distinct.collect()} == {row["doc_id"] for row in packed.collect()} == groups
