"""Importance resampling against plain counting of words and hashing of each n-gram by itself."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest

from cohortkit.llm import jobs
from cohortkit.llm.resampling import ngram_crcs, resample_towards

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_ngrams(text: str | None, longest: int) -> list[str]:
    words = WORD.findall(re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(docs: list[tuple], target: list[str | None], percent: int, longest: int, buckets: int, min_words: int) -> list[tuple]:
    def counted(text: str | None) -> Counter:
        return Counter(zlib.crc32(gram.encode()) % buckets for gram in plain_ngrams(text, longest))

    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus += counted(text)
    for text in target:
        wanted += counted(text)
    s, t = corpus.total() + buckets, wanted.total() + buckets
    rows = []
    for key, text in docs:
        own = counted(text)
        weight = sum(n * math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b, n in own.items())
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((len(plain_ngrams(text, 1)) < min_words, -score, key, own.total(), weight))
    rows.sort()
    drawn = sum(not row[0] for row in rows) * percent // 100
    return [(key, n, weight, -score, place if place <= drawn else None) for place, (_, score, key, n, weight) in enumerate(rows, 1)]


@pytest.mark.parametrize("text", ["", None, "One", "a  b-c\nÉé 12, x", "!!", "Word " * 3000 + "é" * 70000 + " end"])
def test_crcs_of_runs_equal_those_of_their_bytes(text):
    words, crcs = ngram_crcs(text, 4)
    assert words == len(plain_ngrams(text, 1))
    assert crcs.tolist() == [zlib.crc32(gram.encode()) for gram in plain_ngrams(text, 4)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drawn_documents(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = [tuple(row) for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [row[0] for row in spark.read.parquet(f"{folder}/benchmark.parquet").select("text").collect()]
    found = jobs.documents_like_benchmark(spark, folder)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_draw(docs, target, 10, 1, 10_000, 20))


def test_odd_rows(spark):
    rows = [(i, "common words here " * (i % 3) + f"and number {i} too", "x") for i in range(40)]
    rows += [(100, None, "x"), (101, "", "x"), (5, rows[5][1], "y"), (5, rows[5][1], "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, weight string")
    target = spark.createDataFrame([("number 7 too", 1), (None, 2)], "text string, doc_id int")
    found = resample_towards(docs, target, percent=50, longest=3, buckets=100_000, min_words=4)
    expected = plain_draw([row[:2] for row in rows], ["number 7 too", None], 50, 3, 100_000, 4)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    without_id = resample_towards(docs.selectExpr("cast(null as long) doc_id", "text"), target.limit(0), min_words=1)
    assert without_id.where("rank is not null").count() == (len(rows) - 2) // 10
    assert resample_towards(docs.limit(0), target).count() == 0
