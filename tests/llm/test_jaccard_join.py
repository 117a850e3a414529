"""The Jaccard join against a comparison of all pairs of sets."""

from __future__ import annotations

import os
import random
import re

import pytest

from cohortkit.llm import jaccard_join, jobs


def plain_components(docs: list[tuple], percent: int, shingle_words: int) -> list[tuple]:
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
        n = max(min(len(words), 1), len(words) - shingle_words + 1)
        sets.append(frozenset(tuple(words[i : i + shingle_words]) for i in range(n)))
    distinct = sorted(set(sets) - {frozenset()}, key=len)
    group = {s: s for s in distinct}

    def root(s: frozenset) -> frozenset:
        while group[s] != s:
            s = group[s]
        return s

    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            if 100 * len(a) < percent * len(b):
                break
            if 100 * len(a & b) >= percent * len(a | b):
                group[root(a)] = root(b)
    least: dict[frozenset, int | None] = {}
    for (key, _), s in zip(docs, sets):
        if s:
            known = least.get(root(s))
            least[root(s)] = known if key is None else key if known is None else min(key, known)
    return [(key, len(s), least[root(s)] if s else key) for (key, _), s in zip(docs, sets)]


def check(found, docs: list[tuple], percent: int, shingle_words: int) -> None:
    expected = plain_components(docs, percent, shingle_words)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_tables(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = [tuple(row) for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    found = jobs.documents_with_equal_shingles(spark, folder)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    check(found, docs, 90, 3)


def test_chains_of_near_copies(spark):
    # Copies of one text that lose a word more each time, so that most are like their neighbours only.
    draw, words = random.Random(4), [f"w{i}" for i in range(80)]
    rows = []
    for i in range(150):
        words[draw.randrange(80)] = f"new{i}"
        rows.append((1000 - i, " ".join(words)))
    rows += [(i, " ".join(draw.choices("abc", k=draw.randrange(1, 9)))) for i in range(2000, 2150)]
    rows += [(1, None), (2, ""), (None, " \t"), (3, "Lone"), (None, "lone"), (4, "É é"), (5, "é É"), (6, rows[9][1].upper()), (6, rows[9][1])]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, n int")
    for percent, size in ((90, 3), (70, 1), (80, 5)):
        check(jaccard_join.similar_documents(docs, percent, size), rows, percent, size)


def test_empty_table(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
