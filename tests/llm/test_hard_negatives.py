"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import hard_negatives, jobs

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def plain_negatives(rows: list[tuple], is_anchor) -> list[tuple]:
    """Rows are ids, labels and vectors of whole numbers."""
    used = [(i, key, label, np.array(v, np.int64)) for i, (key, label, v) in enumerate(rows)
            if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, anchor, own, vector in used:
        if anchor is None or not is_anchor(anchor):
            continue
        scored = [(-int(v @ vector), key is None, key or 0, label) for j, key, label, v in used if j != i and len(v) == len(vector)]
        scored.sort()
        for score, nameless, positive, _ in [s for s in scored if s[3] == own][:5]:
            inside = [s for s in scored if s[3] != own and 80 * -score <= 100 * -s[0] <= 100 * -score]
            for rank, (other, no_id, negative, _) in enumerate(inside[:5], 1):
                found.append((anchor, None if nameless else positive, rank, None if no_id else negative, -score, -other))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_tables(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = []
    for key, label, vector in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "label", "embedding").collect():
        label = (label + 1) % 10 if label is not None and key % 7 == 0 else label
        rows.append((key, label, vector and [x if x is None or not math.isfinite(x) else math.floor(256 * x) for x in vector]))
    found = jobs.hard_negatives(spark, folder)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(rows, lambda key: key % 100 == 0))


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 4)
    draw = np.random.default_rng(5)
    near = draw.integers(-40, 40, (6, 5))[draw.integers(0, 6, 250)] + draw.integers(-9, 9, (250, 5))
    rows = [(i, int(draw.integers(0, 3)), v.tolist()) for i, v in enumerate(near.astype(float))]
    rows += [(4, 1, rows[4][2]), (4, 1, rows[4][2]), (None, 1, rows[8][2]), (None, None, rows[8][2]), (302, 1, [0.0] * 5)]
    rows += [(304, 1, None), (306, 1, []), (308, 2, [1.0, None]), (310, 2, [float("nan")] * 5), (312, 1, [2.0, 1.0]),
             (313, 1, [2.0, 1.0]), (314, 0, [2.0, 0.0]), (316, 0, [3e9, 1.0]), (317, 0, [1.0, 1.0]), (318, 1, [1.0, 0.0])]
    vectors = spark.createDataFrame([(*row, 0.5) for row in rows], "vec_id long, label int, embedding array<double>, score double")
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 2 == 0)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_negatives(rows, lambda key: key % 2 == 0)))
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_bounds_hold_every_score():
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(300, 6)) * draw.integers(0, 9, (300, 1))
    directions = hard_negatives.pick_references(vectors)
    lengths = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(np.clip(vectors @ directions.T / np.maximum(lengths, 1e-300)[:, None], -1, 1)).astype(np.float32).astype(float)
    single = hard_negatives.Cone(angles, angles, lengths, lengths)
    around = hard_negatives.Cone.around(angles[:50], lengths[:50])
    for q in range(300):
        scores = vectors @ vectors[q]
        least, highest = hard_negatives.score_bounds(angles[q], lengths[q], single)
        assert (least <= scores).all() and (scores <= highest).all()
        least, highest = hard_negatives.score_bounds(angles[q], lengths[q], around)
        assert least <= scores[:50].min() and scores[:50].max() <= highest
