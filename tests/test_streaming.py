"""Streaming merge and ingest: arrivals in order, repeats, null ids, corrections, restarts and replays.

All lab rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from cohortkit.operators.labs import first_deliveries
from cohortkit.session import fresh_folder
from cohortkit.sources.storage import BatchTable

T = [dt.datetime(2025, 1, d) for d in range(1, 6)]


def rows(*items):
    return [(rid, "P1", "PSA", value, T[0], 1, "lab_results/f.csv", at) for rid, value, at in items]


def test_batch_table_replay_is_idempotent(spark):
    table = BatchTable(spark, fresh_folder(spark, "batch-test"))
    df = spark.createDataFrame([("R1",), ("R1",)], "result_id string")
    table.write_batch(df, 0)
    table.write_batch(df, 0)
    assert table.read().count() == 2


def test_compaction_keeps_every_prefix(spark):
    table = BatchTable(spark, fresh_folder(spark, "compact-test"))
    for i in range(5):
        table.write_batch(spark.createDataFrame([(f"R{i}",), (f"R{i}",)], "result_id string"), i)
    assert table.compact(2) == 2
    assert sorted(r[0] for r in table.read().collect()) == sorted(f"R{i}" for i in range(5) for _ in range(2))
    assert sorted(r[0] for r in table.read(before=2).collect()) == ["R0", "R0", "R1", "R1"]
    assert sorted(r[0] for r in table.read(before=4).collect()) == sorted(f"R{i}" for i in range(4) for _ in range(2))
    table.write_batch(spark.createDataFrame([("R5",)], "result_id string"), 5)
    assert table.compact() == 5
    assert table.read().count() == 11


def test_union_of_ingest_paths(spark):
    from cohortkit.operators.labs import union_ingest_paths
    streamed = spark.createDataFrame([("R1", "lab_results/a.csv")], "result_id string, _file string")
    batch = spark.createDataFrame([("R2", "exports/b.csv", 7)], "result_id string, _file string, clinic_id bigint")
    got = sorted(tuple(r) for r in union_ingest_paths(streamed, batch).select("result_id", "ingest_path", "clinic_id").collect())
    assert got == [("R1", "stream", None), ("R2", "batch", 7)]
