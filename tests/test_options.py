"""Operator options: strict parsing, missing lists, snapshot keys, run order, merge de-duplication,
notes load error modes and publishing.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest


from cohortkit.operators import cohort, history, labs
from cohortkit.operators.extraction import extract_replies
from cohortkit.session import fresh_folder
from cohortkit.sources.storage import materialize

REPLY_SCHEMA = "note_id string, patient_id string, model string, reply string"


def test_strict_parsing_fails_the_job(spark):
    replies = spark.createDataFrame([("N1", "P1", "m", '{"primary_site": "lung"} trailing')], REPLY_SCHEMA)
    assert extract_replies(replies).first()["primary_site"] is None
    with pytest.raises(Exception, match="not valid JSON"):
        extract_replies(replies, strict=True).collect()


def test_missing_lists_as_null(spark):
    replies = spark.createDataFrame([("N1", "P1", "m", '{"primary_site": "lung"}')], REPLY_SCHEMA)
    row = extract_replies(replies, missing_lists="null").first()
    assert row["treatments"] is None and row["biomarkers"] is None


def test_snapshot_on_another_key_and_run_order(spark):
    schema = "clinic string, region string, loaded_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz"
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    empty = spark.createDataFrame([], schema)
    first = history.snapshot(empty, spark.createDataFrame([("C1", "north")], "clinic string, region string"), t1,
                             key="clinic", tracked=("region",))
    first = spark.createDataFrame(first.collect(), schema)
    second = history.snapshot(first, spark.createDataFrame([("C1", "south")], "clinic string, region string"), t2,
                              key="clinic", tracked=("region",))
    assert sorted((r["region"], r["valid_to"]) for r in second.collect()) == [("north", t2), ("south", None)]
    history.check_run_order(first, t1)
    with pytest.raises(ValueError):
        history.check_run_order(first, dt.datetime(2024, 12, 31))


def test_merge_with_source_dedupe(spark):
    at = dt.datetime(2025, 1, 1)
    raw_schema = ("result_id string, patient_id string, test_name string, test_value string, collected_at timestamp_ntz, "
                  "_file string, _loaded_at timestamp_ntz")
    source = spark.createDataFrame([("R1", "P1", "PSA", "2", at, "f", at), ("R1", "P1", "PSA", "1", at, "f", at),
                                    ("R2", "P1", "PSA", "5", at, "f", at), (None, "P1", "PSA", "3", at, "f", at)], raw_schema)
    target = spark.createDataFrame([("R2",)], "result_id string")
    plain = labs.merge_insert_only(target, source, at).collect()
    assert sorted((r["result_id"] or "", r["test_value_num"]) for r in plain) == [("", 3.0), ("R1", 1.0), ("R1", 2.0)]
    deduped = labs.merge_insert_only(target, source, at, dedupe_source=True).collect()
    assert [(r["result_id"], r["test_value_num"]) for r in deduped] == [("R1", 1.0)]


def _landing(spark):
    root = fresh_folder(spark, "notes-options")
    landing = f"{root}/landing"
    os.makedirs(f"{landing}/notes", exist_ok=True)
    with open(f"{landing}/notes/a.csv", "w", encoding="utf-8") as f:
        f.write('note_id,patient_id,note_date,note_text\n"N1","P1","2025-01-01","ok, ""quoted""\nsecond line"\n'
                '"N2","P2","2025-01-02"\n"N3",NULL,"2025-01-03",""\n')
    with open(f"{landing}/notes/b.csv", "w", encoding="utf-8") as f:
        f.write('note_id,patient_id,note_date,note_text\n"N4","P4","2025-01-04","fine"\n')
    return root, landing


def test_materialize_and_fill_rates(spark):
    df = spark.createDataFrame([("a", None), ("", "x"), (None, "y")], "s string, t string")
    view = materialize(spark, df, fresh_folder(spark, "publish"), "sample", layer="  marts ", kind="view")
    assert spark.table("marts_sample").count() == 3 and view is df
    table = materialize(spark, df, fresh_folder(spark, "publish"), "sample", layer="")
    assert table.count() == 3
    rates = cohort.fill_rates(df, {"s": "s_pct", "t": "t_pct"}).first()
    assert (rates["s_pct"], rates["t_pct"]) == (66.7, 66.7)
