"""How often large tables are shuffled or copied on their way to a result (all rows made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from cohortkit.llm import quality_rules
from cohortkit.operators import labs, timeline
from cohortkit.session import fresh_folder

AT = dt.datetime(2027, 1, 1)
RAW = "result_id string, patient_id string, test_name string, test_value string, collected_at timestamp_ntz, " \
      "_file string, _loaded_at timestamp_ntz"


@pytest.fixture
def plan(spark):
    """The lines of a physical plan in which every join shuffles."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield lambda df: df._jdf.queryExecution().executedPlan().toString().splitlines()
    for key, value in before.items():
        spark.conf.set(key, value)


def raw_labs(spark, rows):
    """Lab rows of (result id, file, days after the first load)."""
    return spark.createDataFrame(
        [(key, "P1", "PSA", "1", AT, file, AT + dt.timedelta(days=day)) for key, file, day in rows], RAW)


def stored(spark, df):
    path = fresh_folder(spark, "shuffles")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def test_timeline_shuffles_entries_once(spark, plan):
    notes = stored(spark, spark.createDataFrame([("N1", "P1", AT.date(), "text")], "note_id string, patient_id string, note_date date, note_text string"))
    typed = stored(spark, labs.type_lab_values(raw_labs(spark, [("R1", "a", 0)])))
    reports = stored(spark, spark.createDataFrame([], "report_id string, patient_id string, diagnosis string, collected_at date"))
    lines = plan(timeline.patient_timeline(notes, typed, reports))
    shuffles = [line for line in lines if "- Exchange hashpartitioning(patient_id" in line]
    assert len(shuffles) == 3  # the entries; the sizes of days by patient; the offsets, brought to the days
    assert any("ReusedExchange" in line for line in lines)


def test_merge_of_arrivals_shuffles_rows_once(spark, plan, monkeypatch):
    monkeypatch.setattr(labs, "is_few", lambda df, max_rows: False)
    source = stored(spark, raw_labs(spark, [("old", "a", 0), ("new", "a", 1), ("new", "a", 1), ("new", "b", 2), (None, "b", 2)]))
    target = stored(spark, spark.createDataFrame([("old",)], "result_id string"))
    merged = labs.merge_arrivals(target, source, AT)
    assert sorted(row["result_id"] or "" for row in merged.collect()) == ["", "new", "new"]
    by_id_and_load = [line for line in plan(merged) if "- Exchange hashpartitioning(result_id" in line and "_loaded_at" in line]
    assert len(by_id_and_load) == 2  # the rows, and the ids that land


def test_file_audit_does_not_multiply_rows(spark, plan):
    audit = labs.landed_file_audit(stored(spark, raw_labs(spark, [("R1", "a", 0), ("R1", "a", 1), (None, "a", 1), (None, "b", 0)])))
    assert {row["_file"]: (row["deliveries"], row["rows"], row["distinct_results"]) for row in audit.collect()} == {
        "a": (2, 3, 1), "b": (1, 1, 0)}
    assert not any("Expand" in line for line in plan(audit))


def test_words_are_not_copied_for_each_window(spark, plan):
    docs = stored(spark, spark.createDataFrame([("a b c d e " * 3, "en")], "text string, lang string"))
    assert not any("slice(" in line for line in plan(quality_rules.assess_documents(docs)))


def most_tasks(spark, group):
    """The number of tasks in the largest stage of a job group."""
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
    return max(stage.numTasks for stage in stages if stage)
