"""Type 2 history: new, unchanged, changed, to and from null, A to B to A, vanished patients, reruns."""

from __future__ import annotations

import datetime as dt

from cohortkit.operators import history

T1, T2, T3 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1), dt.datetime(2026, 1, 1)
SCHEMA = "patient_id string, note_id string, raw_json string, primary_site string, ajcc_stage string, tnm_stage string"


def run(spark, hist, rows, as_of):
    latest = history.latest_per_patient(spark.createDataFrame(rows, SCHEMA))
    return spark.createDataFrame(history.snapshot(hist, latest, as_of).collect(), history.HISTORY_SCHEMA)


def versions(df):
    rows = [(r["patient_id"], r["ajcc_stage"], r["valid_from"], r["valid_to"]) for r in df.collect()]
    return sorted(rows, key=lambda v: (v[0], v[2]))


def test_snapshot_sequence(spark):
    h0 = history.empty_history(spark)
    h1 = run(spark, h0, [("A", "N1", "r", "lung", "I", None), ("B", "N2", "r", "colon", "II", None),
                         ("C", "N3", "r", "breast", "IV", None)], T1)
    assert versions(h1) == [("A", "I", T1, None), ("B", "II", T1, None), ("C", "IV", T1, None)]
    # A changes, B goes to null, C vanishes; N999 beats N1000 as text.
    h2 = run(spark, h1, [("A", "N999", "r", "lung", "II", None), ("A", "N1000", "r", "lung", "IV", None),
                         ("B", "N5", "r", "colon", None, None)], T2)
    assert versions(h2) == [("A", "I", T1, T2), ("A", "II", T2, None), ("B", "II", T1, T2), ("B", None, T2, None),
                            ("C", "IV", T1, None)]
    # Rerunning the same run changes nothing.
    assert versions(run(spark, h2, [("A", "N999", "r", "lung", "II", None), ("B", "N5", "r", "colon", None, None)], T2)) == versions(h2)
    # Back to the first value opens a third version.
    h3 = run(spark, h2, [("A", "N9999", "r", "lung", "I", None)], T3)
    assert [v for v in versions(h3) if v[0] == "A"] == [("A", "I", T1, T2), ("A", "II", T2, T3), ("A", "I", T3, None)]


def test_version_as_of(spark):
    h = spark.createDataFrame([("A", "lung", "I", None, T1, T1, T2), ("A", "lung", "II", None, T2, T2, None),
                               ("B", "colon", "IV", None, T3, T3, None)], history.HISTORY_SCHEMA)
    got = sorted((r["patient_id"], r["ajcc_stage"]) for r in history.version_as_of(h, T2).collect())
    assert got == [("A", "II")]


def test_tie_on_note_id_goes_to_greatest_reply(spark):
    rows = spark.createDataFrame([("A", "N1", "b", "lung", "I", None), ("A", "N1", "a", "lung", "II", None),
                                  ("A", None, "z", "lung", "IV", None)], SCHEMA)
    assert history.latest_per_patient(rows).collect()[0]["ajcc_stage"] == "I"
