"""History laws over random sequences of snapshot runs (rows generated for the test)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortkit.operators import history
from tests import brute

PATIENTS = ["P1", "P2", "P3"]
STAGES = [None, "I", "II"]
SCHEMA = "patient_id string, note_id string, raw_json string, primary_site string, ajcc_stage string, tnm_stage string"

run_rows = st.lists(st.tuples(st.sampled_from(PATIENTS), st.sampled_from(["N1", "N2", "N10"]), st.sampled_from(STAGES)),
                    max_size=5)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(runs=st.lists(run_rows, min_size=1, max_size=3))
def test_snapshot_laws(spark, runs):
    hist_df = history.empty_history(spark)
    reference = []
    for k, rows in enumerate(runs):
        as_of = dt.datetime(2025, 1, 1) + dt.timedelta(days=30 * k)
        # The reply text determines the fields, as it does for real extractions.
        records = [(p, n, f"reply {s}", "site", s, None) for p, n, s in rows]
        latest = history.latest_per_patient(spark.createDataFrame(records, SCHEMA))
        hist_df = spark.createDataFrame(history.snapshot(hist_df, latest, as_of).collect(), history.HISTORY_SCHEMA)
        extracted = [{"patient_id": p, "note_id": n, "raw_json": f"reply {s}", "primary_site": "site", "ajcc_stage": s,
                      "tnm_stage": None} for p, n, s in rows]
        reference = brute.snapshot(reference, brute.latest(extracted), as_of)
        # Rerunning the same run changes nothing.
        again = history.snapshot(hist_df, latest, as_of)
        assert brute.spark_bag(again) == brute.spark_bag(hist_df)
    got = hist_df.collect()
    assert brute.spark_bag(hist_df, history.HISTORY_COLUMNS) == brute.bag(reference, history.HISTORY_COLUMNS)
    for patient in PATIENTS:
        versions = sorted((r for r in got if r["patient_id"] == patient), key=lambda r: r["valid_from"])
        assert sum(r["valid_to"] is None for r in versions) <= 1
        for before, after in zip(versions, versions[1:]):
            assert before["valid_to"] == after["valid_from"]
