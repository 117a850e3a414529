"""Each query against a brute-force reading of its rules, on the small tables and the odd-rows copy."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import cohort, history, labs, marts, quality
from cohortkit.operators.files import file_name_alerts
from cohortkit.plans import jobs
from cohortkit.plans.registry import RegistryBuild
from cohortkit.sources.tables import read_table
from tests import brute

EXTRACTION_COLS = ["note_id", "patient_id", "raw_json", "primary_site", "ajcc_stage", "tnm_stage", "treatments", "biomarkers"]
HISTORY_COLS = ["patient_id", "primary_site", "ajcc_stage", "tnm_stage", "loaded_at", "valid_from", "valid_to"]
MART_COLS = ["patient_id", "primary_site", "primary_site_code", "ajcc_stage", "tnm_stage", "treatments", "biomarkers",
             "patient_version_from"]


@pytest.fixture(scope="module")
def build(spark, tables_dir):
    return RegistryBuild(spark, tables_dir)


@pytest.fixture(scope="module")
def reference(tables_dir):
    return brute.registry(tables_dir)


def test_reply_extraction(build, reference):
    ex, _, _, _ = reference
    assert brute.spark_bag(build.extractions, EXTRACTION_COLS) == brute.bag(ex, EXTRACTION_COLS)


def test_reply_parse_failures(spark, tables_dir):
    cols = ["note_id", "model", "raw_json", "reason"]
    assert brute.spark_bag(jobs.reply_parse_failures(spark, tables_dir), cols) == brute.bag(brute.reply_failures(tables_dir), cols)


def test_latest_note_per_patient(build, reference):
    ex, _, _, _ = reference
    expected = [{"patient_id": p, **r} for p, r in brute.latest(ex).items()]
    cols = ["patient_id", "note_id", "primary_site", "ajcc_stage", "tnm_stage"]
    assert brute.spark_bag(history.latest_per_patient(build.extractions), cols) == brute.bag(expected, cols)


def test_patient_history(build, reference):
    _, hist, _, _ = reference
    got = build.history
    assert brute.spark_bag(got, HISTORY_COLS) == brute.bag(hist, HISTORY_COLS)
    opened = got.where(F.col("valid_to").isNull()).groupBy("patient_id").count()
    assert opened.where(F.col("count") > 1).count() == 0


def test_diagnoses_and_cohort_mart(build, reference):
    _, _, dx, mart = reference
    dx_cols = ["diagnosis_id", "patient_id", "primary_site", "primary_site_code", "ajcc_stage", "tnm_stage", "treatments",
               "biomarkers"]
    assert brute.spark_bag(build.diagnoses, dx_cols) == brute.bag(dx, dx_cols)
    assert brute.spark_bag(build.cohort_mart, MART_COLS) == brute.bag(mart, MART_COLS)


def test_encounters(build, reference):
    ex, hist, _, _ = reference
    current = {h["patient_id"]: h["valid_from"] for h in hist if h["valid_to"] is None}
    expected = [{"encounter_id": r["note_id"], "patient_id": r["patient_id"], "primary_site": r["primary_site"],
                 "ajcc_stage": r["ajcc_stage"], "tnm_stage": r["tnm_stage"],
                 "patient_version_from": current.get(r["patient_id"])} for r in ex]
    cols = list(expected[0]) if expected else []
    assert brute.spark_bag(build.encounters, cols) == brute.bag(expected, cols)


def test_cohort_queries(build, reference):
    _, _, _, mart = reference
    staged = [r for r in mart if r["ajcc_stage"] is not None]
    per_stage = defaultdict(set)
    for r in staged:
        if r["patient_id"] is not None:
            per_stage[r["ajcc_stage"]].add(r["patient_id"])
    stages_present = {r["ajcc_stage"] for r in staged}
    expected = Counter((s, len(per_stage[s])) for s in stages_present)
    assert brute.spark_bag(cohort.patients_by_stage(build.cohort_mart)) == expected
    approx = {r["ajcc_stage"]: r["patients_est"] for r in cohort.approx_patients_by_stage(build.cohort_mart).collect()}
    assert approx == {s: float(len(per_stage[s])) for s in stages_present}
    summary = cohort.cohort_summary(build.cohort_mart).collect()[0]
    assert summary["patients"] == len({r["patient_id"] for r in staged if r["patient_id"] is not None})
    assert summary["sites"] == len({r["primary_site"] for r in staged if r["primary_site"] is not None})
    assert summary["stages_selected"] == len(stages_present)
    pick = ["IIIA", "IV", "IIIC"]
    picked = [r for r in mart if r["ajcc_stage"] in pick]
    assert brute.spark_bag(cohort.cohort_filter(build.cohort_mart, pick), MART_COLS) == brute.bag(picked, MART_COLS)
    empty = cohort.cohort_summary(build.cohort_mart, []).collect()[0]
    assert tuple(empty) == (0, 0, 0)
    mentions = Counter(t for r in staged for t in (r["treatments"] or []))
    assert brute.spark_bag(cohort.treatment_counts(build.cohort_mart)) == Counter(mentions.items())
    top = sorted(mentions.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:15]
    got = [(r["rank"], r["treatment"], r["n"]) for r in cohort.top_treatments(build.cohort_mart).orderBy("rank").collect()]
    assert got == [(i + 1, t, n) for i, (t, n) in enumerate(top)]


def test_fill_rates(build, reference):
    _, _, _, mart = reference
    from decimal import ROUND_HALF_UP, Decimal
    from fractions import Fraction

    def pct(column):
        share = Fraction(sum(r[column] is not None for r in mart), len(mart)) * 100
        return float(Decimal(share.numerator) / Decimal(share.denominator)).__round__(6) if False else float(
            (Decimal(share.numerator) / Decimal(share.denominator)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))

    row = cohort.fill_rates(build.cohort_mart).collect()[0]
    assert (row["site_fill_pct"], row["stage_fill_pct"]) == (pct("primary_site"), pct("ajcc_stage"))


def test_quality_checks(build, reference):
    _, _, dx, mart = reference
    ids = Counter(d["diagnosis_id"] for d in dx if d["diagnosis_id"] is not None)
    assert brute.spark_bag(quality.unique_failures(build.diagnoses)) == Counter((k, v) for k, v in ids.items() if v > 1)
    accepted = set(quality.ACCEPTED_STAGES)
    bad = Counter(r["ajcc_stage"] for r in mart if r["ajcc_stage"] is not None and r["ajcc_stage"] not in accepted)
    assert brute.spark_bag(quality.accepted_value_failures(build.cohort_mart)) == Counter(bad.items())
    report = {(r["model"], r["column_name"], r["test"]): r["failures"]
              for r in quality.quality_report(build.diagnoses, build.cohort_mart).collect()}
    assert report[("cohort_mart", "ajcc_stage", "accepted_values")] == len(bad)
    assert report[("diagnoses", "patient_id", "not_null")] == sum(d["patient_id"] is None for d in dx)
    unmapped = defaultdict(list)
    for d in dx:
        if d["primary_site"] is not None and d["primary_site_code"] is None:
            unmapped[d["primary_site"]].append(d["patient_id"])
    expected = Counter((s, len(p), len({x for x in p if x is not None})) for s, p in unmapped.items())
    assert brute.spark_bag(marts.unmapped_sites(build.diagnoses)) == expected


def test_backfill_closed_form_equals_replay(build, reference):
    ex, _, _, _ = reference
    runs = brute.month_starts()
    hist, after = [], {}
    for as_of in runs:
        hist = brute.snapshot(hist, brute.latest([r for r in ex if r["replied_at"] is not None and r["replied_at"] < as_of]), as_of)
        after[as_of] = brute.bag(hist, HISTORY_COLS)
    assert brute.spark_bag(jobs.backfill_history(build), HISTORY_COLS) == after[runs[-1]]
    written = build.table("patient_history_backfill").read()
    for run in (runs[0], runs[len(runs) // 2]):
        assert brute.spark_bag(history.history_after(written, run.date()), HISTORY_COLS) == after[run]


def test_backfill_replay_matches_closed_form_on_few_runs(build):
    runs = [dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1), dt.datetime(2027, 1, 1)]
    replayed = jobs.replay_runs(build, runs)
    tagged = build.extraction_store.withColumn("_run", history.run_index(F.col("replied_at"), runs))
    closed = history.history_from_runs(tagged, runs)
    assert brute.spark_bag(replayed, HISTORY_COLS) == brute.spark_bag(closed, HISTORY_COLS)


def test_curated_labs_and_lab_queries(spark, tables_dir, reference):
    raw = read_table(spark, tables_dir, "lab_results_raw")
    expected = brute.curated(tables_dir)
    cols = ["result_id", "patient_id", "test_name", "test_value_num", "collected_at"]
    assert brute.spark_bag(labs.first_deliveries(raw), cols) == brute.bag(expected, cols)
    _, hist, _, _ = reference
    current = {h["patient_id"] for h in hist if h["valid_to"] is None}
    pattern = Counter(r["patient_id"] for r in expected
                      if r["patient_id"] in current and r["test_name"] is not None and "psa" in r["test_name"].lower())
    exact = Counter(r["patient_id"] for r in expected if r["patient_id"] in current and r["test_name"] == "PSA")
    current_df = history.current_versions(RegistryBuild(spark, tables_dir).history)
    curated = labs.first_deliveries(raw)
    assert brute.spark_bag(labs.lab_counts(labs.labs_matching(curated), current_df)) == Counter(pattern.items())
    assert brute.spark_bag(labs.lab_counts(labs.labs_named(curated), current_df)) == Counter(exact.items())
    top = labs.approx_top_patients(labs.labs_matching(curated), current_df, 20).collect()
    kth = sorted(pattern.values(), reverse=True)[:20][-1]
    assert len(top) == min(20, len(pattern))
    assert all(pattern[r["patient_id"]] >= 0.99 * kth and r["lab_count_est"] == pattern[r["patient_id"]] for r in top)


def test_lab_value_typing(spark, tables_dir):
    raw = brute.rows(tables_dir, "lab_results_raw")
    expected = [{**r, "test_value_num": brute.lab_number(r["test_value"])} for r in raw]
    cols = ["result_id", "patient_id", "test_name", "test_value_num", "collected_at"]
    assert brute.spark_bag(labs.type_lab_values(read_table(spark, tables_dir, "lab_results_raw")), cols) == brute.bag(expected, cols)


def test_lab_audits(spark, tables_dir):
    raw = brute.rows(tables_dir, "lab_results_raw")
    df = read_table(spark, tables_dir, "lab_results_raw")
    by_id = defaultdict(list)
    for r in raw:
        if r["result_id"] is not None:
            by_id[r["result_id"]].append(r)
    dups = Counter((k, len(v), len({x["_loaded_at"] for x in v}), len({x["test_value"] for x in v if x["test_value"] is not None}),
                    min(x["_loaded_at"] for x in v), max(x["_loaded_at"] for x in v)) for k, v in by_id.items() if len(v) >= 2)
    assert brute.spark_bag(labs.duplicate_results(df)) == dups
    by_file = defaultdict(list)
    for r in raw:
        if r["_file"] is not None:
            by_file[r["_file"]].append(r)
    audit = Counter((f, brute.lab_name_ok(f), len({x["_loaded_at"] for x in v}), len(v),
                     len({x["result_id"] for x in v if x["result_id"] is not None}),
                     min(x["_loaded_at"] for x in v), max(x["_loaded_at"] for x in v)) for f, v in by_file.items())
    assert brute.spark_bag(labs.landed_file_audit(df)) == audit
    with_file = [r for r in raw if r["_file"] is not None]
    last = max(with_file, key=lambda r: (r["_loaded_at"], r["_file"]))["_file"] if with_file else None
    status = labs.ingest_status(df).collect()[0]
    assert tuple(status) == (last, max(r["_loaded_at"] for r in raw), len(by_file), len(raw))
    ranges = {}
    for f, v in by_file.items():
        names = [x["test_name"] for x in v if x["test_name"] is not None]
        ranges[f] = (min(names), max(names)) if names else None
    read = [f for f, rg in ranges.items() if rg is not None and rg[0] <= "PSA" <= rg[1]]
    report = labs.pruning_report(df, "PSA").collect()[0]
    assert tuple(report) == ("PSA", len(by_file), len(read), sum(len(by_file[f]) for f in read),
                             sum(r["test_name"] == "PSA" for r in raw), len({r["test_name"] for r in raw if r["test_name"] is not None}))


def test_lab_dedupe_first_delivery(spark, tables_dir):
    raw = brute.rows(tables_dir, "lab_results_raw")
    tied = defaultdict(list)
    for r in raw:
        if r["result_id"] is None:
            continue
        key = (r["_loaded_at"], r["test_value"] is None, r["test_value"] or "", r["collected_at"] is None,
               r["collected_at"] or dt.datetime.min)
        current = tied.get(r["result_id"])
        if not current or key < current[0][0]:
            tied[r["result_id"]] = [(key, r)]
        elif key == current[0][0]:
            current.append((key, r))
    cols = ["result_id", "patient_id", "test_name", "test_value_num", "collected_at"]
    got = labs.dedupe_first_delivery(read_table(spark, tables_dir, "lab_results_raw")).collect()
    assert len(got) == len(tied)
    for row in got:
        allowed = {tuple(brute.norm(v) for v in (r["result_id"], r["patient_id"], r["test_name"],
                                                 brute.lab_number(r["test_value"]), r["collected_at"]))
                   for _, r in tied[row["result_id"]]}
        assert tuple(brute.norm(row[c]) for c in cols) in allowed


def test_batch_merge(spark, tables_dir):
    raw = brute.rows(tables_dir, "lab_results_raw")
    split = dt.datetime(2025, 1, 1)
    target_ids = {r["result_id"] for r in raw if r["_loaded_at"] < split}
    expected = [{**r, "test_value_num": brute.lab_number(r["test_value"]), "merged_at": dt.datetime(2027, 1, 1)}
                for r in raw if r["_loaded_at"] >= split and (r["result_id"] is None or r["result_id"] not in target_ids)]
    cols = ["result_id", "patient_id", "test_name", "test_value_num", "collected_at", "merged_at"]
    assert brute.spark_bag(jobs.lab_batch_merge(spark, tables_dir), cols) == brute.bag(expected, cols)


def test_file_event_alerts(spark, tables_dir):
    expected = []
    for e in brute.rows(tables_dir, "file_events"):
        for rec in e["records"] or []:
            key = (((rec or {}).get("s3") or {}).get("object") or {}).get("key")
            if key is not None and not brute.lab_name_ok(key):
                expected.append((e["event_id"], key,
                                 f"Rejected file with bad name: {key}. Expected lab_results_YYYYMMDD_<id>.csv"))
    assert brute.spark_bag(file_name_alerts(read_table(spark, tables_dir, "file_events"))) == Counter(expected)
