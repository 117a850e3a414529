"""More queries against brute-force readings of their rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

from cohortkit.operators import cohort, extraction, history, labs, marts, pathology
from cohortkit.plans import jobs
from cohortkit.plans.registry import RegistryBuild
from cohortkit.sources.tables import read_table
from tests import brute


@pytest.fixture(scope="module")
def build(spark, tables_dir):
    return RegistryBuild(spark, tables_dir)


@pytest.fixture(scope="module")
def reference(tables_dir):
    return brute.registry(tables_dir)


def _first_landings(tables_dir):
    first = {}
    counts = Counter()
    for r in brute.rows(tables_dir, "pathology_files"):
        counts[r["file_path"]] += 1
        if r["file_path"] not in first or r["landed_at"] < first[r["file_path"]]["landed_at"]:
            first[r["file_path"]] = r
    return first, counts


def _docs(body):
    try:
        value = json.loads(body, object_pairs_hook=brute._no_repeats, parse_constant=brute._constant)
    except ValueError:
        return None
    return value if isinstance(value, list) else [value]


def _report_rows(tables_dir):
    first, _ = _first_landings(tables_dir)
    out = []
    for path, r in first.items():
        if not re.fullmatch(r".*pathology.*\.json", path):
            continue
        for d in _docs(r["body"]) or []:
            if not isinstance(d, dict):
                continue
            row = {k: d.get(k) if isinstance(d.get(k), str) else None
                   for k in ("report_id", "patient_id", "specimen", "diagnosis", "grade")}
            text = d.get("collected_at") if isinstance(d.get("collected_at"), str) else None
            date = None
            if text is not None and re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
                try:
                    date = dt.date.fromisoformat(text[:10])
                except ValueError:
                    date = None
            row["collected_at"] = date
            out.append(row)
    return out


def test_pathology_queries(spark, tables_dir):
    expected = _report_rows(tables_dir)
    cols = ["report_id", "patient_id", "specimen", "diagnosis", "grade", "collected_at"]
    assert brute.spark_bag(jobs.pathology_flatten(spark, tables_dir), cols) == brute.bag(expected, cols)
    by_id = defaultdict(list)
    for r in expected:
        if r["report_id"] is not None:
            by_id[r["report_id"]].append(tuple(r[c] for c in cols[1:]))
    dups = Counter((k, len(v), len(set(v))) for k, v in by_id.items() if len(v) >= 2)
    assert brute.spark_bag(jobs.pathology_duplicate_reports(spark, tables_dir)) == dups
    first, counts = _first_landings(tables_dir)
    report = Counter()
    for path, r in first.items():
        picked = re.fullmatch(r".*pathology.*\.json", path) is not None
        docs = _docs(r["body"]) if picked else None
        report[(path, picked, (docs is not None) if picked else None, len(docs) if docs else 0, counts[path])] += 1
    assert brute.spark_bag(jobs.pathology_load_report(spark, tables_dir)) == report


def test_extraction_scoring(build, reference, tables_dir):
    ex, _, _, _ = reference
    by_note = defaultdict(list)
    for r in ex:
        by_note[r["note_id"]].append(r)
    fields = ("primary_site", "ajcc_stage", "tnm_stage")
    totals = {f: [0, 0, 0] for f in fields}

    def norm(v):
        return v.strip().lower() if v is not None else None

    for g in brute.rows(tables_dir, "gold_labels"):
        for p in by_note.get(g["note_id"]) or [None]:
            for f in fields:
                gv, pv = norm(g[f]), norm(p[f]) if p is not None else None
                equal = gv is not None and pv is not None and gv == pv
                totals[f][0] += equal
                totals[f][1] += pv is not None and not equal
                totals[f][2] += gv is not None and not equal
    totals["all"] = [sum(totals[f][i] for f in fields) for i in range(3)]
    got = {r["field"]: (r["tp"], r["fp"], r["fn"], r["f1"]) for r in
           extraction.score_extractions(build.extractions, read_table(build.spark, tables_dir, "gold_labels")).collect()}
    for field, (tp, fp, fn) in totals.items():
        f1 = 2 * tp / (2 * tp + fp + fn) if (2 * tp + fp + fn) else None
        assert got[field][:3] == (tp, fp, fn)
        assert got[field][3] == pytest.approx(f1)


def test_version_as_of_backfill(build, reference):
    ex, _, _, _ = reference
    hist = []
    for as_of in brute.month_starts():
        hist = brute.snapshot(hist, brute.latest([r for r in ex if r["replied_at"] is not None and r["replied_at"] < as_of]), as_of)
    at = dt.datetime(2025, 7, 1)
    expected = [h for h in hist if h["valid_from"] <= at and (h["valid_to"] is None or at < h["valid_to"])]
    cols = ["patient_id", "primary_site", "ajcc_stage", "tnm_stage", "valid_from", "valid_to"]
    assert brute.spark_bag(history.version_as_of(jobs.backfill_history(build), at), cols) == brute.bag(expected, cols)


def test_lab_joins_with_patients(spark, tables_dir, build, reference):
    _, hist, _, mart = reference
    current = {h["patient_id"]: h["valid_from"] for h in hist if h["valid_to"] is None}
    curated = brute.curated(tables_dir)
    curated_df = labs.first_deliveries(read_table(spark, tables_dir, "lab_results_raw"))
    expected = [{**r, "patient_version_from": current[r["patient_id"]]} for r in curated if r["patient_id"] in current]
    cols = ["result_id", "patient_id", "test_name", "test_value_num", "collected_at", "patient_version_from"]
    assert brute.spark_bag(labs.labs_with_current_version(curated_df, build.current_versions), cols) == brute.bag(expected, cols)
    counts = Counter(r["patient_id"] for r in curated if r["patient_id"] is not None)
    expected = [{**m, "lab_count": counts.get(m["patient_id"], 0)} for m in mart]
    cols = list(marts.COHORT_COLUMNS) + ["lab_count"]
    assert brute.spark_bag(marts.with_lab_counts(build.cohort_mart, curated_df), cols) == brute.bag(expected, cols)


def test_cohort_panels(build, reference):
    _, _, _, mart = reference
    staged = [r for r in mart if r["ajcc_stage"] is not None]
    stages = sorted({r["ajcc_stage"] for r in staged})
    assert [r["ajcc_stage"] for r in cohort.stage_list(build.cohort_mart).collect()] == stages

    def distinct(column, rows):
        return float(len({r[column] for r in rows if r[column] is not None}))

    sizes = (distinct("patient_id", staged), distinct("primary_site", staged), len(stages))
    assert tuple(cohort.approx_cohort_summary(build.cohort_mart).first()) == sizes  # few enough for exact sketches
    mentions = Counter(t for r in staged for t in (r["treatments"] or []))
    top = sorted(mentions.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:15]
    expected = [("summary", name, float(size)) for name, size in zip(("patients", "sites", "stages_selected"), sizes)]
    expected += [("patients_by_stage", s, distinct("patient_id", [r for r in staged if r["ajcc_stage"] == s])) for s in stages]
    expected += [("top_treatments", "(null)" if t is None else t, float(n)) for t, n in top]
    for column in ("primary_site", "ajcc_stage"):
        filled = sum(r[column] is not None for r in mart)
        expected.append(("fill_rate", column, (2000 * filled + len(mart)) // (2 * len(mart)) / 10))
    assert brute.spark_bag(cohort.dashboard_metrics(build.cohort_mart)) == Counter(expected)


def test_lab_reports(spark, tables_dir):
    raw = brute.rows(tables_dir, "lab_results_raw")
    paths = {"lab_results": "stream", "exports": "batch"}
    tagged = Counter(
        (r["result_id"], r["_file"], paths.get(r["_file"].split("/")[0], "unknown") if r["_file"] else "unknown") for r in raw
    )
    assert brute.spark_bag(jobs.lab_ingest_paths_union(spark, tables_dir), ["result_id", "_file", "ingest_path"]) == tagged
    by_test, by_file = defaultdict(list), defaultdict(list)
    for r in raw:
        by_test[r["test_name"]].append(r["test_value"])
        if r["_file"] is not None:
            by_file[r["_file"]].append(r["_loaded_at"] - r["collected_at"] if r["collected_at"] else None)
    quality = Counter()
    for name, values in by_test.items():
        numeric, missing = sum(brute.lab_number(v) is not None for v in values), values.count(None)
        share = brute.norm(numeric / len(values))
        quality[name, len(values), numeric, len(values) - numeric - missing, missing, share] += 1
    assert brute.spark_bag(jobs.lab_value_quality(spark, tables_dir)) == quality
    late = Counter(
        (name, len(delays), sum(d is not None and d > dt.timedelta(days=30) for d in delays)) for name, delays in by_file.items()
    )
    assert brute.spark_bag(jobs.late_lab_arrivals(spark, tables_dir), ["_file", "rows", "late_rows"]) == late
