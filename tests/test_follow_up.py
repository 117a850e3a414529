"""Follow-up, registry and research jobs against plain Python over the raw rows."""

from __future__ import annotations

import datetime as dt
import math
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from cohortkit.operators import pathology, progression
from cohortkit.plans import jobs
from cohortkit.session import fresh_folder
from tests import brute


@pytest.fixture(scope="module")
def reference(tables_dir):
    return brute.registry(tables_dir)


def note_dates(tables_dir):
    dates = {}
    for r in brute.rows(tables_dir, "clinical_notes"):
        if r["note_id"] is not None and r["note_date"] is not None:
            dates[r["note_id"]] = min(dates.get(r["note_id"], r["note_date"]), r["note_date"])
    return dates


def full_years(born, on):
    if born is None or on is None or born > on:
        return None
    return on.year - born.year - ((on.month, on.day) < (born.month, born.day))


def test_stage_transitions(spark, tables_dir, reference):
    dates, by_patient = note_dates(tables_dir), defaultdict(dict)
    for r in reference[0]:
        date = dates.get(r["note_id"])
        if r["patient_id"] is not None and r["ajcc_stage"] is not None and date is not None:
            days = by_patient[r["patient_id"]]
            days[date] = max(days.get(date, ""), r["ajcc_stage"])
    steps = defaultdict(list)
    for patient, days in by_patient.items():
        ordered = sorted(days.items())
        for (start, one), (end, other) in zip(ordered, ordered[1:]):
            steps[one, other].append((patient, (end - start).days))
    expected = Counter((*pair, len(found), len({p for p, _ in found}), float(statistics.median(d for _, d in found)))
                       for pair, found in steps.items())
    assert brute.spark_bag(jobs.stage_transitions(spark, tables_dir)) == expected


def test_case_abstracts(spark, tables_dir, reference):
    dates, cases = note_dates(tables_dir), defaultdict(list)
    for d in reference[2]:
        if d["patient_id"] is not None and d["primary_site_code"] is not None:
            cases[d["patient_id"], d["primary_site_code"]].append(d)
    expected = Counter()
    for case, found in cases.items():
        known = [dates[d["diagnosis_id"]] for d in found if d["diagnosis_id"] in dates]
        staged = [(dates[d["diagnosis_id"]], d["ajcc_stage"]) for d in found if d["diagnosis_id"] in dates and d["ajcc_stage"] is not None]
        first = max((stage for date, stage in staged if date == min(staged)[0]), default=None)
        treatments = {t.lower() for d in found for t in d["treatments"] or [] if t is not None}
        expected[(*case, len({d["diagnosis_id"] for d in found} - {None}), min(known, default=None), max(known, default=None),
                  first, max(staged)[1] if staged else None, tuple(sorted(treatments)))] += 1
    abstracts = jobs.registry_case_abstracts(spark, tables_dir)
    assert brute.spark_bag(abstracts) == expected


def test_doubling_times(spark, tables_dir):
    by_patient = defaultdict(list)
    for r in jobs.lab_merge_dedupe_source(spark, tables_dir).collect():
        value = r["test_value_num"]
        if r["patient_id"] is not None and r["collected_at"] is not None and (r["test_name"] or "").strip().lower() == "psa":
            if value is not None and 0 < value < math.inf:
                by_patient[r["patient_id"]].append((r["collected_at"], value))
    found = {r["patient_id"]: r for r in jobs.psa_doubling_time(spark, tables_dir).collect()}
    assert set(found) == {p for p, results in by_patient.items() if len({at for at, _ in results}) >= 3}
    for patient, row in found.items():
        times, values = zip(*by_patient[patient])
        days = [(at - dt.datetime(2024, 1, 1)) / dt.timedelta(days=1) for at in times]
        slope = statistics.linear_regression(days, [math.log(v) for v in values]).slope
        assert tuple(row)[1:4] == (len(times), min(times), max(times))
        assert (row["doubling_days"] is None) == (slope < 1e-9)
        assert slope < 1e-9 or math.isclose(row["doubling_days"], math.log(2) / slope, rel_tol=1e-6)


def test_doubling_time_of_a_known_rise(spark):
    rows = [("P1", " Psa ", 2.0 ** (day / 30) * scale, dt.datetime(2025, 1, 1) + dt.timedelta(days=day), scale)
            for scale in (1, 7) for day in (0, 10, 45, 45, 300)]
    labs = spark.createDataFrame(rows, "patient_id string, test_name string, test_value_num double, collected_at timestamp_ntz, scale int")
    found = [progression.doubling_times(labs.where(F.col("scale") == scale)).first() for scale in (1, 7)]
    assert all(math.isclose(row["doubling_days"], 30, rel_tol=1e-9) and row["results"] == 5 for row in found)
    falling = labs.withColumn("test_value_num", 1 / F.col("test_value_num"))
    assert progression.doubling_times(falling.where("scale = 1")).first()["doubling_days"] is None


def test_site_confirmation(spark, tables_dir, reference):
    labels = [(c["site_label"].strip().lower(), c["icdo3_code"]) for c in brute.rows(tables_dir, "site_crosswalk")]

    def sites(specimen):
        return {code for label, code in labels if label and specimen is not None
                and re.search(rf"(?<![^\W\d_]){re.escape(label)}(?![^\W\d_])", specimen.lower())}

    reports, confirming = defaultdict(set), defaultdict(set)
    for r in jobs.pathology_flatten(spark, tables_dir).collect():
        if r["patient_id"] is not None and r["report_id"] is not None:
            reports[r["patient_id"]].add(r["report_id"])
            for code in sites(r["specimen"]):
                confirming[r["patient_id"], code].add(r["report_id"])
    expected = Counter()
    for patient, code in {(d["patient_id"], d["primary_site_code"]) for d in reference[2]}:
        if patient is not None and code is not None:
            n, confirmed = len(reports[patient]), len(confirming[patient, code])
            expected[patient, code, n, confirmed, "no_report" if not n else "confirmed" if confirmed else "unconfirmed"] += 1
    assert brute.spark_bag(jobs.pathology_site_confirmation(spark, tables_dir)) == expected


def test_sites_named_in_specimens(spark):
    crosswalk = spark.createDataFrame(
        [("Lung", "C34.9"), (" lung ", "C34.9"), ("colon", "C18.9"), ("sigmoid colon", "C18.7"), (" ", "C00"), ("(left) a", "C1")],
        "site_label string, icdo3_code string")
    specimens = {
        "Left LUNG core biopsy": {"C34.9"}, "sigmoid colon": {"C18.9", "C18.7"}, "lungs": set(), "élung lung2": {"C34.9"},
        "semicolon": set(), "x(left) a.": set(), "(LEFT) A.": {"C1"}, "": set(), None: set(),
    }
    table = spark.createDataFrame([(s,) for s in specimens], "specimen string")
    found = pathology.named_sites(table, crosswalk)
    assert "NestedLoop" not in found._jdf.queryExecution().toString() and "Cartesian" not in found._jdf.queryExecution().toString()
    assert sorted(map(tuple, found.collect())) == sorted((s, code) for s, codes in specimens.items() for code in codes)
    assert pathology.named_sites(table, crosswalk.limit(0)).count() == 0


def test_extraction_backlog(spark, tables_dir):
    waiting, attempts, usable = {}, Counter(), set()
    for r in brute.rows(tables_dir, "model_replies"):
        attempts[r["note_id"]] += 1
        if brute.parse_reply(r["reply"])[0] == "object":
            usable.add(r["note_id"])
    for r in brute.rows(tables_dir, "clinical_notes"):
        if r["note_id"] is not None and r["note_text"] is not None:
            waiting[r["note_id"]] = min(waiting.get(r["note_id"], r["_loaded_at"]), r["_loaded_at"])
    expected = Counter((note, "no_usable_reply" if attempts[note] else "never_sent", attempts[note], since)
                       for note, since in waiting.items() if note not in usable)
    assert brute.spark_bag(jobs.extraction_backlog(spark, tables_dir)) == expected


def test_baseline_table(spark, tables_dir, reference):
    known = {r["patient_id"]: r for r in brute.rows(tables_dir, "patient_demographics")}
    first_note = {}
    for r in brute.rows(tables_dir, "clinical_notes"):
        if r["patient_id"] is not None and r["note_date"] is not None:
            first_note[r["patient_id"]] = min(first_note.get(r["patient_id"], r["note_date"]), r["note_date"])
    sexes = {"f": "female", "female": "female", "m": "male", "male": "male", "u": "unknown"}
    counts, totals = Counter(), Counter()
    for stage, patient in {(r["ajcc_stage"], r["patient_id"]) for r in reference[3] if r["ajcc_stage"] is not None}:
        person = known.get(patient, {"sex": None, "vital_status": None, "birth_date": None})
        age = full_years(person["birth_date"], first_note.get(patient))
        group = "unknown" if age is None else "90+" if age >= 90 else f"{age // 10 * 10}-{age // 10 * 10 + 9}"
        sex = "unknown" if person["sex"] is None else sexes.get(person["sex"].strip().lower(), "other")
        totals[stage] += 1
        counts.update([(stage, "sex", sex), (stage, "vital_status", person["vital_status"] or "unknown"), (stage, "age_group", group)])
    expected = Counter((*key, n, round(100 * n / totals[key[0]], 9)) for key, n in counts.items())
    assert brute.spark_bag(jobs.cohort_baseline_table(spark, tables_dir)) == expected


def test_research_release(spark, tables_dir):
    secret_file = f"{fresh_folder(spark, 'secret-test')}/key"
    released = jobs.research_notes_release(spark, tables_dir, secret_file)
    births = {r["patient_id"]: r["birth_date"] for r in brute.rows(tables_dir, "patient_demographics")}
    expected = Counter()
    for r in brute.rows(tables_dir, "clinical_notes"):
        text, age = brute.deidentify(r["note_text"])[0], full_years(births.get(r["patient_id"]), r["note_date"])
        expected[r["note_date"] and r["note_date"].year, age if age is None else min(age, 90),
                 text and re.sub("[0-9]{4}-[0-9]{2}-[0-9]{2}", "[DATE]", text)] += 1
    assert brute.spark_bag(released, ["note_year", "age", "note_text"]) == expected
    again = jobs.research_notes_release(spark, tables_dir, secret_file)
    assert brute.spark_bag(again) == brute.spark_bag(released)
    for key, id_column in (("patient_key", "patient_id"), ("note_key", "note_id")):
        ids = Counter(r[id_column] for r in brute.rows(tables_dir, "clinical_notes"))
        keys = Counter(r[0] for r in released.select(key).collect())
        assert keys[None] == ids[None] and sorted(keys.values()) == sorted(ids.values())
