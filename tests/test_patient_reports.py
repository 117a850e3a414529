"""Timelines, trial prescreening, treatment paths, incidence, list scores and relapses against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import statistics
from collections import Counter, defaultdict

import pytest

from cohortkit.operators import extraction, screening, timeline
from cohortkit.plans import jobs
from cohortkit.session import fresh_folder
from cohortkit.streaming.relapses import RelapseWatch, lab_arrivals
from tests import brute
from tests.test_follow_up import full_years, note_dates


@pytest.fixture(scope="module")
def diagnoses(tables_dir):
    return brute.registry(tables_dir)[2]


def plain(text):
    return None if text is None else text.strip().lower()


def midnight(date):
    return None if date is None else dt.datetime(date.year, date.month, date.day)


def nulls_last(entry):
    return tuple((x is None, x.encode() if isinstance(x, str) else 0 if x is None else x) for x in entry)


def numbered(entries):
    """(patient, position, ...) for entries that start with the patient."""
    by_patient, found = defaultdict(set), Counter()
    for patient, *rest in entries:
        if patient is not None:
            by_patient[patient].add(tuple(rest))
    for patient, rest in by_patient.items():
        found.update((patient, at, *brute.norm(entry)) for at, entry in enumerate(sorted(rest, key=nulls_last), 1))
    return found


def test_patient_timeline(spark, tables_dir):
    entries = [(r["patient_id"], midnight(r["note_date"]), "note", r["note_id"], r["note_text"], None)
               for r in brute.rows(tables_dir, "clinical_notes")]
    entries += [(r["patient_id"], r["collected_at"], "lab", r["result_id"], r["test_name"], r["test_value_num"])
                for r in jobs.lab_merge_dedupe_source(spark, tables_dir).collect()]
    entries += [(r["patient_id"], midnight(r["collected_at"]), "pathology", r["report_id"], r["diagnosis"], None)
                for r in jobs.pathology_flatten(spark, tables_dir).collect()]
    assert brute.spark_bag(jobs.patient_timeline(spark, tables_dir)) == numbered(entries)


def test_timeline_of_undated_and_equal_entries(spark):
    day, ids = dt.date(2025, 1, 1), [None, "", "N1", "N10", "N1000000", "N10000001", "N2", "é"]
    notes = [("P1", when, note, text) for when in (day, None) for note in ids for text in ("a", None, "a")] + [(None, day, "N1", "a")]
    labs = [("P1", when, lab, "PSA", value) for when in (dt.datetime(2025, 1, 1), dt.datetime(2024, 12, 31, 23), None)
            for lab in ("R1", None) for value in (2.0, None, 1.0)]
    table = timeline.patient_timeline(
        spark.createDataFrame(notes, "patient_id string, note_date date, note_id string, note_text string"),
        spark.createDataFrame(labs, "patient_id string, collected_at timestamp_ntz, result_id string, test_name string, test_value_num double"),
        spark.createDataFrame([], "patient_id string, collected_at date, report_id string, diagnosis string"))
    expected = numbered([(p, midnight(at), "note", note, text, None) for p, at, note, text in notes]
                        + [(p, at, "lab", lab, name, value) for p, at, lab, name, value in labs])
    assert brute.spark_bag(table) == expected


def test_trial_prescreening(spark, tables_dir, diagnoses):
    people = {r["patient_id"]: r for r in brute.rows(tables_dir, "patient_demographics")}
    creatinine = defaultdict(list)
    for r in jobs.lab_merge_dedupe_source(spark, tables_dir).collect():
        if r["test_name"] == "Creatinine" and r["test_value_num"] is not None and r["collected_at"] is not None:
            creatinine[r["patient_id"]].append((r["collected_at"], r["test_value_num"]))
    by_patient = defaultdict(list)
    for d in diagnoses:
        by_patient[d["patient_id"]].append(d)
    expected = Counter()
    for patient, found in by_patient.items():
        lung = [d for d in found if (d["primary_site_code"] or "").startswith("C34")]
        if patient is None or not lung:
            continue
        stages = [d["ajcc_stage"] for d in lung if d["ajcc_stage"] is not None]
        person = people.get(patient, {"birth_date": None, "vital_status": None})
        age = full_years(person["birth_date"], dt.date(2027, 1, 1))
        criteria = (
            any(re.fullmatch("(III|IV)[ABC]?", s) for s in stages) if stages else None,
            any(plain(b) == "egfr" for d in lung for b in d["biomarkers"] or []),
            not any(plain(t) == "osimertinib" for d in found for t in d["treatments"] or []),
            None if person["birth_date"] is None else age is not None and age >= 18,
            {"alive": True, "deceased": False}.get(person["vital_status"]),
            max(creatinine[patient])[1] <= 1.5 if creatinine[patient] else None,
        )
        expected[(patient, *criteria, "excluded" if False in criteria else "unclear" if None in criteria else "candidate")] += 1
    assert brute.spark_bag(jobs.trial_prescreening(spark, tables_dir)) == expected


def test_a_candidate_and_an_unclear_case(spark):
    cases = spark.createDataFrame(
        [("P1", "C34.1", "IIIB", [None, " Egfr "], None), ("P1", None, None, None, ["x"]), ("P2", "C34.1", None, ["EGFR"], []),
         ("P3", "C34.1", "IV", ["EGFR"], []), ("P3", "C50", None, [], ["OSIMERTINIB "]), ("P4", "C50", "IV", ["EGFR"], [])],
        "patient_id string, primary_site_code string, ajcc_stage string, biomarkers array<string>, treatments array<string>")
    people = spark.createDataFrame([(f"P{i}", dt.date(2009, 1, 1), "alive") for i in (1, 2, 3)],
                                   "patient_id string, birth_date date, vital_status string")
    labs = spark.createDataFrame(
        [(f"P{i}", "Creatinine", value, dt.datetime(2025, 1, day)) for i in (1, 2, 3) for day, value in ((1, 9.0), (2, 1.5), (2, 1.0))],
        "patient_id string, test_name string, test_value_num double, collected_at timestamp_ntz")
    found = {r["patient_id"]: r["status"] for r in screening.prescreen(cases, people, labs).collect()}
    assert found == {"P1": "candidate", "P2": "unclear", "P3": "excluded"}


def test_treatment_pathways(spark, tables_dir, diagnoses):
    dates, starts = note_dates(tables_dir), defaultdict(dict)
    for d in diagnoses:
        date = dates.get(d["diagnosis_id"])
        if d["patient_id"] is not None and d["primary_site_code"] is not None and date is not None:
            for name in filter(None, map(plain, d["treatments"] or [])):
                case = starts[d["patient_id"], d["primary_site_code"]]
                case[name] = min(case.get(name, date), date)
    days, totals = defaultdict(list), Counter()
    for (_, code), case in starts.items():
        if case:
            in_order = sorted(set(case.values()))
            path = " > ".join(" + ".join(sorted(name for name in case if case[name] == day)) for day in in_order)
            days[code, path].append((in_order[-1] - in_order[0]).days)
            totals[code] += 1
    expected = Counter((code, path, len(found), round(100 * len(found) / totals[code], 9), float(statistics.median(found)))
                       for (code, path), found in days.items())
    assert brute.spark_bag(jobs.treatment_pathways(spark, tables_dir)) == expected


def test_incidence_report(spark, tables_dir):
    people = {r["patient_id"]: r for r in brute.rows(tables_dir, "patient_demographics")}
    sexes = {"f": "female", "female": "female", "m": "male", "male": "male", "u": "unknown", None: "unknown"}
    counts = defaultdict(lambda: [0, 0, 0])
    for case in jobs.registry_case_abstracts(spark, tables_dir).collect():
        if case["first_date"] is not None:
            person = people.get(case["patient_id"], {"sex": None, "birth_date": None})
            age, stage = full_years(person["birth_date"], case["first_date"]), case["first_stage"]
            group = "unknown" if age is None else "90+" if age >= 90 else f"{age // 10 * 10}-{age // 10 * 10 + 9}"
            row = counts[case["first_date"].year, case["primary_site_code"], sexes.get(plain(person["sex"]), "other"), group]
            for at, counted in enumerate((True, stage is not None, (stage or "").startswith(("III", "IV")))):
                row[at] += counted
    expected = Counter((*key, *row) for key, row in counts.items())
    assert brute.spark_bag(jobs.registry_incidence_report(spark, tables_dir)) == expected


def list_scores(extractions, gold):
    """Expected scores from every pair of a gold row and an extraction row."""
    by_note, counts = defaultdict(list), defaultdict(lambda: [0, 0, 0])
    for r in extractions:
        by_note[r["note_id"]].append(r)
    for field in ("treatments", "biomarkers"):
        total = counts[field, None]
        for g in gold:
            for e in by_note.get(g["note_id"], [{field: None}]) if g[field] is not None else []:
                one, other = ({plain(x) for x in items or []} - {None, ""} for items in (g[field], e[field]))
                for at, items in enumerate((one & other, other - one, one - other)):
                    total[at] += len(items)
                    for item in items:
                        counts[field, item][at] += 1

    def ratio(x, y):
        return round(x / y, 9) if y else None

    return Counter((*key, tp, fp, fn, ratio(tp, tp + fp), ratio(tp, tp + fn), ratio(2 * tp, 2 * tp + fp + fn))
                   for key, (tp, fp, fn) in counts.items())


def test_list_scores(spark, tables_dir):
    expected = list_scores(brute.extraction(tables_dir), brute.rows(tables_dir, "gold_list_labels"))
    assert brute.spark_bag(jobs.extraction_list_scoring(spark, tables_dir)) == expected


def test_list_scores_of_repeated_rows_and_null_lists(spark):
    form = "note_id string, treatments array<string>, biomarkers array<string>"
    gold = [("N1", ["A", "a ", None], None), ("N1", ["b"], []), ("N2", ["c"], None), ("N3", [], None)]
    found = [("N1", ["a", ""], ["x"]), ("N1", ["B", "z"], None), ("N1", None, ["x", "X"]), ("N9", ["q"], ["q"]), (None, ["q"], [])]
    names = ("note_id", "treatments", "biomarkers")
    for rows in (gold, gold[:1], []):
        scores = extraction.score_lists(spark.createDataFrame(found, form), spark.createDataFrame(rows, form))
        assert brute.spark_bag(scores) == list_scores([dict(zip(names, r)) for r in found], [dict(zip(names, r)) for r in rows])


def relapses(rows):
    """Expected first relapse of each patient, by looking at every earlier result."""
    by_patient, found = defaultdict(set), Counter()
    for r in rows:
        value = brute.lab_number(r["test_value"])
        if r["patient_id"] is not None and r["collected_at"] is not None and plain(r["test_name"]) == "psa":
            if value is not None and 0 < value < math.inf:
                by_patient[r["patient_id"]].add((r["collected_at"], value))
    for patient, results in by_patient.items():
        lowest, before = math.inf, math.inf  # of all earlier results, and of those before the time looked at
        last, first = None, None
        for at, value in sorted(results):
            if first is not None and at != first[0]:
                break
            if at != last:
                before, last = lowest, at
            if value - before >= 1.999999999:
                first = (at, value, before)
            lowest = min(lowest, value)
        if first is not None:
            found[(patient, *brute.norm(first))] += 1
    return found


def test_relapse_watch(spark, tables_dir):
    assert brute.spark_bag(jobs.psa_relapse_watch(spark, tables_dir)) == relapses(brute.rows(tables_dir, "lab_results_raw"))


def test_relapses_in_any_order_of_arrival(spark):
    pick = random.Random(5)
    # Made-up results: few times and values, so that ties, rises of exactly 2 and late lower results are common.
    rows = [(f"P{pick.randrange(12)}", pick.choice(["PSA", " psa ", "Free PSA"]), pick.choice(["0.1", "2.1", "1", "3", "4.5", "x", None]),
             dt.datetime(2025, 1, pick.randrange(1, 4), pick.randrange(3))) for _ in range(120)]
    schema = "patient_id string, test_name string, test_value string, collected_at timestamp_ntz"
    expected = relapses([dict(zip(("patient_id", "test_name", "test_value", "collected_at"), r)) for r in rows])
    assert expected
    for waves in (1, 4):
        pick.shuffle(rows)
        root = fresh_folder(spark, "relapse-test")
        watch = None
        for wave in range(waves):
            spark.createDataFrame(rows[wave::waves], schema).coalesce(1).write.mode("append").parquet(f"{root}/labs")
            watch = RelapseWatch(spark, f"{root}/watch", compact_every=2)  # a restart for every wave
            watch.start(lab_arrivals(spark, f"{root}/labs")).awaitTermination()
        assert brute.spark_bag(watch.relapses()) == expected
        watch.take(spark.createDataFrame(rows[waves - 1::waves], schema), waves - 1)  # the last micro-batch is run again
        assert brute.spark_bag(watch.relapses()) == expected
