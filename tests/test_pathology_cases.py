"""Pathology landing and typing on hand-written files (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from cohortkit.operators import pathology

REPORT = {"report_id": "PA1", "patient_id": "P1", "specimen": "lung", "diagnosis": "adenocarcinoma", "grade": "2",
          "collected_at": "2025-03-04"}


def files(spark):
    bodies = [
        ("landing/pathology/a.json", json.dumps([REPORT, {**REPORT, "report_id": "PA2", "collected_at": "2025-03-05T10:00:00"}])),
        ("landing/pathology/lone.json", json.dumps({**REPORT, "report_id": "PA3", "Patient_ID": "P9", "patient_id": None})),
        ("landing/pathology/empty.json", "[]"),
        ("landing/pathology/cut.json", '[{"report_id": "PA4"'),
        ("landing/pathology/dates.json", json.dumps([{**REPORT, "report_id": "PA5", "collected_at": "03/04/2025"},
                                                     {**REPORT, "report_id": "PA6", "collected_at": "2025-02-30"},
                                                     {"report_id": "PA7", "extra": {"margins": "clear"}}, "not an object"])),
        ("landing/pathology/UPPER.JSON", json.dumps([REPORT])),
        ("landing/pathology/notes.csv", "a,b\n1,2\n"),
    ]
    return spark.createDataFrame(bodies, "_file string, body string")


def test_landing_outcomes(spark):
    outcomes = {r["_file"].split("/")[-1]: (r["picked"], r["parsed"], r["documents"])
                for r in pathology.landing_outcomes(files(spark)).collect()}
    assert outcomes == {"a.json": (True, True, 2), "lone.json": (True, True, 1), "empty.json": (True, True, 0),
                        "cut.json": (True, False, 0), "dates.json": (True, True, 4), "UPPER.JSON": (False, None, 0),
                        "notes.csv": (False, None, 0)}


def test_flattened_reports(spark):
    reports = pathology.flatten_reports(pathology.land_documents(files(spark)))
    got = {r["report_id"]: (r["patient_id"], r["collected_at"]) for r in reports.collect()}
    assert got == {
        "PA1": ("P1", dt.date(2025, 3, 4)), "PA2": ("P1", dt.date(2025, 3, 5)), "PA3": (None, dt.date(2025, 3, 4)),
        "PA5": ("P1", None), "PA6": ("P1", None), "PA7": (None, None),
    }
    docs = [r["doc"] for r in pathology.land_documents(files(spark)).collect()]
    assert '"not an object"' in docs and json.dumps(REPORT, separators=(",", ":")) in docs


def test_numbers_and_repeated_keys_stay_as_written(spark):
    body = '[{"report_id": "PA8", "size": 1.23456789012345678901, "grade": "1", "grade": "2", "n": 1E400}]'
    documents = pathology.land_documents(spark.createDataFrame([("pathology/long.json", body)], "_file string, body string"))
    assert documents.first()["doc"] == body[1:-1].replace(": ", ":").replace(", ", ",")
    report = pathology.flatten_reports(documents).first()
    assert (report["report_id"], report["grade"]) == ("PA8", "2")
