"""Brute-force reference versions of the library's queries, in plain Python over the raw rows.

They follow the rules each query states, one row at a time, with no Spark, so
the Spark jobs can be checked against an independent reading of the rules.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

TRACKED = ("primary_site", "ajcc_stage", "tnm_stage")


def rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def bag(records, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in records)


def spark_bag(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.collect())


# ---- replies -----------------------------------------------------------------------------------

def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _constant(name):
    raise ValueError(name)


def parse_reply(reply):
    """(kind, value): kind is null_reply, invalid_json, not_object or object."""
    if reply is None:
        return "null_reply", None
    text = re.sub(r"```[A-Za-z]*", "", reply).strip()
    try:
        value = json.loads(text, object_pairs_hook=_no_repeats, parse_constant=_constant)
    except (ValueError, RecursionError):
        return "invalid_json", None
    if not isinstance(value, dict):
        return "not_object", value
    return "object", value


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def extraction(tables_dir):
    out = []
    for r in rows(tables_dir, "model_replies"):
        kind, value = parse_reply(r["reply"])
        rec = {"note_id": r["note_id"], "patient_id": r["patient_id"], "raw_json": r["reply"], "replied_at": r["replied_at"]}
        for k in TRACKED:
            rec[k] = value.get(k) if kind == "object" and isinstance(value.get(k), str) else None
        for k in ("treatments", "biomarkers"):
            if kind != "object":
                rec[k] = None
            elif value.get(k) is None:
                rec[k] = []
            elif isinstance(value[k], list):
                rec[k] = [_as_text(e) for e in value[k]]
            else:
                rec[k] = None
        out.append(rec)
    return out


def reply_failures(tables_dir):
    out = []
    for r in rows(tables_dir, "model_replies"):
        kind, _ = parse_reply(r["reply"])
        if kind != "object":
            out.append({"note_id": r["note_id"], "model": r["model"], "raw_json": r["reply"], "reason": kind})
    return out


# ---- history -----------------------------------------------------------------------------------

def _rank(r):
    return (r["note_id"] is not None, r["note_id"] or "", r["raw_json"] is not None, r["raw_json"] or "")


def latest(extractions):
    best = {}
    for r in extractions:
        if r["patient_id"] is None:
            continue
        cur = best.get(r["patient_id"])
        if cur is None or _rank(r) > _rank(cur):
            best[r["patient_id"]] = r
    return best


def snapshot(history, latest_rows, as_of):
    history = [dict(h) for h in history]
    open_rows = {h["patient_id"]: h for h in history if h["valid_to"] is None}
    for pid, r in latest_rows.items():
        o = open_rows.get(pid)
        if o is not None and all(o[k] == r[k] for k in TRACKED):
            continue
        if o is not None:
            o["valid_to"] = as_of
        history.append({"patient_id": pid, **{k: r[k] for k in TRACKED}, "loaded_at": as_of, "valid_from": as_of,
                        "valid_to": None})
    return history


SNAPSHOT_RUNS = (dt.datetime(2025, 1, 1), dt.datetime(2027, 6, 1))


def history_after_runs(extractions, runs=SNAPSHOT_RUNS):
    history = []
    for as_of in runs:
        seen = [r for r in extractions if r["replied_at"] is not None and r["replied_at"] < as_of]
        history = snapshot(history, latest(seen), as_of)
    return history


def month_starts(first=dt.datetime(2023, 2, 1), last=dt.datetime(2027, 3, 1)):
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


# ---- marts -------------------------------------------------------------------------------------

def diagnoses(extractions, crosswalk):
    out = []
    for r in extractions:
        key = r["primary_site"].lower() if r["primary_site"] is not None else None
        codes = [c["icdo3_code"] for c in crosswalk if key is not None and c["site_label"].lower() == key]
        for code in codes or [None]:
            out.append({"diagnosis_id": r["note_id"], "patient_id": r["patient_id"], "primary_site": r["primary_site"],
                        "primary_site_code": code, "ajcc_stage": r["ajcc_stage"], "tnm_stage": r["tnm_stage"],
                        "treatments": r["treatments"], "biomarkers": r["biomarkers"]})
    return out


def cohort_mart(history, dx):
    by_patient = defaultdict(list)
    for d in dx:
        by_patient[d["patient_id"]].append(d)
    out = []
    for h in history:
        if h["valid_to"] is not None:
            continue
        matches = by_patient.get(h["patient_id"], [])
        if not matches:
            out.append({"patient_id": h["patient_id"], "primary_site": None, "primary_site_code": None, "ajcc_stage": None,
                        "tnm_stage": None, "treatments": None, "biomarkers": None, "patient_version_from": h["valid_from"]})
        for d in matches:
            out.append({**{k: d[k] for k in ("patient_id", "primary_site", "primary_site_code", "ajcc_stage", "tnm_stage",
                                               "treatments", "biomarkers")}, "patient_version_from": h["valid_from"]})
    return out


def registry(tables_dir):
    ex = extraction(tables_dir)
    history = history_after_runs(ex)
    dx = diagnoses(ex, rows(tables_dir, "site_crosswalk"))
    return ex, history, dx, cohort_mart(history, dx)


# ---- labs --------------------------------------------------------------------------------------

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def lab_number(text):
    if text is None:
        return None
    t = text.strip(" \t\r\n")
    return float(t) if NUMBER.fullmatch(t) else None


def curated(tables_dir):
    raw = rows(tables_dir, "lab_results_raw")
    first = {}
    for r in raw:
        if r["result_id"] is not None:
            first[r["result_id"]] = min(first.get(r["result_id"], r["_loaded_at"]), r["_loaded_at"])
    return [{"result_id": r["result_id"], "patient_id": r["patient_id"], "test_name": r["test_name"],
             "test_value_num": lab_number(r["test_value"]), "collected_at": r["collected_at"]}
            for r in raw if r["result_id"] is None or r["_loaded_at"] == first[r["result_id"]]]


LAB_NAME = re.compile(r"lab_results_\d{8}_[a-z0-9]+\.csv")


def lab_name_ok(key):
    return LAB_NAME.fullmatch(key.split("/")[-1]) is not None


# ---- notes -------------------------------------------------------------------------------------

IDENT = re.compile(
    r"(?P<email>[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,})"
    r"|(?P<phone>\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4})"
    r"|(?P<mrn>MRN +[0-9]{6,10})"
)


def deidentify(text):
    if text is None:
        return None, 0
    count = 0

    def sub(m):
        nonlocal count
        count += 1
        return "[EMAIL]" if m.group("email") else "[PHONE]" if m.group("phone") else "MRN [ID]"

    return IDENT.sub(sub, text), count
