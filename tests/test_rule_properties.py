"""Reply parsing, lab value typing and the file-name rule against plain Python on random input
(all generated for the test)."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortkit.functions.labs import lab_file_name_ok, lab_value_number
from cohortkit.operators.extraction import extract_replies
from tests import brute

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

text_values = st.one_of(st.none(), st.text(alphabet="abcIV é\"\\\n", max_size=6), st.integers(-3, 3))
lists = st.one_of(st.none(), st.text(alphabet="ab", max_size=3), st.lists(st.one_of(st.none(), st.text(alphabet="xy", max_size=3)), max_size=3))
objects = st.fixed_dictionaries({}, optional={
    "primary_site": text_values, "ajcc_stage": text_values, "tnm_stage": text_values, "Primary_Site": text_values,
    "treatments": lists, "biomarkers": lists,
})
wrappers = st.sampled_from(["{}", "```json\n{}\n```", "  {}\n\n", "```{}```", "{} trailing words", " {} ",
                            "[{}]", "{}}", "prefix {}"])


def render(obj, wrapper, repeat_key):
    body = json.dumps(obj, ensure_ascii=False)
    if repeat_key and obj:
        key = next(iter(obj))
        body = body[:-1] + ", " + json.dumps(key) + ": null}"
    return wrapper.replace("{}", body, 1)


replies = st.lists(st.tuples(objects, wrappers, st.booleans()).map(lambda t: render(*t)), min_size=10, max_size=30)


@SETTINGS
@given(batch=replies)
def test_reply_extraction_matches_python(spark, batch):
    rows = [(f"N{i}", "P1", "m", reply) for i, reply in enumerate(batch)]
    df = spark.createDataFrame(rows, "note_id string, patient_id string, model string, reply string")
    cols = ["primary_site", "ajcc_stage", "tnm_stage", "treatments", "biomarkers"]
    got = {r["note_id"]: tuple(brute.norm(r[c]) for c in cols) for r in extract_replies(df).collect()}
    for note_id, _, _, reply in rows:
        kind, value = brute.parse_reply(reply)
        expected = []
        for c in cols[:3]:
            expected.append(value.get(c) if kind == "object" and isinstance(value.get(c), str) else None)
        for c in cols[3:]:
            if kind != "object":
                expected.append(None)
            elif value.get(c) is None:
                expected.append(())
            else:
                expected.append(tuple(value[c]) if isinstance(value[c], list) else None)
        assert got[note_id] == tuple(expected), reply


values = st.lists(st.lists(st.sampled_from(["1", "2", "0", ".", "e", "E", "+", "-", " ", "\t", "\r\n", "x", "0x", "NaN",
                                            "−", ",", "d", "1e3", "inf"]), max_size=6).map("".join), min_size=20, max_size=40)


@SETTINGS
@given(batch=values)
def test_lab_values_match_python(spark, batch):
    df = spark.createDataFrame([(v,) for v in batch], "v string")
    got = [r[0] for r in df.select(lab_value_number(F.col("v"))).collect()]
    assert got == [brute.lab_number(v) for v in batch]


names = st.lists(st.lists(st.sampled_from(["lab_results_", "2026", "0719", "２", "_", "a1", "A", ".csv", ".txt", "/",
                                           "\n", "x", "9999"]), max_size=7).map("".join), min_size=20, max_size=40)


@SETTINGS
@given(batch=names)
def test_file_name_rule_matches_python(spark, batch):
    df = spark.createDataFrame([(n,) for n in batch], "k string")
    got = [r[0] for r in df.select(lab_file_name_ok(F.col("k"))).collect()]
    assert got == [brute.lab_name_ok(n) for n in batch]
