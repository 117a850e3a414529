"""Reply cleaning, strict parsing and projection on hand-written replies (all made up for the test)."""

from __future__ import annotations

from cohortkit.operators.extraction import extract_replies, reply_failures

CASES = [
    ("plain", '{"primary_site": "lung", "ajcc_stage": "IIIA", "tnm_stage": "T2N2M0", "treatments": ["a"], "biomarkers": []}',
     ("lung", "IIIA", "T2N2M0", ["a"], []), None),
    ("fenced", '```json\n{"primary_site": "breast", "treatments": ["x", null, "x"]}\n```  \n',
     ("breast", None, None, ["x", None, "x"], []), None),
    ("trailing prose", '{"primary_site": "lung"}\nHope this helps.', (None,) * 5, "invalid_json"),
    ("prose only", "The site is lung.", (None,) * 5, "invalid_json"),
    ("truncated", '{"primary_site": "lu', (None,) * 5, "invalid_json"),
    ("repeated key", '{"primary_site": "lung", "primary_site": "colon"}', (None,) * 5, "invalid_json"),
    ("top-level array", '[{"primary_site": "lung"}]', (None,) * 5, "not_object"),
    ("string list", '{"primary_site": "colon", "biomarkers": "KRAS, BRAF"}', ("colon", None, None, [], None), None),
    ("wrong-case key", '{"Primary_Site": "lung", "ajcc_stage": 4}', (None, None, None, [], []), None),
    ("null list", '{"treatments": null}', (None, None, None, [], []), None),
    ("unicode", '{"primary_site": "\\u00e9sophage", "tnm_stage": "T1N0M0 ≥"}', ("ésophage", None, "T1N0M0 ≥", [], []), None),
    ("two values", '{"primary_site": "lung"}, {"primary_site": "colon"}', (None,) * 5, "invalid_json"),
    ("closes an array", '{"primary_site": "lung"}, 1] and more', (None,) * 5, "invalid_json"),
    ("not a number", '{"primary_site": NaN}', (None,) * 5, "invalid_json"),
    ("repeated inner key", '{"primary_site": "lung", "more": {"a": 1, "a": 2}}', (None,) * 5, "invalid_json"),
    ("fence only", "```json\n```", (None,) * 5, "invalid_json"),
    ("null value", "null", (None,) * 5, "not_object"),
    ("null reply", None, (None,) * 5, "null_reply"),
]


def test_extraction_cases(spark):
    replies = spark.createDataFrame([(name, "P1", "m", reply) for name, reply, _, _ in CASES],
                                    "note_id string, patient_id string, model string, reply string")
    got = {r["note_id"]: r for r in extract_replies(replies).collect()}
    for name, reply, expected, _ in CASES:
        row = got[name]
        assert row["raw_json"] == reply
        assert (row["primary_site"], row["ajcc_stage"], row["tnm_stage"], row["treatments"], row["biomarkers"]) == \
            tuple(expected), name
    failures = {r["note_id"]: r["reason"] for r in reply_failures(replies).collect()}
    assert failures == {name: reason for name, _, _, reason in CASES if reason is not None}


def test_lone_surrogate_does_not_fail_the_job(spark):
    # A made-up reply escaping half of a surrogate pair; Spark strings cannot hold it, so one
    # replacement character stands in for it and the row is kept.
    replies = spark.createDataFrame([("N1", "P1", "m", '{"primary_site": "lung \\ud800"}')],
                                    "note_id string, patient_id string, model string, reply string")
    site = extract_replies(replies).first()["primary_site"]
    assert site.startswith("lung ") and len(site) == 6
