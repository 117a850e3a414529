"""Model calls through a pluggable backend: batching, per-row failures, offline backends."""

from __future__ import annotations

import itertools
import json
import tempfile
from collections import Counter

from cohortkit.operators import models
from cohortkit.plans import jobs
from tests import brute


class EchoBackend:
    """A made-up backend: replies with a fixed object, fenced, and fails on notes that say 'boom'."""

    def complete(self, prompts, max_tokens):
        if any("boom" in p for p in prompts):
            if len(prompts) > 1:
                raise RuntimeError("batch failed")
            raise ValueError("boom")
        return [("```json\n" + json.dumps({"primary_site": "lung", "ajcc_stage": "IV", "treatments": ["x"]}) + "\n```",)
                for _ in prompts]

    def answer(self, texts):
        return [("IV", 0.9) for _ in texts]

    def sentiment(self, texts):
        return [(0.25,) for _ in texts]


def notes(spark):
    return spark.createDataFrame([("N1", "P1", "Stage IV lung."), ("N2", "P2", "boom"), ("N3", "P3", "AJCC stage IIIA.")],
                                 "note_id string, patient_id string, note_text string")


def test_backend_extraction_records_failures(spark):
    got = {r["note_id"]: r for r in models.extract_notes(notes(spark), EchoBackend(), "echo").collect()}
    assert got["N1"]["primary_site"] == "lung" and got["N1"]["ajcc_stage"] == "IV" and got["N1"]["error"] is None
    assert got["N2"]["raw_json"] is None and got["N2"]["error"].startswith("ValueError")
    assert got["N3"]["treatments"] == ["x"]


class CountingBackend:
    """A made-up backend that notes each prompt it gets in a file and answers with its token limit."""

    def __init__(self, folder):
        self.folder = str(folder)

    def note(self, texts):
        for text in texts:
            with tempfile.NamedTemporaryFile("w", dir=self.folder, delete=False) as call:
                call.write(text)

    def complete(self, prompts, max_tokens):
        self.note(prompts)
        return [(json.dumps({"primary_site": str(max_tokens)}),) for _ in prompts]

    def answer(self, texts):
        self.note(texts)
        return [("II", 0.5) for _ in texts]

    def sentiment(self, texts):
        self.note(texts)
        return [(-0.5,) for _ in texts]


class SilentBackend:
    """A made-up backend that leaves prompts about lungs without an answer."""

    def complete(self, prompts, max_tokens):
        return [("{}",) for prompt in prompts if "lung" not in prompt]


def test_each_note_is_sent_once(spark, tmp_path):
    got = models.extract_notes(notes(spark), CountingBackend(tmp_path), max_tokens=77).collect()
    assert [r["primary_site"] for r in got] == ["77"] * 3
    sent = sorted(call.read_text().splitlines()[-1] for call in tmp_path.iterdir())
    assert sent == ["AJCC stage IIIA.", "Stage IV lung.", "boom"]


def test_questions_and_sentiment_call_the_model_once_per_note(spark, tmp_path):
    with_null = notes(spark).union(notes(spark).selectExpr("'N4'", "patient_id", "cast(null as string)").limit(1))
    for job, column, expected in ((models.answer_question, "answer", "II"), (models.score_sentiment, "sentiment", -0.5)):
        folder = tmp_path / column
        folder.mkdir()
        got = {r["note_id"]: r[column] for r in job(with_null, backend=CountingBackend(folder)).collect()}
        assert got == {"N1": expected, "N2": expected, "N3": expected, "N4": None}
        assert sorted(call.read_text().splitlines()[-1] for call in folder.iterdir()) == ["AJCC stage IIIA.", "Stage IV lung.", "boom"]


def test_missing_answer_is_an_error_of_its_note(spark):
    errors = {r["note_id"]: r["error"] for r in models.extract_notes(notes(spark), SilentBackend()).collect()}
    assert errors["N1"] is not None and errors["N2"] is None and errors["N3"] is None


def test_offline_extraction_reads_every_field(spark):
    text = "Primary: Sigmoid  colon, adenocarcinoma. AJCC stage iiib, T3N1M0. Started on FOLFOX and bevacizumab. Biomarkers tested: KRAS, MSI."
    rows = spark.createDataFrame([("N1", "P1", text), ("N2", "P2", None)], "note_id string, patient_id string, note_text string")
    got = {r["note_id"]: r for r in models.extract_notes(rows).collect()}
    assert got["N1"]["primary_site"] == "sigmoid colon" and got["N1"]["ajcc_stage"] == "IIIB" and got["N1"]["tnm_stage"] == "T3N1M0"
    assert got["N1"]["treatments"] == ["FOLFOX", "bevacizumab"] and got["N1"]["biomarkers"] == ["KRAS", "MSI"]
    assert got["N2"]["raw_json"] is None and got["N2"]["error"] is None


def test_offline_backends(spark):
    answers = {r["note_id"]: (r["answer"], r["score"]) for r in models.answer_question(notes(spark)).collect()}
    assert answers == {"N1": ("IV", 1.0), "N2": (None, 0.0), "N3": ("IIIA", 1.0)}
    scores = [r["sentiment"] for r in models.score_sentiment(notes(spark)).collect()]
    assert all(-1.0 <= s <= 1.0 for s in scores)
    offline = {r["note_id"]: r["ajcc_stage"] for r in models.extract_notes(notes(spark)).collect()}
    assert offline == {"N1": "IV", "N2": None, "N3": "IIIA"}
    via_backend = {r["note_id"]: r["answer"] for r in models.answer_question(notes(spark), backend=EchoBackend()).collect()}
    assert via_backend == {"N1": "IV", "N2": "IV", "N3": "IV"}


def test_word_tones_of_a_table(spark):
    rows = [(" Mild", "positive"), ("mild", "positive"), ("mixed", "positive"), ("Mixed", "negative"), ("weak ", "Negative"), (None, "positive"),
            ("odd", None), ("", "negative")]
    tones = models.word_tones(spark.createDataFrame(rows, "term string, tone string"))
    assert tones == {"mild": 1, "weak": -1}
    assert models.NoteRules(tones=tones).sentiment(["Mild, mild; WEAK. mixed", "mildly weak_", "nothing"]) == [(1 / 3,), (-1.0,), (0.0,)]


def test_stage_named_most_often_is_the_answer():
    asked = ["Was stage IB. Now Stage  iv; board agrees on stage\nIV.", "Stage II, then stage III.", "Trial takes stages II and III only."]
    assert models.NoteRules().answer(asked) == [("IV", 2 / 3), ("III", 0.5), (None, 0.0)]


def test_registered_answers_and_sentiment_over_whole_tables(spark, tables_dir):
    tones = {}
    for row in brute.rows(tables_dir, "sentiment_terms"):
        tones.setdefault(row["term"].strip().lower(), set()).add(row["tone"])
    good, bad = ({word for word, found in tones.items() if found == {tone}} for tone in ("positive", "negative"))

    def score(text):
        words = ["".join(letters) for is_word, letters in itertools.groupby(text.lower(), str.isalpha) if is_word]
        ups, downs = sum(word in good for word in words), sum(word in bad for word in words)
        return (ups - downs) / (ups + downs) if ups + downs else 0.0

    expected = Counter((r["note_id"], None if r["note_text"] is None else score(r["note_text"])) for r in brute.rows(tables_dir, "clinical_notes"))
    assert Counter((r["note_id"], r["sentiment"]) for r in jobs.note_sentiment(spark, tables_dir).collect()) == expected

    def settled(text):
        words = (text or "").upper().replace(".", " ").replace(",", " ").split()
        named = [after for word, after in zip(words, words[1:]) if word == "STAGE" and after.strip("ABC") in ("I", "II", "III", "IV")]
        times = Counter(named)
        answers = [stage for stage in named if times[stage] == max(times.values())]
        return (answers[-1], times[answers[-1]] / len(named)) if named else (None, None if text is None else 0.0)

    discussions = [dict(row) for row in {tuple(r.items()) for r in brute.rows(tables_dir, "tumor_board_notes")}]
    expected = Counter((r["note_id"], *settled(r["note_text"])) for r in discussions)
    assert Counter((r["note_id"], r["answer"], r["score"]) for r in jobs.board_stage_answers(spark, tables_dir).collect()) == expected
