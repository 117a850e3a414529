"""Calls to language models, one per note, with a pluggable backend.

A backend is any picklable object with a method taking a list of input texts
and returning one output per text.  ``call_backend`` runs it with
``mapInPandas``: each task builds the backend once and sends its rows in
Arrow batches, and a failure on one row is recorded in an ``error`` column
instead of failing the job.  Callers write the results once, since every
action on a lazy plan would call the model again.

Without a backend, the jobs call ``NoteRules``, a fixed offline one.  It says
nothing about model quality.
"""

from __future__ import annotations

import json
import re
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import EXTRACTION_INSTRUCTION, normalised
from cohortkit.operators.extraction import extract_replies, note_prompts
from cohortkit.operators.sizing import LOOKUP_ROWS

# Backends and the batch runner travel to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STAGE_QUESTION = "What is the cancer stage?"


def call_backend(df: DataFrame, text_col: str, backend, method: str, out_schema: str,
                 keep: tuple[str, ...] = ("note_id", "patient_id"), batch_size: int = 64, **settings) -> DataFrame:
    """Apply ``getattr(backend, method)`` to ``text_col`` in batches; outputs go to columns of ``out_schema``.

    ``method`` returns, per text, a tuple matching the non-key output columns.
    Rows whose call raised get null outputs and the error text.  ``settings``
    are passed on with every call.
    """
    out_cols = [c.strip().split(" ")[0] for c in out_schema.split(",")]

    empty = tuple([None] * len(out_cols))

    def call(texts):
        """Outputs and errors for texts; a failing call is retried text by text so one bad input
        does not void the others, and null texts are not sent at all."""
        outputs, errors = [None] * len(texts), [None] * len(texts)
        sent = [i for i, text in enumerate(texts) if text is not None]
        try:
            answers = list(getattr(backend, method)([texts[i] for i in sent], **settings)) if sent else []
            if len(answers) != len(sent):
                raise ValueError(f"{len(answers)} answers to {len(sent)} texts")
            for i, out in zip(sent, answers):
                outputs[i] = out
        except Exception:
            for i in sent:
                try:
                    (outputs[i],) = getattr(backend, method)([texts[i]], **settings)
                except Exception as failure:
                    outputs[i], errors[i] = empty, f"{type(failure).__name__}: {failure}"
        return outputs, errors

    def run(batches):
        for pdf in batches:
            texts = pdf[text_col].tolist()
            results, errors = [], []
            for start in range(0, len(texts), batch_size):
                outs, errs = call(texts[start:start + batch_size])
                results.extend(outs)
                errors.extend(errs)
            out = pdf[list(keep)].copy()
            for i, name in enumerate(out_cols):
                out[name] = [r[i] if r is not None else None for r in results]
            out["error"] = errors
            yield out

    key_schema = ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keep)
    return df.select(*keep, text_col).mapInPandas(run, f"{key_schema}, {out_schema}, error string")


# ---- extraction --------------------------------------------------------------------------------

# Offline reading of the note text: the site after "Primary:" or "of/involving the", stage
# after "stage", the TNM group, the treatments after "Receiving"/"Started on" and the
# biomarkers after "Biomarkers tested:".
SITE_PATTERN = r"(?i)(?:primary:\s*|(?:of|involving) the\s+)([a-z][a-z ]*?)\s*(?:[,.;]|$)"
HISTOLOGY_PATTERN = r"(?i)primary:\s*[a-z ]+?,\s*([a-z][a-z ]*?)\s*(?:[.;]|$)"
STAGE_PATTERN = r"(?i)\bstage\s+(IV|III|II|I)([ABC])?\b"
TNM_PATTERN = r"\b(T[0-4][a-z]?N[0-3][a-z]?M[01][a-z]?)\b"
TREATMENT_PATTERN = r"(?i)(?:receiving|started on)\s+([^.]+)\."
BIOMARKER_PATTERN = r"(?i)biomarkers tested:\s*([^.]+)\."


# Words that lean positive (1) or negative (-1) in clinical prose, for callers without a table of them.
WORD_TONES = dict.fromkeys(
    "better improved improving stable tolerating controlled acceptable clean good fair responding remission unchanged".split(), 1,
) | dict.fromkeys(
    "pain worse worsening progression progressive fatigue fevers nausea declined poor metastatic erythema concern complaints".split(), -1)


def word_tones(terms: DataFrame) -> dict[str, int]:
    """1 or -1 for each word of a lookup table (``term``, ``tone``), whose case and outer white space don't matter.

    A word listed with both tones has none and is left out, as are nulls.
    """
    tone = F.when(normalised(F.col("tone")) == "positive", 1).when(normalised(F.col("tone")) == "negative", -1)
    named = terms.select(normalised(F.col("term")).alias("word"), tone.alias("tone")).where("word <> '' and tone is not null")
    words = named.groupBy("word").agg(F.min("tone").alias("tone"), F.max("tone").alias("most")).where("tone = most")
    found = words.limit(LOOKUP_ROWS + 1).collect()
    if len(found) > LOOKUP_ROWS:
        raise ValueError(f"a table of word tones may have {LOOKUP_ROWS} words")
    return {row["word"]: row["tone"] for row in found}


class NoteRules:
    """An offline backend for all jobs: fixed patterns for registry fields and stages, and word tones for sentiment."""

    def __init__(self, instruction: str = EXTRACTION_INSTRUCTION, tones: dict[str, int] | None = None):
        self.instruction = instruction
        self.tones = WORD_TONES if tones is None else tones

    def complete(self, prompts: list[str], max_tokens: int) -> list[tuple[str]]:
        """One JSON reply per prompt; they are short, so ``max_tokens`` cuts none."""
        return [(self._reply(prompt.removeprefix(self.instruction)),) for prompt in prompts]

    def answer(self, texts: list[str]) -> list[tuple[str | None, float]]:
        """The stage that each text names most often, of equals the one named last, and its share of all mentions.

        A text that names none gets no answer and score 0.
        """
        answers = []
        for text in texts:
            named = ["".join(found).upper() for found in re.findall(STAGE_PATTERN, text, re.ASCII)]
            best = max(reversed(named), key=named.count, default=None)
            answers.append((best, named.count(best) / max(1, len(named))))
        return answers

    def sentiment(self, texts: list[str]) -> list[tuple[float]]:
        """The mean tone of the words that have one, from -1 to 1; 0 if there are none."""
        scores = []
        for text in texts:
            tones = [self.tones[word] for word in re.findall(r"[^\W\d_]+", text.lower()) if word in self.tones]
            scores.append((sum(tones) / max(1, len(tones)),))
        return scores

    @staticmethod
    def _first(pattern: str, text: str) -> str | None:
        found = re.search(pattern, text, re.ASCII)
        return "".join(part or "" for part in found.groups()) if found else None

    def _reply(self, note: str) -> str:
        def first(pattern: str) -> str | None:
            return self._first(pattern, note)

        def items(pattern: str) -> list[str]:
            return [item for item in re.split(r",\s*|\s+and\s+", first(pattern) or "") if item]

        site, histology, stage = first(SITE_PATTERN), first(HISTOLOGY_PATTERN), first(STAGE_PATTERN)
        return json.dumps({
            "primary_site": site and " ".join(site.lower().split()),
            "histology": histology and histology.lower(),
            "tnm_stage": first(TNM_PATTERN),
            "ajcc_stage": stage and stage.upper(),
            "treatments": items(TREATMENT_PATTERN),
            "biomarkers": items(BIOMARKER_PATTERN),
        })


def extract_notes(notes: DataFrame, backend=None, model_name: str = "offline-rules",
                  instruction: str = EXTRACTION_INSTRUCTION, max_tokens: int = 1024) -> DataFrame:
    """One model call per note with the extraction prompt; replies parsed into the extraction table.

    The backend's method is ``complete(prompts, max_tokens) -> list[(reply,)]``,
    where ``max_tokens`` bounds the length of each reply.
    """
    prompts = note_prompts(notes, instruction)
    replies = call_backend(prompts, "prompt", backend or NoteRules(instruction), "complete", "reply string",
                           max_tokens=max_tokens)
    return extract_replies(replies.withColumn("model", F.lit(model_name)), keep=("model", "error"))


# ---- question answering ------------------------------------------------------------------------

def answer_question(notes: DataFrame, question: str = STAGE_QUESTION, backend=None) -> DataFrame:
    """Answer ``question`` from each note: (note_id, patient_id, answer, score, error).

    The backend's method is ``answer(texts) -> list[(answer, score)]`` and
    receives the question and the note joined by a blank line.  Notes without a
    text are not sent.
    """
    asked = notes.select("note_id", "patient_id", F.concat(F.lit(question + "\n\n"), F.col("note_text")).alias("_q"))
    return call_backend(asked, "_q", backend or NoteRules(), "answer", "answer string, score double")


# ---- sentiment ---------------------------------------------------------------------------------

def score_sentiment(notes: DataFrame, backend=None) -> DataFrame:
    """Sentiment of each note in [-1, 1]: (note_id, patient_id, sentiment, error).

    The backend's method is ``sentiment(texts) -> list[(score,)]``.  Notes
    without a text are not sent.
    """
    return call_backend(notes, "note_text", backend or NoteRules(), "sentiment", "sentiment double")
