"""Quality rules against a plain-Python count of the same things."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortkit.llm.quality_rules import assess_documents, keep_good_documents

# Texts made up for the test: odd white space, repeats, signs, other scripts.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "a b c d e", "a b c d e a b c d e", "x " * 300, "a b c d e f " * 3 + "z",
    " x y z", "line\nline\n \n \nline", "#*$ %&| <> " * 4, "\x0bA\x0cB\x1cC", "中文 文字 " * 7, "𝒳 é é",
]


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 5))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def check(docs) -> None:
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = assess_documents(docs).select("row.text", *names, "base_failed", "kept").collect()
    assert len(rows) == docs.count()
    for row in rows:
        expected = counts(row["text"])
        assert tuple(row[name] for name in names) == expected, row["text"]
        assert row["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (row["base_failed"] and row["kept"])


def test_odd_texts(spark):
    rows = [(i, text, lang, "clash") for i, text in enumerate(ODD_TEXTS) for lang in ("en", None)]
    check(spark.createDataFrame(rows, "doc_id long, text string, lang string, words string"))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_tables(spark, scale):
    check(spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "documents.parquet")))


def test_clean_documents_stay_and_junk_goes(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    judged = assess_documents(docs).select("row.doc_id", "n_words", "base_failed", "kept").join(labels, "doc_id").toPandas()
    good = judged[(judged["quality"] == 1) & ~judged["base_failed"]]
    assert good["kept"].mean() > 0.99
    assert judged[judged["quality"] == 0]["kept"].mean() < 0.1


def test_texts_under_a_wrong_language_go(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    good = docs.join(labels.where("quality = 1"), "doc_id", "left_semi")
    wrong = good.where("lang = 'de'").orderBy("doc_id").limit(30).withColumns({"lang": F.lit("en"), "doc_id": F.lit(-1)})
    judged = assess_documents(docs.unionByName(wrong)).where("row.doc_id = -1 and n_words >= 50 and not base_failed").toPandas()
    assert len(judged) > 10 and judged["kept"].mean() < 0.1


def test_languages_without_common_words_are_not_judged_by_them(spark):
    # Texts made up for the test: no word occurs twice.
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(80)), "xx") for i in range(50)]
    assert keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).count() == 50


def test_empty_table_and_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, kept int")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == 0
