"""Prepare a corpus of documents for training: filter, clean, drop near duplicates and pack.

Each stage takes the session, the documents that the stage before kept, and
the folder of tables; ``run`` applies them in order to the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm.byte_bpe import DEFAULT_VOCABULARY, default_vocabulary
from cohortkit.llm.line_dedup import remove_widespread_lines
from cohortkit.llm.packing import pack_documents
from cohortkit.llm.quality_rules import keep_good_documents
from cohortkit.llm.simhash import keep_one_of_each_group
from cohortkit.session import fresh_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the counting rules and resemble their language."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents without lines that many sources share."""
    return remove_widespread_lines(docs).drop("removed_lines")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences, with the documents' ids and token ids."""
    return pack_documents(docs, default_vocabulary(DEFAULT_VOCABULARY))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared work folder and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
