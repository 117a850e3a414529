"""Jobs over a folder of corpus tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.byte_bpe import DEFAULT_VOCABULARY, default_vocabulary
from cohortkit.llm.hard_negatives import mine_hard_negatives
from cohortkit.llm.html_text import extract_main_text
from cohortkit.llm.jaccard_join import similar_documents
from cohortkit.llm.line_dedup import remove_widespread_lines
from cohortkit.llm.packing import pack_documents
from cohortkit.llm.piece_bpe import encode_and_decode
from cohortkit.llm.quality_rules import assess_documents
from cohortkit.llm.resampling import resample_towards
from cohortkit.llm.simhash import near_duplicate_groups
from cohortkit.llm.token_counts import count_section_tokens
from cohortkit.llm.token_files import read_token_files, write_token_files
from cohortkit.llm.top_products import top_inner_products
from cohortkit.llm.warc import archive_pages
from cohortkit.session import fresh_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def lines_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    return remove_widespread_lines(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules count in each document, and whether it is kept."""
    return assess_documents(table(spark, tables_dir, "documents")).select("row.doc_id", "*").drop("row")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page, with the page's address and the text's length."""
    pages = table(spark, tables_dir, "pages").withColumn("page", F.struct("page_id", "url"))
    return extract_main_text(pages, "page").select("page.*", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near duplicates."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"))


def tokens_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokens of each line of each document, counted in the whole text's encoding."""
    return count_section_tokens(table(spark, tables_dir, "documents"), default_vocabulary(DEFAULT_VOCABULARY))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many pieces it has, and hashes of their ids and of the text decoded from them."""
    pieces = encode_and_decode(table(spark, tables_dir, "documents"), default_vocabulary("piece_bpe_32k.model"))
    return pieces.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def in_steps(vector: str, steps: int) -> Column:
    """A vector's components in whole steps, rounded down; null, infinite and undefined ones stay unusable."""
    return F.transform(vector, lambda x: F.when(F.abs(x) < float("inf"), F.floor(steps * x.cast("double")).cast("double")))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, in steps of 1/64, the 20 others with the largest inner products."""
    vectors = table(spark, tables_dir, "embeddings").withColumn("embedding", in_steps("embedding", 64))
    found = top_inner_products(vectors, F.col("vec_id") % 20 == 0, 20)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    pieces = pack_documents(table(spark, tables_dir, "documents"), default_vocabulary(DEFAULT_VOCABULARY))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    folder = fresh_folder(spark, "archives")
    archive_pages(table(spark, tables_dir, "pages"), folder)

    def page_of(record: str) -> Column:
        return F.nullif(F.substring_index(record, ":", -1), F.lit("")).cast("long")

    return spark.read.format("warc").load(folder).select(
        page_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_of("refers_to").alias("refers_to"),
    )


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files in order and check each document read back from them."""
    folder = fresh_folder(spark, "tokens")
    write_token_files(table(spark, tables_dir, "documents"), folder, default_vocabulary(DEFAULT_VOCABULARY))
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark texts."""
    benchmark = table(spark, tables_dir, "benchmark")
    return resample_towards(table(spark, tables_dir, "documents"), benchmark, percent=10, longest=1)


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector, in steps of 1/256, hard negatives of each of its five nearest of the same label.

    Every seventh vector is put under the next of the ten labels first, so that labels aren't told by the vectors alone.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", moved.alias("label"), in_steps("embedding", 256).alias("embedding"))
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def documents_with_equal_shingles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents connected by sharing nine tenths of their three-word shingles, by the smallest id of each group."""
    return similar_documents(table(spark, tables_dir, "documents"), percent=90, shingle_words=3)
