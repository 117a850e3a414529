"""Pathology landing, typing and audits.

Landed files are (path, body) rows, whether read from a folder of files or
from a table of landed files.  A file landed more than once counts once, by
its earliest landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.documents import PATHOLOGY_FILE_PATTERN, json_documents, whole_match
from cohortkit.functions.replies import string_value
from cohortkit.operators.sizing import LOOKUP_ROWS, bounded_broadcast

REPORT_FIELDS = ("report_id", "patient_id", "specimen", "diagnosis", "grade")


def picked(path: F.Column, pattern: str = PATHOLOGY_FILE_PATTERN) -> F.Column:
    return path.rlike(whole_match(pattern))


def first_landings(files: DataFrame) -> DataFrame:
    """Per file path: the body of its earliest landing and how many times it landed."""
    return (
        files.groupBy("file_path")
        .agg(F.min(F.struct("landed_at", "body")).alias("_first"), F.count(F.lit(1)).alias("landings"))
        .select("file_path", F.col("_first.body").alias("body"), F.col("_first.landed_at").alias("landed_at"), "landings")
    )


def land_documents(files: DataFrame, pattern: str = PATHOLOGY_FILE_PATTERN) -> DataFrame:
    """Documents of the picked files: one per element of an array body, one for a lone value.

    ``files`` has columns ``_file`` and ``body``.  Bodies that do not parse
    give no document (see ``landing_outcomes``).
    """
    chosen = files.where(picked(F.col("_file"), pattern))
    return chosen.select(F.explode(json_documents(F.col("body"))).alias("doc"), "_file")


def landing_outcomes(files: DataFrame, pattern: str = PATHOLOGY_FILE_PATTERN) -> DataFrame:
    """``files`` with picked, parsed (null when not picked) and documents landed, in place of ``body``.

    Bodies of files that the pattern doesn't pick are not parsed.
    """
    judged = files.withColumn("picked", picked(F.col("_file"), pattern))
    judged = judged.withColumn("_docs", json_documents(F.when(F.col("picked"), F.col("body"))))
    return judged.select(
        *[name for name in files.columns if name != "body"],
        "picked",
        F.when(F.col("picked"), F.col("_docs").isNotNull()).alias("parsed"),
        F.coalesce(F.size("_docs"), F.lit(0)).cast("long").alias("documents"),
    )


def load_report(landed_files: DataFrame, pattern: str = PATHOLOGY_FILE_PATTERN) -> DataFrame:
    """Per distinct landed path, judged on its earliest landing: picked, parsed, documents, landings."""
    first = first_landings(landed_files).select(F.col("file_path").alias("_file"), "body", "landings")
    return landing_outcomes(first, pattern).select(
        F.col("_file").alias("file_path"), "picked", "parsed", "documents", F.col("landings").cast("long")
    )


def _report_date(text: F.Column) -> F.Column:
    """A date when the text starts with a valid YYYY-MM-DD (any following time ignored)."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def flatten_reports(documents: DataFrame) -> DataFrame:
    """One typed row per document that is a JSON object; keys matched exactly, case-sensitively.

    Of a repeated key, the last value counts.
    """
    fields = ", ".join(f"{name} variant" for name in (*REPORT_FIELDS, "collected_at"))
    parsed = documents.where(F.col("doc").startswith("{")).select(F.from_json("doc", fields).alias("_v"))
    return parsed.select(
        *[string_value(F.col("_v")[name]).alias(name) for name in REPORT_FIELDS],
        _report_date(string_value(F.col("_v.collected_at"))).alias("collected_at"),
    )


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Report ids landed more than once: copies and distinct contents (null equal to null)."""
    content = ["patient_id", "specimen", "diagnosis", "grade", "collected_at"]
    variants = reports.where(F.col("report_id").isNotNull()).groupBy("report_id", *content).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        variants.groupBy("report_id")
        .agg(F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("copies") >= 2)
    )


def named_sites(specimens: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """The site codes that each distinct ``specimen`` names: it holds a site's label with no letter next to it.

    All stretches of a specimen that are as long as some label, and stand free,
    are looked up among the labels by equality.  So no specimen meets every
    label, however long the list of sites grows.
    """
    trimmed = F.lower(F.regexp_replace("site_label", r"(?U)^\s+|\s+\z", ""))
    labels = crosswalk.select(trimmed.alias("_part"), F.col("icdo3_code").alias("site_code")).where("_part <> ''").distinct()
    lengths = [row[0] for row in labels.select(F.length("_part")).distinct().collect()]  # at most the longest label
    if not lengths:
        return specimens.select("specimen", F.lit(None).cast("string").alias("site_code")).limit(0)
    text = specimens.where(F.col("specimen").isNotNull()).select("specimen", F.lower("specimen").alias("_text")).distinct()
    placed = text.select("specimen", "_text", F.explode(F.array(*map(F.lit, sorted(lengths)))).alias("_n")).where(
        F.length("_text") >= F.col("_n"))
    at = F.explode(F.sequence(F.lit(1), F.length("_text") - F.col("_n") + 1)).alias("_at")
    parts = placed.select("specimen", "_text", "_n", at)

    def letter(position: F.Column) -> F.Column:
        return F.when(position > 0, F.substring("_text", position, F.lit(1))).otherwise("").rlike(r"\p{L}")

    free = parts.where(~letter(F.col("_at") - 1) & ~letter(F.col("_at") + F.col("_n")))
    found = free.select("specimen", F.substring("_text", F.col("_at"), F.col("_n")).alias("_part"))
    return found.join(bounded_broadcast(labels, LOOKUP_ROWS), "_part").select("specimen", "site_code").distinct()


def site_confirmation(diagnoses: DataFrame, reports: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per patient and coded site: the patient's pathology reports, and how many of them name the site."""
    cases = diagnoses.where(F.col("patient_id").isNotNull() & F.col("primary_site_code").isNotNull())
    cases = cases.select("patient_id", "primary_site_code").distinct()
    known = reports.where(F.col("patient_id").isNotNull() & F.col("report_id").isNotNull())
    known = known.select("patient_id", "report_id", "specimen").distinct()
    per_patient = known.groupBy("patient_id").agg(F.count_distinct("report_id").alias("reports"))
    confirming = known.join(named_sites(known, crosswalk), "specimen").groupBy(
        "patient_id", F.col("site_code").alias("primary_site_code")).agg(F.count_distinct("report_id").alias("confirming"))
    joined = cases.join(per_patient, "patient_id", "left").join(confirming, ["patient_id", "primary_site_code"], "left")
    status = F.when(F.col("reports").isNull(), "no_report").when(F.col("confirming").isNotNull(), "confirmed").otherwise("unconfirmed")
    return joined.select(
        "patient_id", "primary_site_code", F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
        F.coalesce("confirming", F.lit(0)).cast("long").alias("confirming_reports"), status.alias("status"))
