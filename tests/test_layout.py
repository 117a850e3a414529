"""Clustering by test name: same rows, files in order of the name, frequent names in several files."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortkit.operators.labs import file_key_ranges, first_deliveries
from cohortkit.session import fresh_folder
from cohortkit.sources.layout import cluster_table
from cohortkit.sources.tables import read_table
from tests import brute


def test_clustered_files_share_at_most_one_name(spark, tables_dir):
    curated = first_deliveries(read_table(spark, tables_dir, "lab_results_raw"), "2027-01-01 00:00:00")
    clustered = cluster_table(spark, curated, ["test_name"], fresh_folder(spark, "clustered-test"), files=40)
    assert brute.spark_bag(clustered) == brute.spark_bag(curated)
    named = clustered.withColumn("test_name", F.coalesce("test_name", F.lit("")))
    ranges = sorted((r["lo"], r["hi"]) for r in file_key_ranges(named, "test_name").collect())
    for (_, hi1), (lo2, _) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2
    files_with_psa = clustered.where(F.col("test_name") == "PSA").select(F.input_file_name()).distinct().count()
    assert 1 < files_with_psa < len(ranges)
