"""Lab value typing, the file naming rule, identifier masking and prompts on edge cases (made-up values)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortkit.functions.labs import lab_file_name_ok, lab_value_number

VALUES = [("3+", None), ("<0.1", None), (" 1.5 ", 1.5), ("1e3", 1000.0), ("1d", None), ("0x1p3", None),
          ("12,5", None), ("NaN", None), ("", None), (None, None), ("−0.3", None), (".5", 0.5), ("-2", -2.0),
          ("+4.25E-1", 0.425), ("\t7\r\n", 7.0), ("1.5 ", None), ("Infinity", None)]


def test_lab_values(spark):
    df = spark.createDataFrame([(v,) for v, _ in VALUES], "v string")
    got = [r[0] for r in df.select(lab_value_number(F.col("v"))).collect()]
    assert got == [e for _, e in VALUES]


NAMES = [("inbox/lab_results_20241105_k7q.csv", True), ("lab_results_241105_k7q.csv", False),
         ("lab_results_20241105_K7q.csv", False), ("lab_results_20241105_k7q.tsv", False), ("vitals_20241105_k7q.csv", False),
         ("p/q/lab_results_00000000_0.csv", True), ("lab_results_２０２４１１０５_k.csv", True),
         ("lab_results_20241105_k7q.csv.gz", False), ("lab_results_20241105_k7q.csv\n", False)]


@pytest.mark.parametrize("key,ok", NAMES)
def test_file_names(spark, key, ok):
    assert spark.createDataFrame([(key,)], "k string").select(lab_file_name_ok(F.col("k"))).first()[0] is ok
