"""The learned extractors: held-out accuracy, and predictions for labelled notes that ignore their own label."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cohortkit.operators import learned
from cohortkit.sources.tables import read_table


def test_held_out_accuracy_and_independence(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    notes = read_table(spark, folder, "clinical_notes")
    gold = read_table(spark, folder, "gold_labels")
    result = learned.learn_and_predict(notes, gold, learned.stage_label(F.col("ajcc_stage")))
    accuracy = result.accuracy.first()["accuracy"]
    assert accuracy >= 0.8
    predictions = {r["note_id"]: r["prediction"] for r in result.predictions.collect()}
    # Relabel one labelled note: its own prediction must not move, since its model never saw its label.
    counts = gold.groupBy("note_id").count().where("count = 1")
    target = gold.join(counts, "note_id", "left_semi").where(F.col("ajcc_stage").isNotNull()).orderBy("note_id").first()
    changed = gold.withColumn("ajcc_stage", F.when(F.col("note_id") == target["note_id"], F.lit("IVC")).otherwise(F.col("ajcc_stage")))
    again = learned.learn_and_predict(notes, changed, learned.stage_label(F.col("ajcc_stage")))
    assert again.predictions.where(F.col("note_id") == target["note_id"]).first()["prediction"] == predictions[target["note_id"]]
    seen = {r["label"] for r in learned.single_labels(gold, learned.stage_label(F.col("ajcc_stage"))).collect()}
    assert {p for p in predictions.values() if p is not None} <= seen
