"""Learned offline extractors, trained on gold labels paired with note text.

Two methods, both trained and applied as Spark jobs:

* ``vocabulary`` (default): the labels seen in training form the vocabulary.
  Each vocabulary label is written as lower-case words; its precision is how
  often, in training notes where its words occur, it is the gold label
  (smoothed as (right + 1) / (seen + 2)).  A note gets the longest vocabulary
  label whose words it contains, ties by precision, or null when none with
  enough precision occurs.
* ``ngram_rules``: a decision list over word n-grams.  A rule maps an n-gram
  to its most frequent label when that label's smoothed precision
  (count / (n-gram count + 1)) is high enough and it was seen often enough;
  a note takes the best firing rule.

Predictions for labelled notes come from cross-fitting: notes are split into
folds by a hash of the note id, and a labelled note is predicted by the model
trained on the other folds.  Every other note is predicted by the model
trained on all labels.  All folds are trained in one pass: counts are taken
per fold once, then summed per model.

The rules table is the saved model; the accuracy table reports the
cross-fitted accuracy over notes with exactly one label row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.sizing import LOOKUP_ROWS, bounded_broadcast

FOLDS = 5
NOT_WORD = r"[^\p{L}\p{N}]+"
MIN_SUPPORT = 2
MIN_PRECISION = 0.6
VOCABULARY_MIN_PRECISION = 0.3


@dataclass
class LearnedExtraction:
    predictions: DataFrame  # note_id, prediction
    rules: DataFrame        # model, gram, label, support, grams, precision
    accuracy: DataFrame     # notes, correct, accuracy


def note_ngrams(notes: DataFrame, max_words: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Word n-grams (1 to ``max_words`` words) of each note row: (note_id, *keep, gram, words).

    The word list is zipped with itself shifted place by place and
    exploded once, so each n-gram is a plain projection of neighbouring words
    (linear in the text, inside whole-stage code generation).  A gram
    repeated within a note appears repeatedly; callers that count notes per
    gram take distinct rows.
    """
    words = F.filter(F.split(F.lower(F.col("note_text")), NOT_WORD), lambda w: w != "")
    w = F.col("_w")
    shifted = [F.slice(w, k + 1, F.greatest(F.size(w), F.lit(1))).alias(f"w{k}") for k in range(max_words)]
    positions = (
        notes.where(F.col("note_id").isNotNull() & F.col("note_text").isNotNull())
        .select("note_id", *keep, words.alias("_w"))
        .select("note_id", *keep, F.explode(F.arrays_zip(*shifted)).alias("_z"))
    )
    grams = []
    for n in range(1, max_words + 1):
        parts = [F.col(f"_z.w{k}") for k in range(n)]
        grams.append(F.when(parts[-1].isNotNull(), F.struct(F.concat_ws(" ", *parts).alias("gram"), F.lit(n).alias("words"))))
    return (
        positions.select("note_id", *keep, F.explode(F.array(*grams)).alias("_g"))
        .where(F.col("_g").isNotNull())
        .select("note_id", *keep, "_g.gram", "_g.words")
    )


def fold_of(note_id: Column, folds: int = FOLDS) -> Column:
    return F.pmod(F.xxhash64(note_id), F.lit(folds)).cast("int")


def single_labels(gold: DataFrame, label: Column) -> DataFrame:
    """(note_id, label) for notes with exactly one gold row; the label may be null."""
    return (
        gold.select("note_id", label.alias("label"))
        .groupBy("note_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.first("label").alias("label"))
        .where(F.col("_rows") == 1)
        .select("note_id", "label")
    )


def train_rules(grams: DataFrame, labels: DataFrame, folds: int = FOLDS, min_support: int = MIN_SUPPORT,
                min_precision: float = MIN_PRECISION) -> DataFrame:
    """Rules of every model: models 0..folds-1 leave out their fold, model ``folds`` sees every label."""
    labelled = labels.withColumn("fold", fold_of(F.col("note_id"), folds))
    per_fold = grams.join(labelled, "note_id").groupBy("gram", "words", "label", "fold").agg(F.count(F.lit(1)).alias("c"))
    models = F.filter(F.sequence(F.lit(0), F.lit(folds)), lambda m: m != F.col("fold"))
    per_model = per_fold.withColumn("model", F.explode(models)).groupBy("model", "gram", "words", "label").agg(
        F.sum("c").alias("support")
    )
    totals = Window.partitionBy("model", "gram")
    scored = per_model.withColumn("grams", F.sum("support").over(totals)).withColumn(
        "precision", F.col("support") / (F.col("grams") + F.lit(1))
    )
    best = Window.partitionBy("model", "gram").orderBy(F.col("support").desc(), F.col("label").asc_nulls_first())
    return (
        scored.where(F.col("label").isNotNull())
        .withColumn("_rank", F.row_number().over(best))
        .where((F.col("_rank") == 1) & (F.col("support") >= min_support) & (F.col("precision") >= min_precision))
        .select("model", "gram", "words", "label", "support", "grams", "precision")
    )


def label_words(label: Column) -> Column:
    """A label as the lower-case words note n-grams are made of."""
    return F.array_join(F.filter(F.split(F.lower(label), NOT_WORD), lambda w: w != ""), " ")


def train_vocabulary(grams: DataFrame, labels: DataFrame, folds: int = FOLDS,
                     min_precision: float = VOCABULARY_MIN_PRECISION) -> DataFrame:
    """Vocabulary rules of every model: (model, gram, words, label, support, grams, precision).

    ``grams`` are the distinct n-grams of the training notes; ``labels`` the
    training notes' labels.  Model m leaves out fold m; model ``folds`` sees
    every label.
    """
    labelled = labels.withColumn("fold", fold_of(F.col("note_id"), folds))
    models = F.filter(F.sequence(F.lit(0), F.lit(folds)), lambda m: m != F.col("fold"))
    named = labelled.where(F.col("label").isNotNull()).withColumn("gram", label_words(F.col("label"))).where(F.col("gram") != "")
    spelled = named.withColumn("model", F.explode(models)).groupBy("model", "gram", "label").agg(F.count(F.lit(1)).alias("n"))
    most_used = Window.partitionBy("model", "gram").orderBy(F.col("n").desc(), F.col("label"))
    vocabulary = spelled.withColumn("_r", F.row_number().over(most_used)).where(F.col("_r") == 1).select("model", "gram", "label")
    seen = (
        grams.join(labelled.select("note_id", "fold", F.col("label").alias("_gold")), "note_id")
        .withColumn("model", F.explode(models))
        .join(vocabulary, ["model", "gram"])
        .groupBy("model", "gram")
        .agg(F.count(F.lit(1)).alias("grams"), F.count_if(F.col("label") == F.col("_gold")).alias("support"))
    )
    return (
        vocabulary.join(seen, ["model", "gram"], "left")
        .select("model", "gram", F.size(F.split("gram", " ")).alias("words"), "label",
                F.coalesce("support", F.lit(0)).alias("support"), F.coalesce("grams", F.lit(0)).alias("grams"))
        .withColumn("precision", (F.col("support") + F.lit(1)) / (F.col("grams") + F.lit(2)))
        .where(F.col("precision") >= min_precision)
    )


def predict(notes: DataFrame, train_ids: DataFrame, rules: DataFrame, folds: int = FOLDS,
            prefer: tuple[str, ...] = ("precision", "words", "support"), max_words: int = 1) -> DataFrame:
    """Best firing rule per note under the note's model; null when none fires.

    A labelled note uses the model of its fold, every other note the model
    trained on all labels.  The notes' n-grams stream through a join with
    the rules (broadcast when proven small), so only firing rules reach the
    shuffle, one row per note after a partial maximum.
    """
    model = F.when(F.col("_t"), fold_of(F.col("note_id"), folds)).otherwise(F.lit(folds))
    tagged = notes.join(bounded_broadcast(train_ids.select("note_id", F.lit(True).alias("_t")), LOOKUP_ROWS), "note_id", "left")
    tagged = tagged.withColumn("model", model)
    fired = note_ngrams(tagged, max_words, keep=("model",)).join(bounded_broadcast(rules, LOOKUP_ROWS), ["model", "gram", "words"])
    best = F.max(F.struct(*prefer, F.col("label")))
    chosen = fired.groupBy("note_id").agg(best.alias("_b")).select("note_id", F.col("_b.label").alias("prediction"))
    note_ids = notes.where(F.col("note_id").isNotNull() & F.col("note_text").isNotNull()).select("note_id").distinct()
    return note_ids.join(chosen, "note_id", "left")


def learn_and_predict(notes: DataFrame, gold: DataFrame, label: Column, folds: int = FOLDS,
                      min_support: int = MIN_SUPPORT, min_precision: float | None = None,
                      save_rules=None, save_predictions=None, method: str = "vocabulary") -> LearnedExtraction:
    """Train on gold labels paired with note text and predict every note (cross-fitted where labelled).

    ``save_rules`` and ``save_predictions`` persist an intermediate result and
    return it read back, so prediction and scoring do not retrain.
    """
    notes = notes.select("note_id", "note_text")
    texts = notes.where(F.col("note_id").isNotNull() & F.col("note_text").isNotNull())
    labels = single_labels(gold, label)
    train_labels = labels.join(texts.select("note_id").distinct(), "note_id", "left_semi")
    # Rules reach as far as the longest label that is to be found.
    longest = train_labels.agg(F.max(F.size(F.split(label_words(F.col("label")), " "))).alias("words")).first()["words"] or 1
    train_grams = note_ngrams(texts.join(train_labels.select("note_id"), "note_id", "left_semi"), longest).distinct()
    if method == "vocabulary":
        threshold = VOCABULARY_MIN_PRECISION if min_precision is None else min_precision
        rules = train_vocabulary(train_grams, train_labels, folds, threshold)
        prefer = ("words", "precision", "support")
    elif method == "ngram_rules":
        threshold = MIN_PRECISION if min_precision is None else min_precision
        rules = train_rules(train_grams, train_labels, folds, min_support, threshold)
        prefer = ("precision", "words", "support")
    else:
        raise ValueError(f"unknown method {method!r}")
    if save_rules is not None:
        rules = save_rules(rules)
    predictions = predict(notes, train_labels.select("note_id"), rules, folds, prefer, longest)
    if save_predictions is not None:
        predictions = save_predictions(predictions)
    labelled_ids = gold.select("note_id").distinct()
    scored = labels.join(predictions, "note_id").join(labelled_ids, "note_id", "left_semi")
    correct = F.coalesce(F.col("label") == F.col("prediction"), F.col("label").isNull() & F.col("prediction").isNull())
    accuracy = scored.agg(
        F.count(F.lit(1)).alias("notes"), F.count_if(correct).alias("correct")
    ).select("notes", "correct", (F.col("correct") / F.col("notes")).alias("accuracy"))
    return LearnedExtraction(predictions, rules, accuracy)


def site_label(c: Column) -> Column:
    """Gold site labels compare trimmed and lower-cased."""
    return F.lower(F.trim(c))


def stage_label(c: Column) -> Column:
    """Gold stage labels compare trimmed."""
    return F.trim(c)
