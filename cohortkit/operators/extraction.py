"""From model replies to the extraction table, and the steps around it.

The extraction table has one row per reply: the raw reply text and the five
registry fields parsed from it.  The staging view keeps the seven columns the
marts read.  Prompts and the preview cover the request side; scoring compares
extractions with gold labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.replies import clean_reply, is_object, parse_reply, registry_fields, require_parsed
from cohortkit.functions.text import EXTRACTION_INSTRUCTION, extraction_prompt, normalised

EXTRACTION_COLUMNS = (
    "note_id", "patient_id", "raw_json", "primary_site", "ajcc_stage", "tnm_stage", "treatments", "biomarkers",
)
STAGED_COLUMNS = ("note_id", "patient_id", "primary_site", "ajcc_stage", "tnm_stage", "treatments", "biomarkers")


def extract_replies(replies: DataFrame, keep: tuple[str, ...] = (), strict: bool = False,
                    missing_lists: str = "empty") -> DataFrame:
    """One extraction row per reply: strip fences, parse, project the registry fields.

    Parsing is tolerant by default: a reply that is not exactly one JSON value
    keeps its row with null fields.  ``strict=True`` fails the job on such a
    reply instead.  ``missing_lists`` chooses an empty list or null for a
    missing list key.  ``keep`` names extra reply columns carried through
    (such as replied_at).
    """
    cleaned = clean_reply(F.col("reply"))
    parsed = parse_reply(cleaned)
    if strict:
        parsed = require_parsed(cleaned, parsed)
    rows = replies.select("note_id", "patient_id", F.col("reply").alias("raw_json"), *keep, parsed.alias("_parsed"))
    return rows.select("note_id", "patient_id", "raw_json", *registry_fields(F.col("_parsed"), missing_lists), *keep)


def judge_replies(replies: DataFrame) -> DataFrame:
    """Every reply with the ``reason`` why it gave no usable object: null_reply, invalid_json, not_object or null for none."""
    parsed = replies.select(
        "note_id", "model", F.col("reply").alias("raw_json"),
        parse_reply(clean_reply(F.col("reply"))).alias("_parsed"),
    )
    reason = (
        F.when(F.col("raw_json").isNull(), F.lit("null_reply"))
        .when(F.col("_parsed").isNull(), F.lit("invalid_json"))
        .when(~is_object(F.col("_parsed")), F.lit("not_object"))
    )
    return parsed.select("note_id", "model", "raw_json", reason.alias("reason"))


def reply_failures(replies: DataFrame) -> DataFrame:
    """Only the replies that gave no usable object.  For large tables, write what ``judge_replies`` gives, then filter."""
    return judge_replies(replies).where(F.col("reason").isNotNull())


def stage_extractions(extractions: DataFrame) -> DataFrame:
    """The staging view: the seven columns the marts read, without the raw reply."""
    return extractions.select(*STAGED_COLUMNS)


def note_prompts(notes: DataFrame, instruction: str = EXTRACTION_INSTRUCTION) -> DataFrame:
    """One prompt per note row: the fixed instruction followed by the note text."""
    return notes.select("note_id", "patient_id", extraction_prompt(F.col("note_text"), instruction).alias("prompt"))


def smallest_keys(df: DataFrame, column: str, k: int) -> list:
    """The ``k`` least distinct non-null values of ``column``."""
    keys = df.select(column).where(F.col(column).isNotNull()).distinct()
    return [row[0] for row in keys.orderBy(column).limit(k).collect()]


def extraction_preview(notes: DataFrame, k: int = 5, instruction: str = EXTRACTION_INSTRUCTION) -> DataFrame:
    """Prompts of the ``k`` first notes by note id (as text), one row per note, the least prompt."""
    first = smallest_keys(notes, "note_id", k)
    chosen = notes.where(F.col("note_id").isin(first))
    prompts = note_prompts(chosen, instruction)
    best = F.min_by(F.struct("prompt", "patient_id"), F.struct(F.col("prompt").isNull(), F.col("prompt")))
    return prompts.groupBy("note_id").agg(best.alias("_b")).select("note_id", "_b.patient_id", "_b.prompt")


SCORED_FIELDS = ("primary_site", "ajcc_stage", "tnm_stage")


def _field_values(df: DataFrame) -> DataFrame:
    """(note_id, field, value) with each scored field's normalised value, one row per input row and field."""
    return df.select("note_id", F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), normalised(F.col(f)).alias("value")) for f in SCORED_FIELDS
    ])))


def score_extractions(extractions: DataFrame, gold: DataFrame) -> DataFrame:
    """True and false positives, misses, precision, recall and micro-F1 per field and overall.

    Every gold row is paired with every extraction row of its note (or with
    none, a null prediction), values compared after trimming and
    lower-casing.  The pairs are never built: per note and field, with G gold
    rows (g of them non-null), P prediction rows (p non-null, P taken as 1
    when the note has none) and E the pairs of equal non-null values (the sum
    over values of gold count times prediction count), tp = E,
    fp = p * G - E and fn = g * P - E.  Every step is an aggregate by note,
    so a note with many copies costs no more than its counts.
    """
    gold_values = _field_values(gold)
    pred_values = _field_values(extractions)
    gold_counts = gold_values.groupBy("note_id", "field").agg(
        F.count(F.lit(1)).alias("g_rows"), F.count("value").alias("g_nonnull"))
    pred_counts = pred_values.groupBy("note_id", "field").agg(
        F.count(F.lit(1)).alias("p_rows"), F.count("value").alias("p_nonnull"))
    g_by_value = gold_values.where(F.col("value").isNotNull()).groupBy("note_id", "field", "value").agg(
        F.count(F.lit(1)).alias("g_n"))
    p_by_value = pred_values.where(F.col("value").isNotNull()).groupBy("note_id", "field", "value").agg(
        F.count(F.lit(1)).alias("p_n"))
    equal = g_by_value.join(p_by_value, ["note_id", "field", "value"]).groupBy("note_id", "field").agg(
        F.sum(F.col("g_n") * F.col("p_n")).alias("eq"))
    per_note = (
        gold_counts.join(pred_counts, ["note_id", "field"], "left")
        .join(equal, ["note_id", "field"], "left")
        .select(
            "field",
            F.coalesce("eq", F.lit(0)).alias("tp"),
            (F.coalesce("p_nonnull", F.lit(0)) * F.col("g_rows") - F.coalesce("eq", F.lit(0))).alias("fp"),
            (F.col("g_nonnull") * F.coalesce("p_rows", F.lit(1)) - F.coalesce("eq", F.lit(0))).alias("fn"),
        )
    )
    counts = per_note.rollup("field").agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")

    def ratio(num, den):
        return F.when(den != 0, num / den)

    return counts.select(
        F.coalesce("field", F.lit("all")).alias("field"),
        F.coalesce(tp, F.lit(0)).cast("long").alias("tp"),
        F.coalesce(fp, F.lit(0)).cast("long").alias("fp"),
        F.coalesce(fn, F.lit(0)).cast("long").alias("fn"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


LIST_FIELDS = ("treatments", "biomarkers")


def _list_items(rows: DataFrame) -> DataFrame:
    """(note_id, field, items) with the distinct normalised items of each list; null for a null list."""
    def items(name):
        return F.array_distinct(F.filter(F.transform(name, normalised), lambda x: x != ""))

    return rows.select("note_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"), items(name).alias("items")) for name in LIST_FIELDS])))


def score_lists(extractions: DataFrame, gold: DataFrame) -> DataFrame:
    """Hits (tp), inventions (fp) and misses (fn) per treatment and biomarker, and per field with a null ``item``.

    Every gold row is paired with every extraction row of its note, or with an
    empty list.  As in ``score_extractions``, the pairs are counted and never
    built: an item that g of G gold rows and p of P extraction rows list gives
    g * p hits, (G - g) * p inventions and g * (P - p) misses.
    """
    keys = ["note_id", "field"]
    gold_lists = _list_items(gold).where(F.col("items").isNotNull())
    found = _list_items(extractions.join(gold.select("note_id").distinct(), "note_id", "left_semi"))
    one = F.count(F.lit(1))
    rows = gold_lists.groupBy(*keys).agg(one.alias("gold_rows")).join(
        found.groupBy(*keys).agg(one.alias("found_rows")), keys, "left")
    listed = gold_lists.select(*keys, F.explode("items").alias("item"), F.lit(1).alias("g"), F.lit(0).alias("p")).unionAll(
        found.select(*keys, F.explode("items").alias("item"), F.lit(0).alias("g"), F.lit(1).alias("p")))
    per_note = listed.groupBy(*keys, "item").agg(F.sum("g").alias("g"), F.sum("p").alias("p")).join(rows, keys)
    g, p, gold_rows, found_rows = F.col("g"), F.col("p"), F.col("gold_rows"), F.coalesce("found_rows", F.lit(1))
    pairs = per_note.select(
        "field", "item", (g * p).alias("tp"), ((gold_rows - g) * p).alias("fp"), (g * (found_rows - p)).alias("fn"))
    # A row of zeros gives each field its total, even if no list has an item.
    zeros = gold.sparkSession.createDataFrame([(name, None, 0, 0, 0) for name in LIST_FIELDS], pairs.schema)
    counts = pairs.unionAll(zeros).rollup("field", "item").agg(
        F.grouping_id().alias("level"), *[F.sum(name).alias(name) for name in ("tp", "fp", "fn")])
    counts = counts.where("level = 1 or (level = 0 and item is not null)")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        "field", "item", "tp", "fp", "fn", F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"), F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"))


def extraction_backlog(notes: DataFrame, replies: DataFrame) -> DataFrame:
    """Notes with a text that no model reply has been read from: never sent, or without a usable reply.

    One usable reply takes a note off the list, whatever its other replies are.
    """
    waiting = notes.where(F.col("note_id").isNotNull() & F.col("note_text").isNotNull()).groupBy("note_id").agg(
        F.min("_loaded_at").alias("waiting_since"))
    usable = is_object(parse_reply(clean_reply(F.col("reply"))))
    tried = replies.where(F.col("note_id").isNotNull()).groupBy("note_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(usable).alias("usable"))
    left = waiting.join(tried, "note_id", "left").where(~F.coalesce("usable", F.lit(False)))
    reason = F.when(F.col("attempts").isNull(), "never_sent").otherwise("no_usable_reply")
    return left.select(
        "note_id", reason.alias("reason"), F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "waiting_since")
