"""How cases develop over time: stages, treatments, registry abstracts and incidence, PSA doubling times and relapses."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.labs import lab_value_number
from cohortkit.functions.people import age_group, sex_group
from cohortkit.functions.text import normalised
from cohortkit.functions.time import ntz

# Slower growth than this, per day, is no rise.
LEAST_SLOPE = 1e-9
# A rise of 2 above the lowest earlier value is a relapse; a little less counts, for values that binary fractions can't hold.
RELAPSE_RISE = 1.999999999


def note_dates(notes: DataFrame) -> DataFrame:
    """Each note's date: the earliest that any of its rows has."""
    dated = notes.where(F.col("note_id").isNotNull() & F.col("note_date").isNotNull())
    return dated.groupBy("note_id").agg(F.min("note_date").alias("note_date"))


def stage_transitions(staged: DataFrame, notes: DataFrame) -> DataFrame:
    """How often patients go from one stage to another between consecutive dated notes, and the median days it takes.

    The greatest stage of a date counts.  A patient then has at most one row per
    day, so a patient with a third of all notes is a small group.
    """
    rows = staged.where(F.col("patient_id").isNotNull() & F.col("ajcc_stage").isNotNull())
    by_day = rows.join(note_dates(notes), "note_id").groupBy("patient_id", "note_date").agg(F.max("ajcc_stage").alias("stage"))
    in_order = Window.partitionBy("patient_id").orderBy("note_date")
    steps = by_day.select(
        "patient_id", F.lag("stage").over(in_order).alias("from_stage"), F.col("stage").alias("to_stage"),
        F.date_diff("note_date", F.lag("note_date").over(in_order)).alias("days"),
    ).where(F.col("from_stage").isNotNull())
    return steps.groupBy("from_stage", "to_stage").agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("patient_id").alias("patients"), F.median("days").alias("median_days"))


def case_abstracts(diagnoses: DataFrame, notes: DataFrame) -> DataFrame:
    """One row per patient and coded site: notes, first and last date and stage, and all treatments.

    Rows of one note are put together where the join with the notes' dates has
    left them, so all notes of a case are shuffled once.  A stage counts on the
    date of its note; on equal dates the greatest does.
    """
    cases = diagnoses.where(F.col("patient_id").isNotNull() & F.col("primary_site_code").isNotNull())
    dated = cases.join(note_dates(notes).withColumnRenamed("note_id", "diagnosis_id"), "diagnosis_id", "left")
    lowered = F.transform(F.coalesce("treatments", F.array().cast("array<string>")), F.lower)
    per_note = dated.groupBy("diagnosis_id", "patient_id", "primary_site_code").agg(
        F.min("note_date").alias("date"), F.max("ajcc_stage").alias("stage"),
        F.array_distinct(F.flatten(F.collect_set(F.array_compact(lowered)))).alias("treatments"))
    staged = F.col("date").isNotNull() & F.col("stage").isNotNull()
    earliest = F.max(F.when(staged, F.struct((-F.unix_date("date")).alias("date"), "stage")))
    latest = F.max(F.when(staged, F.struct("date", "stage")))
    return per_note.groupBy("patient_id", "primary_site_code").agg(
        F.count("diagnosis_id").alias("notes"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        earliest["stage"].alias("first_stage"), latest["stage"].alias("last_stage"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("treatments")))).alias("treatments"))


def treatment_pathways(diagnoses: DataFrame, notes: DataFrame) -> DataFrame:
    """In which order patients start their treatments at each coded site, and how many share each path.

    A treatment starts on the earliest date of a note that lists it.  From then
    on there is one row per patient, site and treatment, however many notes a
    patient has.
    """
    cases = diagnoses.where(F.col("patient_id").isNotNull() & F.col("primary_site_code").isNotNull())
    dated = cases.join(note_dates(notes).withColumnRenamed("note_id", "diagnosis_id"), "diagnosis_id")
    listed = dated.select("patient_id", "primary_site_code", "note_date", F.explode("treatments").alias("item"))
    named = listed.withColumn("treatment", normalised(F.col("item"))).where("treatment <> ''")
    case = ["patient_id", "primary_site_code"]
    starts = named.groupBy(*case, "treatment").agg(F.min("note_date").alias("start"))
    together = starts.groupBy(*case, "start").agg(F.array_join(F.array_sort(F.collect_list("treatment")), " + ").alias("names"))
    steps = F.array_sort(F.collect_list(F.struct("start", "names")))
    paths = together.groupBy(*case).agg(
        F.array_join(F.transform(steps, lambda step: step["names"]), " > ").alias("path"),
        F.date_diff(F.max("start"), F.min("start")).alias("days"))
    counted = paths.groupBy("primary_site_code", "path").agg(F.count(F.lit(1)).alias("patients"), F.median("days").alias("median_days"))
    totals = counted.groupBy("primary_site_code").agg(F.sum("patients").alias("all"))
    return counted.join(totals, "primary_site_code").select(
        "primary_site_code", "path", "patients", (100 * F.col("patients") / F.col("all")).alias("percent"), "median_days")


def incidence_report(abstracts: DataFrame, demographics: DataFrame) -> DataFrame:
    """New cases by year, coded site, sex and age group: how many, with a known first stage, and found late (III or IV).

    A case is a registry abstract with a first date; people missing from the
    demographics are of unknown sex and age.
    """
    dated = abstracts.where(F.col("first_date").isNotNull()).select("patient_id", "primary_site_code", "first_date", "first_stage")
    joined = dated.join(demographics.select("patient_id", "birth_date", "sex"), "patient_id", "left")
    late = F.col("first_stage").startswith("III") | F.col("first_stage").startswith("IV")
    return joined.groupBy(
        F.year("first_date").alias("year"), "primary_site_code", sex_group(F.col("sex")).alias("sex"),
        age_group(F.col("birth_date"), F.col("first_date")).alias("age_group"),
    ).agg(F.count(F.lit(1)).alias("cases"), F.count("first_stage").alias("staged"), F.count_if(late).alias("advanced"))


def results_by_time(labs: DataFrame, test_name: str = "psa") -> DataFrame:
    """The lowest and greatest value of each patient at each time, from raw lab rows of one test."""
    value = lab_value_number(F.col("test_value"))
    typed = labs.where(
        F.col("patient_id").isNotNull() & F.col("collected_at").isNotNull() & (normalised(F.col("test_name")) == test_name))
    usable = typed.select("patient_id", "collected_at", value.alias("value")).where((F.col("value") > 0) & (F.col("value") < float("inf")))
    return usable.groupBy("patient_id", "collected_at").agg(F.min("value").alias("lowest"), F.max("value").alias("greatest"))


def first_relapses(results: DataFrame) -> DataFrame:
    """Each patient's first result that is 2 or more above the lowest earlier one (``nadir``).

    ``results`` may hold several rows for one time.  The lowest value so far is
    found within days and over days, so no task sorts all results of a patient
    who has many.
    """
    day = F.to_date("collected_at").alias("day")
    times = results.groupBy("patient_id", day, "collected_at").agg(F.min("lowest").alias("lowest"), F.max("greatest").alias("greatest"))
    before = (Window.unboundedPreceding, -1)
    over_days = Window.partitionBy("patient_id").orderBy("day").rowsBetween(*before)
    days = times.groupBy("patient_id", "day").agg(F.min("lowest").alias("lowest"))
    days = days.select("patient_id", "day", F.min("lowest").over(over_days).alias("earlier_days"))
    within_day = Window.partitionBy("patient_id", "day").orderBy("collected_at").rowsBetween(*before)
    judged = times.withColumn("same_day", F.min("lowest").over(within_day)).join(days, ["patient_id", "day"])
    judged = judged.withColumn("nadir", F.least("earlier_days", "same_day"))
    relapses = judged.where(F.col("greatest") - F.col("nadir") >= RELAPSE_RISE)
    first = relapses.groupBy("patient_id").agg(F.min(F.struct("collected_at", "greatest", "nadir")).alias("first"))
    return first.select(
        "patient_id", F.col("first.collected_at").alias("relapse_at"), F.col("first.greatest").alias("psa"), "first.nadir")


def days_since(instant: Column, start: str) -> Column:
    """Days from ``start`` to a timestamp without time zone, to the microsecond."""
    return (instant - ntz(start)).cast("interval second").cast("decimal(18,6)").cast("double") / 86400


def doubling_times(labs: DataFrame, test_name: str = "psa") -> DataFrame:
    """Per patient with results at three or more times: the days in which the value doubles.

    The slope of the least-squares line through the values' logarithms is an
    aggregate, so every task reduces its rows to one per patient first.  Values
    that don't rise have no doubling time.
    """
    name = F.lower(F.regexp_replace("test_name", r"(?U)^\s+|\s+\z", ""))
    value = F.col("test_value_num")
    usable = labs.where(
        F.col("patient_id").isNotNull() & F.col("collected_at").isNotNull() & (name == test_name)
        & (value > 0) & (value < float("inf")))
    slope = F.regr_slope(F.log(value), days_since(F.col("collected_at"), "2020-01-01 00:00:00"))
    fitted = usable.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("results"), F.min("collected_at").alias("first_collected_at"),
        F.max("collected_at").alias("last_collected_at"), slope.alias("slope"), F.count_distinct("collected_at").alias("times"))
    return fitted.where("times >= 3").select(
        "patient_id", "results", "first_collected_at", "last_collected_at",
        F.when(F.col("slope") >= LEAST_SLOPE, math.log(2) / F.col("slope")).alias("doubling_days"))
