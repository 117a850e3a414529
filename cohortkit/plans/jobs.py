"""Jobs over a folder of raw tables, one per question the library answers.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  Jobs of
the registry chain share the ``RegistryBuild`` steps (extraction, history,
marts), which write their tables under a fresh folder of the checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.pseudonyms import read_or_make_secret
from cohortkit.operators import cohort, extraction, history, labs, marts, notes, pathology, progression, quality, screening, timeline
from cohortkit.operators.files import file_name_alerts
from cohortkit.plans.registry import BACKFILL_FIRST_MONTH, BACKFILL_LAST_MONTH, RegistryBuild, SNAPSHOT_RUNS
from cohortkit.session import checkpoint_root, fresh_folder
from cohortkit.sources.storage import VersionedTable
from cohortkit.sources.tables import read_table

# A stage pick used to exercise the cohort filter with a real, a common and an unaccepted stage.
EXAMPLE_STAGE_PICK = ("IIIA", "IV", "IIIC")
# Point in time for the as-of lookup on the backfilled history.
AS_OF_LOOKUP = dt.datetime(2025, 7, 1)
# Split instant and merge time of the one-off batch merge.
BATCH_MERGE_SPLIT = dt.datetime(2025, 1, 1)
BATCH_MERGE_TIME = dt.datetime(2027, 1, 1)
# Merge time stamped on the closed-form curated lab table.
CURATED_MERGE_TIME = dt.datetime(2027, 1, 1)
# Nightly runs of the series, with the date up to which replies had arrived; the last two see all of them.
SERIES_RUNS = [
    *[(dt.datetime(year, 1, 1), dt.datetime(year, 1, 1)) for year in (2024, 2025, 2026)],
    (dt.datetime(2027, 6, 1), None), (dt.datetime(2027, 6, 2), None),
]


# ---- extraction --------------------------------------------------------------------------------

def reply_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extraction table, written by full refresh and read back."""
    return RegistryBuild(spark, tables_dir).extractions


def reply_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies that gave no usable object, with the reason, to review or re-prompt."""
    judged = extraction.judge_replies(read_table(spark, tables_dir, "model_replies"))
    # Written before the filter, which would parse every reply again.
    stored = VersionedTable(spark, fresh_folder(spark, "judged_replies")).write(judged)
    return stored.where(F.col("reason").isNotNull())


def staged_extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view of the extraction table: the seven columns the marts read."""
    return RegistryBuild(spark, tables_dir).staged


def note_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One extraction prompt per note: the fixed instruction followed by the note text."""
    return extraction.note_prompts(read_table(spark, tables_dir, "clinical_notes"))


def extraction_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prompts of the five first notes (by note id as text), to check before paying for a full run."""
    return extraction.extraction_preview(read_table(spark, tables_dir, "clinical_notes"))


def extraction_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted site, AJCC stage and TNM scored against gold labels, per field and overall."""
    build = RegistryBuild(spark, tables_dir)
    return extraction.score_extractions(build.extractions, read_table(spark, tables_dir, "gold_labels"))


# ---- history -----------------------------------------------------------------------------------

def latest_note_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's latest extraction (greatest note id as text), the patient dimension's input."""
    return history.latest_per_patient(RegistryBuild(spark, tables_dir).extractions)


def patient_history_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient history after the two snapshot runs of the registry build."""
    return RegistryBuild(spark, tables_dir).history


def current_patient_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open version of every patient in the history."""
    return RegistryBuild(spark, tables_dir).current_versions


def backfill_history(build: RegistryBuild, first_month: str = BACKFILL_FIRST_MONTH,
                     last_month: str = BACKFILL_LAST_MONTH) -> DataFrame:
    """The history left by monthly snapshot runs replayed in order.

    What each run changes is written to a folder of its own, so the history
    can be read as it stood after any of them (``history.history_after``).
    Each reply is tagged with the first monthly run that sees it; the
    version sequence then follows from running maxima over runs (see
    ``history.history_from_runs``), which is what replaying the runs one by
    one (``replay_runs``) produces.
    """
    runs = history.month_starts(first_month, last_month)
    tagged = build.extraction_store.withColumn("_run", history.run_index(F.col("replied_at"), runs))
    changes = history.changes_by_run(history.history_from_runs(tagged, runs))
    by_run = changes.repartitionByRange("run", "patient_id")
    return history.history_after(build.table("patient_history_backfill").write(by_run, partition_by=("run",)))


def replay_runs(build: RegistryBuild, runs: list, table: str = "patient_history_replay") -> DataFrame:
    """Run the snapshot at each instant of ``runs`` in order, writing the history after every run.

    Replies are written once partitioned by the first run that sees them, so
    each run reads only its new replies and merges them into the
    latest-per-patient state of the run before.
    """
    spark = build.spark
    arrivals_path = f"{build.root}/{table}_arrivals"
    tagged = build.extraction_store.withColumn("_run", history.run_index(F.col("replied_at"), runs))
    tagged.where(F.col("_run").isNotNull()).write.partitionBy("_run").parquet(arrivals_path)
    arrivals = spark.read.parquet(arrivals_path)
    state_store = build.table(f"{table}_latest")
    history_store = build.table(table)
    state, current = None, history.empty_history(spark)
    for index, as_of in enumerate(runs):
        state = state_store.write(history.merge_latest(state, arrivals.where(F.col("_run") == index)))
        current = history_store.write(history.snapshot(current, state, as_of))
    return current


def patient_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient history as monthly snapshot runs from 2023-02 to 2027-03 would leave it."""
    return backfill_history(RegistryBuild(spark, tables_dir))


def patient_version_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's version in force on 2025-07-01 in the backfilled history."""
    return history.version_as_of(backfill_history(RegistryBuild(spark, tables_dir)), AS_OF_LOOKUP)


# ---- marts and quality -------------------------------------------------------------------------

def diagnoses_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The diagnosis fact: one row per extraction and matching crosswalk code, written."""
    return RegistryBuild(spark, tables_dir).diagnoses


def encounters_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encounter fact: one row per extraction with its patient's current version start, written."""
    return RegistryBuild(spark, tables_dir).encounters


def cohort_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort mart: current patients with all their diagnoses, written."""
    return RegistryBuild(spark, tables_dir).cohort_mart


def unmapped_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted sites the crosswalk cannot code, with the diagnoses and patients they affect."""
    return marts.unmapped_sites(RegistryBuild(spark, tables_dir).diagnoses)


def not_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the marts whose required identifiers are null."""
    build = RegistryBuild(spark, tables_dir)
    return quality.not_null_failures(build.diagnoses, build.cohort_mart)


def unique_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis ids that occur more than once in the diagnosis fact."""
    return quality.unique_failures(RegistryBuild(spark, tables_dir).diagnoses)


def accepted_stage_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort mart stages outside the accepted list, with their row counts."""
    return quality.accepted_value_failures(RegistryBuild(spark, tables_dir).cohort_mart)


def mart_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written quality report; a failing test marks the run failed in the table ``run_log`` beside it."""
    build = RegistryBuild(spark, tables_dir)
    report = build.quality_report(fail=False)
    build.record_run(SNAPSHOT_RUNS[-1])
    return report


def marts_nightly_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nightly run on an empty history: extraction, crosswalk, snapshot, marts, then data tests.

    A failing data test marks the run failed in its run record; the marts stay written.
    """
    from cohortkit.plans.pipeline import run_nightly
    return run_nightly(spark, tables_dir, as_of=SNAPSHOT_RUNS[-1], raise_on_failure=False).cohort_mart


# ---- cohort explorer ---------------------------------------------------------------------------

def _mart(spark, tables_dir):
    return RegistryBuild(spark, tables_dir).cohort_mart


def cohort_stage_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage picker values: distinct non-null stages of the cohort mart."""
    return cohort.stage_list(_mart(spark, tables_dir))


def cohort_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort mart rows at the example stage pick (IIIA, IV, IIIC)."""
    return cohort.cohort_filter(_mart(spark, tables_dir), EXAMPLE_STAGE_PICK)


def cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients and sites of the whole cohort, and the number of stages picked."""
    return cohort.cohort_summary(_mart(spark, tables_dir))


def patients_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients per AJCC stage of the cohort mart: the flagship question."""
    return cohort.patients_by_stage(_mart(spark, tables_dir))


def approx_cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort summary with sketch-based distinct counts, for very large marts."""
    return cohort.approx_cohort_summary(_mart(spark, tables_dir))


def approx_patients_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients per stage from mergeable theta sketches, for interactive use on large marts."""
    return cohort.approx_patients_by_stage(_mart(spark, tables_dir))


def treatment_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per treatment mention of the cohort."""
    return cohort.treatment_mentions(_mart(spark, tables_dir))


def treatment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per treatment in the cohort."""
    return cohort.treatment_counts(_mart(spark, tables_dir))


def top_treatments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen most mentioned treatments, ranked."""
    return cohort.top_treatments(_mart(spark, tables_dir))


def mart_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of cohort mart rows with a site and with a stage."""
    return cohort.fill_rates(_mart(spark, tables_dir))


def cohort_dashboard_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cohort explorer panel as one long (panel, label, value) table."""
    return cohort.dashboard_metrics(_mart(spark, tables_dir))


# ---- labs --------------------------------------------------------------------------------------

def _raw_labs(spark, tables_dir):
    return read_table(spark, tables_dir, "lab_results_raw")


def curated_labs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated lab table as the insert-only merge of every arrival leaves it, written once."""
    path = fresh_folder(spark, "curated_labs")
    return VersionedTable(spark, path).write(labs.first_deliveries(_raw_labs(spark, tables_dir), CURATED_MERGE_TIME))


def lab_value_typing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lab rows with the value typed to a number where it is one."""
    return labs.type_lab_values(_raw_labs(spark, tables_dir))


def lab_duplicate_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result ids delivered more than once, and whether their values disagree."""
    return labs.duplicate_results(_raw_labs(spark, tables_dir))


def lab_ingest_paths_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lab rows tagged with the path (stream, batch, unknown) that landed them."""
    return labs.tag_ingest_path(_raw_labs(spark, tables_dir))


def lab_ingest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last file, last load time, files and rows of the raw lab table."""
    return labs.ingest_status(_raw_labs(spark, tables_dir))


def landed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed lab file: naming rule, deliveries, rows and distinct results."""
    return labs.landed_file_audit(_raw_labs(spark, tables_dir))


def lab_pruning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many files an equality filter on test_name = 'PSA' must read, from file key ranges."""
    return labs.pruning_report(_raw_labs(spark, tables_dir), "PSA")


def lab_merge_dedupe_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated lab table with source de-duplication: one row per result id."""
    return labs.dedupe_first_delivery(_raw_labs(spark, tables_dir))


def lab_batch_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the curated table from the early rows, then merge the later rows into it once."""
    from cohortkit.plans.lab_merge import batch_merge
    return batch_merge(spark, _raw_labs(spark, tables_dir), BATCH_MERGE_SPLIT, BATCH_MERGE_TIME,
                       fresh_folder(spark, "lab_batch_merge"))


def psa_lab_counts_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSA-like labs (test name containing 'psa' in any case) per current patient, ranked."""
    build = RegistryBuild(spark, tables_dir)
    return labs.lab_counts(labs.labs_matching(labs.first_deliveries(_raw_labs(spark, tables_dir)), "%psa%"), build.current_versions)


def psa_lab_counts_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labs named exactly 'PSA' per current patient, ranked."""
    build = RegistryBuild(spark, tables_dir)
    return labs.lab_counts(labs.labs_named(labs.first_deliveries(_raw_labs(spark, tables_dir)), "PSA"), build.current_versions)


def approx_top_lab_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty patients with the most PSA-like labs, from frequency sketches."""
    build = RegistryBuild(spark, tables_dir)
    return labs.approx_top_patients(labs.labs_matching(labs.first_deliveries(_raw_labs(spark, tables_dir)), "%psa%"), build.current_versions, 20)


def labs_of_current_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated labs with their patient's current version start."""
    build = RegistryBuild(spark, tables_dir)
    return labs.labs_with_current_version(curated_labs(spark, tables_dir), build.current_versions)


def cohort_with_lab_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort mart with each patient's number of curated labs."""
    build = RegistryBuild(spark, tables_dir)
    return marts.with_lab_counts(build.cohort_mart, curated_labs(spark, tables_dir))


def lab_table_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the curated lab table clustered by test name and read it back."""
    from cohortkit.sources.layout import cluster_table
    return cluster_table(spark, curated_labs(spark, tables_dir), ["test_name"], fresh_folder(spark, "labs_clustered"))


# ---- notes, pathology, file events -------------------------------------------------------------

def note_deidentification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes with e-mails, phone numbers and record numbers masked, written before notes leave landing."""
    masked = notes.deidentify_notes(read_table(spark, tables_dir, "clinical_notes"))
    return VersionedTable(spark, fresh_folder(spark, "notes_deidentified")).write(masked)


def notes_reloaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes files loaded more than once, with the rows the extra loads added."""
    return notes.reloaded_files(read_table(spark, tables_dir, "clinical_notes"))


def _landed_pathology(spark, tables_dir):
    first = pathology.first_landings(read_table(spark, tables_dir, "pathology_files"))
    return first.select(F.col("file_path").alias("_file"), "body")


def pathology_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pathology reports from the first landing of every picked file, written as a table."""
    reports = pathology.flatten_reports(pathology.land_documents(_landed_pathology(spark, tables_dir)))
    return VersionedTable(spark, fresh_folder(spark, "stg_pathology")).write(reports)


def pathology_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed pathology file: picked, parsed, documents landed and landings."""
    return pathology.load_report(read_table(spark, tables_dir, "pathology_files"))


def pathology_duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pathology report ids landed more than once, and how many contents they have."""
    return pathology.duplicate_reports(pathology.flatten_reports(pathology.land_documents(_landed_pathology(spark, tables_dir))))


def file_event_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One advisory alert per created object whose name breaks the lab naming rule, written."""
    alerts = file_name_alerts(read_table(spark, tables_dir, "file_events"))
    return VersionedTable(spark, fresh_folder(spark, "file_alerts")).write(alerts)


# ---- learned offline extractors ----------------------------------------------------------------

def _learned(spark: SparkSession, tables_dir: str, name: str, label, output: str) -> DataFrame:
    """Train, save the rules (the model), predict every note, save the held-out accuracy."""
    from cohortkit.operators import learned
    root = fresh_folder(spark, name)
    result = learned.learn_and_predict(
        read_table(spark, tables_dir, "clinical_notes"), read_table(spark, tables_dir, "gold_labels"), label,
        save_rules=VersionedTable(spark, f"{root}/rules").write,
        save_predictions=VersionedTable(spark, f"{root}/predictions").write,
    )
    VersionedTable(spark, f"{root}/held_out_accuracy").write(result.accuracy)
    return result.predictions.select("note_id", F.col("prediction").alias(output))


def learned_site_extractor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary site predicted for every note by the n-gram model learned from gold labels."""
    from cohortkit.operators.learned import site_label
    return _learned(spark, tables_dir, "learned_site", site_label(F.col("primary_site")), "site_pred")


def learned_stage_extractor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AJCC stage predicted for every note by the n-gram model learned from gold labels."""
    from cohortkit.operators.learned import stage_label
    return _learned(spark, tables_dir, "learned_stage", stage_label(F.col("ajcc_stage")), "ajcc_stage_pred")


# ---- model calls -------------------------------------------------------------------------------

def note_extraction_live(spark: SparkSession, tables_dir: str, backend=None) -> DataFrame:
    """One extraction call per note (offline backend unless one is given), written once and read back."""
    from cohortkit.operators import models
    result = models.extract_notes(read_table(spark, tables_dir, "clinical_notes"), backend)
    return VersionedTable(spark, fresh_folder(spark, "note_extraction")).write(result)


def stage_answer(spark: SparkSession, tables_dir: str, backend=None) -> DataFrame:
    """The answer to 'What is the cancer stage?' for every note, with its score."""
    from cohortkit.operators import models
    result = models.answer_question(read_table(spark, tables_dir, "clinical_notes"), models.STAGE_QUESTION, backend)
    return VersionedTable(spark, fresh_folder(spark, "stage_answers")).write(result)


def board_stage_answers(spark: SparkSession, tables_dir: str, backend=None) -> DataFrame:
    """The stage that each case discussion settles on, with its score; a discussion may name several stages or none.

    Notes written twice are asked about once.
    """
    from cohortkit.operators import models
    discussions = read_table(spark, tables_dir, "tumor_board_notes").distinct()
    result = models.answer_question(discussions, models.STAGE_QUESTION, backend)
    return VersionedTable(spark, fresh_folder(spark, "board_stage_answers")).write(result)


def note_sentiment(spark: SparkSession, tables_dir: str, backend=None) -> DataFrame:
    """A sentiment score in [-1, 1] for every note; offline, from the tones in the table ``sentiment_terms``."""
    from cohortkit.operators import models
    backend = backend or models.NoteRules(tones=models.word_tones(read_table(spark, tables_dir, "sentiment_terms")))
    result = models.score_sentiment(read_table(spark, tables_dir, "clinical_notes"), backend)
    return VersionedTable(spark, fresh_folder(spark, "note_sentiment")).write(result)


def lab_value_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test name: values that type as numbers, fail typing or are missing."""
    return labs.value_quality(_raw_labs(spark, tables_dir))


def late_lab_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed lab file: rows collected more than 30 days before the file landed."""
    return labs.late_arrivals(_raw_labs(spark, tables_dir))


# ---- follow-up and research --------------------------------------------------------------------

def nightly_build_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nightly builds on one stored warehouse: what each did to the patient history, and its failed data tests."""
    from cohortkit.plans.pipeline import run_series
    return run_series(spark, tables_dir, SERIES_RUNS, fresh_folder(spark, "warehouse")).drop("status")


def pathology_site_confirmation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each patient and coded site, how many of the patient's pathology reports name that site."""
    build = RegistryBuild(spark, tables_dir)
    return pathology.site_confirmation(build.diagnoses, pathology_flatten(spark, tables_dir), build.crosswalk)


def psa_doubling_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days in which each patient's PSA doubles, from all of the patient's results."""
    return progression.doubling_times(labs.dedupe_first_delivery(_raw_labs(spark, tables_dir)))


def stage_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how fast patients go from one AJCC stage to another."""
    return progression.stage_transitions(RegistryBuild(spark, tables_dir).staged, read_table(spark, tables_dir, "clinical_notes"))


def registry_case_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One registry abstract per patient and coded site, written as a table."""
    abstracts = progression.case_abstracts(RegistryBuild(spark, tables_dir).diagnoses, read_table(spark, tables_dir, "clinical_notes"))
    return VersionedTable(spark, fresh_folder(spark, "case_abstracts")).write(abstracts)


def research_notes_release(spark: SparkSession, tables_dir: str, secret_file: str | None = None) -> DataFrame:
    """Notes for research, without ids, dates and contact details, written as a table.

    The secret behind the pseudonyms is kept in ``secret_file``, by default a
    file in the shared work folder, and made by the first release.
    """
    secret = read_or_make_secret(spark, secret_file or f"{checkpoint_root(spark)}/cohortkit/pseudonyms.secret")
    released = notes.release_for_research(
        read_table(spark, tables_dir, "clinical_notes"), read_table(spark, tables_dir, "patient_demographics"), secret)
    return VersionedTable(spark, fresh_folder(spark, "research_notes")).write(released)


def extraction_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes that still need a model call, so that a run pays only for those."""
    return extraction.extraction_backlog(read_table(spark, tables_dir, "clinical_notes"), read_table(spark, tables_dir, "model_replies"))


def cohort_baseline_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sex, age group and vital status of the patients at each stage."""
    return cohort.baseline_table(
        _mart(spark, tables_dir), read_table(spark, tables_dir, "patient_demographics"), read_table(spark, tables_dir, "clinical_notes"))


def patient_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient's notes, lab results and pathology reports in one order of time, written as a table."""
    entries = timeline.patient_timeline(
        read_table(spark, tables_dir, "clinical_notes"), labs.dedupe_first_delivery(_raw_labs(spark, tables_dir)),
        pathology_flatten(spark, tables_dir))
    return VersionedTable(spark, fresh_folder(spark, "patient_timeline")).write(entries)


def trial_prescreening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lung cancer patients with each entry criterion of the example trial, and who is a candidate."""
    return screening.prescreen(
        RegistryBuild(spark, tables_dir).diagnoses, read_table(spark, tables_dir, "patient_demographics"),
        labs.dedupe_first_delivery(_raw_labs(spark, tables_dir)))


def treatment_pathways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which order patients start their treatments at each tumour site."""
    return progression.treatment_pathways(RegistryBuild(spark, tables_dir).diagnoses, read_table(spark, tables_dir, "clinical_notes"))


def registry_incidence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases by year, tumour site, sex and age group, and how many were found late, written as a table."""
    report = progression.incidence_report(
        registry_case_abstracts(spark, tables_dir), read_table(spark, tables_dir, "patient_demographics"))
    return VersionedTable(spark, fresh_folder(spark, "incidence_report")).write(report)


def extraction_list_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted treatments and biomarkers scored item by item against hand-made lists."""
    return extraction.score_lists(RegistryBuild(spark, tables_dir).extractions, read_table(spark, tables_dir, "gold_list_labels"))


def psa_relapse_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's first PSA relapse, kept by a stream over the raw lab table."""
    from cohortkit.streaming.relapses import RelapseWatch, lab_arrivals
    watch = RelapseWatch(spark, fresh_folder(spark, "relapse_watch"))
    watch.start(lab_arrivals(spark, f"{tables_dir.rstrip('/')}/lab_results_raw.parquet")).awaitTermination()
    return watch.relapses()
