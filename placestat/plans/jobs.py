"""Entry points: each job takes a Spark session and a folder of tables.

`folder` holds one Parquet dataset per stored table (`<folder>/<name>.parquet`).
Every function returns a lazy DataFrame; nothing runs until an action.
Jobs that write (merges, loads, deletes, exports) put their output under the
session's checkpoint folder (see `placestat.plans.store`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placestat.operators import audits, clean, reports, search, views
from placestat.operators.facts import student_facts as _student_facts
from placestat.sources.tables import load_tables


def _t(spark: SparkSession, folder: str):
    return load_tables(spark, folder)


# Reports -------------------------------------------------------------------

def overview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overview(_t(spark, folder))


def year_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_summary(_t(spark, folder))


def placement_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.placement_rate(_t(spark, folder))


def placement_rate_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return reports.placement_rate(_t(spark, folder), corrected=True)


def fmml_impact(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fmml_impact(_t(spark, folder))


def khub_impact(spark: SparkSession, folder: str) -> DataFrame:
    return reports.khub_impact(_t(spark, folder))


def offer_type_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.offer_type_stats(_t(spark, folder))


def ctc_bands(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ctc_bands(_t(spark, folder))


def ctc_band_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ctc_band_share(_t(spark, folder))


def branch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.branch_summary(_t(spark, folder))


def college_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.college_summary(_t(spark, folder))


def branch_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.branch_totals(_t(spark, folder))


def source_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.source_breakdown(_t(spark, folder))


def company_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.company_summary(_t(spark, folder))


def company_summary_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return reports.company_summary(_t(spark, folder), corrected=True)


def top_packages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_packages(_t(spark, folder))


def fmml_detail(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fmml_detail(_t(spark, folder))


def fmml_detail_corrected(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fmml_detail(_t(spark, folder), corrected=True)


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.batch_summary(_t(spark, folder))


def placeholder_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.placeholder_audit(_t(spark, folder))


def reconciliation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.reconciliation_counts(_t(spark, folder))


def cohort_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_trend(_t(spark, folder))


def ctc_by_branch_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ctc_by_branch_year(_t(spark, folder))


def offer_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.offer_source_mix(_t(spark, folder))


def gender_placement(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gender_placement(_t(spark, folder))


def placement_pace(spark: SparkSession, folder: str) -> DataFrame:
    from placestat.operators import trends
    return trends.placement_pace(_t(spark, folder))


def like_for_like_pay(spark: SparkSession, folder: str) -> DataFrame:
    from placestat.operators import trends
    return trends.like_for_like_pay(_t(spark, folder))


# Views ---------------------------------------------------------------------

def placement_overview_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.placement_overview_view(_t(spark, folder))


def branch_placement_summary_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.branch_placement_summary_view(_t(spark, folder))


def fmml_impact_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.fmml_impact_view(_t(spark, folder))


def khub_impact_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.khub_impact_view(_t(spark, folder))


def ctc_bands_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.ctc_bands_view(_t(spark, folder))


def company_summary_view(spark: SparkSession, folder: str) -> DataFrame:
    return views.company_summary_view(_t(spark, folder))


# Searches, profiles and lists -------------------------------------------------

def search_students(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_students(_t(spark, folder))


def search_students_count(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_students_count(_t(spark, folder))


def search_placements(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_placements(_t(spark, folder))


def search_placements_count(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_placements_count(_t(spark, folder))


def student_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return search.student_profiles(_t(spark, folder))


def student_profiles_flat(spark: SparkSession, folder: str) -> DataFrame:
    return search.student_profiles_flat(_t(spark, folder))


def list_branches(spark: SparkSession, folder: str) -> DataFrame:
    return search.list_branches(_t(spark, folder))


def list_years(spark: SparkSession, folder: str) -> DataFrame:
    return search.list_years(_t(spark, folder))


def list_intake(spark: SparkSession, folder: str) -> DataFrame:
    return search.list_intake(_t(spark, folder))


def upload_history_report(spark: SparkSession, folder: str) -> DataFrame:
    return search.upload_history_report(_t(spark, folder))


# Audits and recruiter statistics ---------------------------------------------

def intake_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.intake_coverage_audit(_t(spark, folder))


def orphan_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_child_rows(_t(spark, folder))


def roll_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.roll_case_collisions(_t(spark, folder))


def company_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return audits.company_spelling_variants(_t(spark, folder))


def roll_code_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return audits.roll_code_mismatch(_t(spark, folder))


def upload_error_digest(spark: SparkSession, folder: str) -> DataFrame:
    return audits.upload_error_digest(_t(spark, folder))


def multi_offer_students(spark: SparkSession, folder: str) -> DataFrame:
    return audits.multi_offer_students(_t(spark, folder))


def repeat_recruiters(spark: SparkSession, folder: str) -> DataFrame:
    return audits.repeat_recruiters(_t(spark, folder))


def approx_ctc_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_ctc_quantiles(_t(spark, folder))


def approx_distinct_companies(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_distinct_companies(_t(spark, folder))


# Upload cleaning -------------------------------------------------------------

def _uploads(spark: SparkSession, folder: str):
    t = load_tables(spark, folder, ["sheet_rows", "upload_batches"])
    return t["sheet_rows"], t["upload_batches"], t.rules


def route_sheets(spark: SparkSession, folder: str) -> DataFrame:
    rows, _, rules = _uploads(spark, folder)
    return clean.route_sheets(rows, rules)


def normalize_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows, _, rules = _uploads(spark, folder)
    return clean.normalize_sheet_rows(rows, rules)


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    rows, _, rules = _uploads(spark, folder)
    return clean.check_required_columns(rows, rules)


def standardize_categories(spark: SparkSession, folder: str) -> DataFrame:
    rows, _, rules = _uploads(spark, folder)
    return clean.standardize_categories(rows, rules)


def normalize_salaries(spark: SparkSession, folder: str) -> DataFrame:
    rows, _, rules = _uploads(spark, folder)
    return clean.normalize_salaries(rows, rules)


def derive_college_branch(spark: SparkSession, folder: str) -> DataFrame:
    rows, _, rules = _uploads(spark, folder)
    return clean.derive_college_branch(rows, rules)


def screen_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows, _, rules = _uploads(spark, folder)
    return clean.screen_rows(rows, rules)


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows with their reasons, also kept as a quarantine table."""
    from placestat.plans.ingest import LoadPlan
    rows, batches, rules = _uploads(spark, folder)
    rejected = LoadPlan(rows, batches, rules).rejected
    store = _store(spark, folder, "quarantine")
    store.commit({"quarantined_rows": rejected})
    return store.read("quarantined_rows").orderBy(*clean.ROW_KEY, "upload_type")


def rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that a load turns away, with the columns that each sheet lacks and has."""
    rows, batches, rules = _uploads(spark, folder)
    return clean.rejected_files(rows, batches, rules)


def staged_upload_rows(spark: SparkSession, folder: str) -> DataFrame:
    from placestat.plans.ingest import LoadPlan
    rows, batches, rules = _uploads(spark, folder)
    staged = LoadPlan(rows, batches, rules).staged()
    return staged.orderBy("upload_seq", clean.type_rank(staged["upload_type"]), "row_no")


# Loads, merges and maintenance (each writes a new version under the
# session's checkpoint folder and returns what it published) ----------------

def _store(spark: SparkSession, folder: str, label: str, root: str | None = None):
    """A store over the tables in `folder`: the lasting one at `root`, or a fresh one."""
    from placestat.plans.store import SnapshotStore, new_run_root
    return SnapshotStore(spark, root or new_run_root(spark, label), base=folder)


def _load_plan(t, only: str | None = None, **options):
    from placestat.plans.ingest import LoadPlan
    return LoadPlan(t["sheet_rows"], t["upload_batches"], t.rules, only, **options)


def ingest_uploads(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load all uploads; with `store_root`, only those that the store there has not applied yet."""
    from placestat.plans.ingest import ingest
    store = _store(spark, folder, "ingest", store_root)
    t = load_tables(spark, folder, ["sheet_rows", "upload_batches"])
    return ingest(store, t["sheet_rows"], t["upload_batches"]).orderBy("upload_seq", "upload_type")


def summary_changes(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load all pending uploads and return the published branch figures that this changes."""
    from placestat.plans.ingest import ingest, summaries
    store = _store(spark, folder, "summary-changes", store_root)
    if not store.has("branch_placement_summary"):
        store.commit(summaries(store.tables()))
    before = store.read("branch_placement_summary")
    t = load_tables(spark, folder, ["sheet_rows", "upload_batches"])
    ingest(store, t["sheet_rows"], t["upload_batches"])
    return views.summary_changes(before, store.read("branch_placement_summary"))


def upload_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every student and offer value that an upload sets, with the value it replaces."""
    from placestat.operators.change_log import upload_change_log as changes
    t = _t(spark, folder)
    return changes(t, _load_plan(t).staged())


def _upload_store(spark: SparkSession, folder: str, label: str, upload_seq: int | None, first: bool, root: str | None):
    """(store, raw rows, manifests, upload): by default a fresh store that has loaded all uploads, or (`first` False) all others."""
    from placestat.plans.ingest import ingest
    store = _store(spark, folder, label, root)
    t = load_tables(spark, folder, ["sheet_rows", "upload_batches"])
    rows, batches = t["sheet_rows"], t["upload_batches"]
    if upload_seq is None:
        from pyspark.sql import functions as F
        upload_seq = batches.agg(F.min("upload_seq")).first()[0]
    if root is None:
        ingest(store, rows, batches if first else batches.filter(batches.upload_seq != upload_seq))
    return store, rows, batches, upload_seq


def apply_late_upload(spark: SparkSession, folder: str, upload_seq: int | None = None, store_root: str | None = None) -> DataFrame:
    """Load an upload after newer ones, as if it had come in its turn, and return the values that this changes.

    By default the upload with the smallest number, into a fresh store that
    has loaded all others.
    """
    from placestat.plans.ingest import ingest
    from placestat.plans.replay import changes_between
    store, rows, batches, late = _upload_store(spark, folder, "late-upload", upload_seq, False, store_root)
    before = store.tables()
    ingest(store, rows, batches.filter(batches.upload_seq == late))
    accepted = store.read("accepted_rows")
    students = clean.broadcast_if_small(accepted.filter(accepted.upload_seq == late).select("roll_no").distinct())
    return changes_between(before, store.tables(), students)


def withdraw_upload(spark: SparkSession, folder: str, upload_seq: int | None = None, store_root: str | None = None) -> DataFrame:
    """Take back one upload, by default the one with the smallest number, and count what goes and what changes."""
    from placestat.plans.ingest import withdraw
    store, _, _, wrong = _upload_store(spark, folder, "withdraw-upload", upload_seq, True, store_root)
    return withdraw(store, wrong)


def rebuild_cohort(spark: SparkSession, folder: str, passout_year: int = 2024) -> DataFrame:
    """Replace a graduating year: clear it and load its uploads afresh, published together."""
    from placestat.plans.ingest import rebuild
    return rebuild(_store(spark, folder, "rebuild-cohort"), passout_year)


def match_unnumbered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Registered students behind the KHUB rows of `upload_files` that have no roll number."""
    from placestat.operators.matching import match_unnumbered_rows as match
    files = spark.read.parquet(f"{folder}/upload_files.parquet").withColumnRenamed("file_id", "upload_seq")
    found = match(read_sheet_files(spark, folder), files, load_tables(spark, folder, ["students"]).students)
    return found.withColumnRenamed("upload_seq", "file_id")


def programme_effect(spark: SparkSession, folder: str) -> DataFrame:
    from placestat.operators.effect import programme_effect as effect
    return effect(_t(spark, folder))


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sheet rows of every readable file in `upload_files`."""
    from placestat.plans.store import new_run_root
    from placestat.sources.sheets import decode_files, readable_rows
    path = new_run_root(spark, "decoded-files")
    decode_files(spark.read.parquet(f"{folder}/upload_files.parquet")).write.parquet(path)
    return readable_rows(spark.read.parquet(path))


def load_upload_files(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Load the files in `upload_files` that earlier runs have not, and report on all of them.

    The store lasts between runs: by default one for each `folder`, under
    the session's checkpoint folder.
    """
    from hashlib import sha256

    from placestat.plans.ingest import load_files
    from placestat.plans.store import storage_root
    root = store_root or f"{storage_root(spark)}/placestat/upload-files-{sha256(folder.encode()).hexdigest()[:16]}"
    files = spark.read.parquet(f"{folder}/upload_files.parquet")
    return load_files(_store(spark, folder, "upload-files", root), files).orderBy("file_id")


def merge_students(spark: SparkSession, folder: str) -> DataFrame:
    from placestat.operators import merge
    store = _store(spark, folder, "merge-students")
    t = store.tables()
    store.commit({"students": merge.merge_students(t.students, _load_plan(t, columns=merge.STUDENT_VALUES).staged())})
    return store.read("students")


def _merge_offers_of(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    from pyspark.sql import functions as F

    from placestat.operators import merge
    store = _store(spark, folder, f"merge-{kind}-offers")
    t = store.tables()
    staged = _load_plan(t, kind).staged().filter(F.col("company_name").isNotNull())
    store.commit({"placements": merge.merge_offers(t.placements, staged, t.rules)})
    return store.read("placements")


def merge_campus_offers(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_offers_of(spark, folder, "placements")


def merge_khub_offers(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_offers_of(spark, folder, "khub")


def merge_fmml(spark: SparkSession, folder: str) -> DataFrame:
    from placestat.operators import merge
    store = _store(spark, folder, "merge-fmml")
    t = store.tables()
    store.commit({"fmml_participation": merge.merge_fmml(t.fmml, _load_plan(t, "fmml").staged())})
    return store.read("fmml_participation")


def add_khub_members(spark: SparkSession, folder: str) -> DataFrame:
    from placestat.operators import merge
    store = _store(spark, folder, "khub-members")
    t = store.tables()
    store.commit({"khub_participation": merge.add_khub_members(t.khub, _load_plan(t, "khub").staged(), t.rules)})
    return store.read("khub_participation")


def log_uploads(spark: SparkSession, folder: str) -> DataFrame:
    from datetime import datetime

    from placestat.plans.ingest import append_history
    store = _store(spark, folder, "log-uploads")
    t = store.tables()
    rows = _load_plan(t, columns=()).history_rows()
    store.commit({"upload_history": append_history(t["upload_history"], rows, datetime.now()),
                  "logged_sheets": rows})
    return store.read("logged_sheets").orderBy("upload_seq", "upload_type")


def refresh_summaries(spark: SparkSession, folder: str) -> DataFrame:
    from functools import reduce

    from pyspark.sql import functions as F

    from placestat.plans.ingest import summaries
    store = _store(spark, folder, "refresh")
    t = store.tables()
    store.commit(summaries(t))
    parts = [store.read(n).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit(n).alias("summary"), "row_count") for n in ("placement_overview", "branch_placement_summary")]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _deleted_counts(store, before, names: list[str]) -> DataFrame:
    from functools import reduce

    from pyspark.sql import functions as F
    parts = []
    for n in names:
        old = before[n].agg(F.count(F.lit(1)).cast("long")).scalar()
        new = store.read(n).agg(F.count(F.lit(1)).cast("long")).scalar()
        parts.append(store.spark.range(1).select(F.lit(n).alias("table_name"),
                                                 (old - new).cast("long").alias("deleted")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def _publish_deletion(store, frames: dict[str, DataFrame]) -> None:
    """Publish tables without deleted rows, and which rows those were, so that late uploads don't bring them back."""
    from placestat.plans.ingest import publish_with_summaries
    from placestat.plans.replay import deleted_rows
    publish_with_summaries(store, frames, {"deletions": deleted_rows(store, frames)})


def purge_placeholder_offers(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    from placestat.operators import deletes
    store = _store(spark, folder, "purge", store_root)
    kept, counts = deletes.purge_placeholder_offers(store.tables())
    _publish_deletion(store, {"placements": kept, "purged_offers": counts})
    return store.read("purged_offers").orderBy("deleted", "company_name")


def clear_year(spark: SparkSession, folder: str, passout_year: int = 2024, kind: str = "all",
               store_root: str | None = None) -> DataFrame:
    from placestat.operators import deletes
    store = _store(spark, folder, "clear-year", store_root)
    t = store.tables()
    frames = deletes.clear_year(t, passout_year, kind)
    _publish_deletion(store, frames)
    return _deleted_counts(store, t, list(frames))


def drop_cohort(spark: SparkSession, folder: str, passout_year: int = 2024, store_root: str | None = None) -> DataFrame:
    from placestat.operators import deletes
    store = _store(spark, folder, "drop-cohort", store_root)
    t = store.tables()
    frames = deletes.drop_cohort(t, passout_year)
    _publish_deletion(store, frames)
    return _deleted_counts(store, t, ["students", "placements", "fmml_participation",
                                      "khub_participation", "upload_history", "yearly_intake"])


def _intake_job(spark: SparkSession, folder: str, actions: tuple[str, ...], label: str) -> DataFrame:
    from pyspark.sql import functions as F

    from placestat.operators import intake
    from placestat.plans.ingest import publish_with_summaries
    store = _store(spark, folder, label)
    t = store.tables()
    new = intake.apply_intake_edits(t.intake, t["intake_edits"], t.rules, actions)
    created = t.intake.select("id", "created_at")
    table = new.join(created, "id", "left").select(
        "id", "passout_year", "college", "branch", "total_students",
        F.col("created_at").cast("timestamp_ntz"))
    failures = intake.failed_intake_edits(t.intake, t["intake_edits"].filter(F.col("action").isin(*actions)),
                                          t.rules)
    publish_with_summaries(store, {"yearly_intake": table, "intake_edit_failures": failures})
    return store.read("yearly_intake").select("id", "passout_year", "college", "branch", "total_students")


def apply_intake_edits(spark: SparkSession, folder: str) -> DataFrame:
    return _intake_job(spark, folder, ("upsert", "update", "delete"), "intake-edits")


def merge_intake(spark: SparkSession, folder: str) -> DataFrame:
    return _intake_job(spark, folder, ("upsert",), "intake-upserts")


def update_intake(spark: SparkSession, folder: str) -> DataFrame:
    return _intake_job(spark, folder, ("update",), "intake-updates")


def delete_intake(spark: SparkSession, folder: str) -> DataFrame:
    return _intake_job(spark, folder, ("delete",), "intake-deletes")


# Facts, exports and entity resolution ------------------------------------------

def student_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the per-student fact table and persist it for later reports."""
    store = _store(spark, folder, "student-facts")
    store.commit({"student_facts": _student_facts(_t(spark, folder))})
    return store.read("student_facts")


def export_placed_by_year(spark: SparkSession, folder: str) -> DataFrame:
    from placestat.plans import export
    from placestat.plans.store import new_run_root
    return export.export_placed_by_year(_t(spark, folder), new_run_root(spark, "export-by-year"))


def export_placed_combined(spark: SparkSession, folder: str) -> DataFrame:
    from placestat.plans import export
    from placestat.plans.store import new_run_root
    return export.export_placed_combined(_t(spark, folder), new_run_root(spark, "export-combined"))


def duplicate_student_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from placestat.operators import clusters
    return clusters.duplicate_student_clusters(_t(spark, folder))


def company_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from placestat.operators import clusters
    return clusters.company_name_clusters(_t(spark, folder))


def unify_company_names(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Store every offer under its recruiter's one name, merging a student's offers from one recruiter."""
    from placestat.operators import clusters
    from placestat.plans.ingest import publish_with_summaries
    store = _store(spark, folder, "unify-companies", store_root)
    t = store.tables()
    publish_with_summaries(store, {"placements": clusters.unify_company_names(t, clusters.company_name_clusters(t))})
    return store.read("placements")


# Streaming ---------------------------------------------------------------------

def stream_upload_counts(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    from placestat.streaming import uploads
    return uploads.stream_upload_counts(spark, folder, _store(spark, folder, "stream-counts", store_root))


def stream_daily_upload_volume(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    from placestat.streaming import uploads
    return uploads.stream_daily_upload_volume(spark, folder, _store(spark, folder, "stream-days", store_root))


def stream_ingest_uploads(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    from placestat.streaming import uploads
    return uploads.stream_ingest_uploads(spark, folder, _store(spark, folder, "stream-ingest", store_root))


# Learned estimates ---------------------------------------------------------------

def placement_propensity(spark: SparkSession, folder: str) -> DataFrame:
    from placestat.operators import models
    return models.placement_propensity(_t(spark, folder))


def ctc_prediction(spark: SparkSession, folder: str) -> DataFrame:
    from placestat.operators import models
    return models.ctc_prediction(_t(spark, folder))


def offer_type_from_role(spark: SparkSession, folder: str) -> DataFrame:
    from placestat.operators import models
    return models.offer_type_from_role(_t(spark, folder))
