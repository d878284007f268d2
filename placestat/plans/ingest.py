"""Load uploaded sheets into the stored tables, as one atomic version.

The load reads every upload not yet applied, cleans and screens its rows,
folds the accepted rows into students, offers, FMML and KHUB tables, appends
one audit row per loaded sheet, refreshes the two stored summaries and
publishes everything in one manifest, with the rows and files it rejected
and why.  The per-sheet counts of every applied
upload are kept in a `load_log` table of the same version, so a restart
skips uploads already applied and still reports all of them.  The accepted
rows are kept too, so that late uploads can take their turn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestat.config import DEFAULT_RULES, Rules
from placestat.operators import clean, merge
from placestat.operators.deletes import clear_year
from placestat.operators.ids import assign_ids, max_id
from placestat.operators.reports import CELL
from placestat.operators.views import branch_placement_summary_view, placement_overview_view, refreshed
from placestat.plans.replay import ITEMS, KEY, changes_between, keyed, replay
from placestat.plans.store import SnapshotStore, new_run_root
from placestat.schemas import columns_of
from placestat.sources.sheets import decode_files, readable_rows
from placestat.sources.tables import Tables

LOG_SCHEMA = "upload_seq bigint, upload_type string, rows bigint, added bigint, skipped bigint"
FILES_SCHEMA = "file_id bigint, file_name string, status string, rows bigint, added bigint, skipped bigint"


def _accepted() -> F.Column:
    return (((F.col("disposition") == "ok")
             | ((F.col("upload_type") == "khub") & (F.col("disposition") == "no_offer")))
            & (F.coalesce(F.size("reasons"), F.lit(0)) == 0))


def _message() -> F.Column:
    row = F.concat(F.lit("Row "), F.col("row_no").cast("string"), F.lit(": "))
    return (F.when(F.col("disposition") == "no_roll", F.concat(row, F.lit("skipped, no roll number")))
            .when(F.col("disposition") == "placeholder",
                  F.concat(row, F.lit("skipped, no real company name")))
            .otherwise(F.concat(row, F.lit("rejected: "), F.array_join("reasons", ", "))))


@contextmanager
def compiled_in_parts(spark: SparkSession) -> Iterator[None]:
    """Let Spark generate code in small methods.

    Java never compiles a method of over 8,000 bytes, and a projection as wide
    as the cleaning gives such a method, which then runs many times slower.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class LoadPlan:
    """The cleaned rows of a set of uploads and what a load derives from them.

    With `only`, a type of upload, just the sheets read as that type are
    cleaned.  Which files lack columns still depends on all of their sheets.
    With `columns`, staged rows have only these beside their keys, and values
    that neither they nor the screening need are not cleaned.
    """

    def __init__(self, sheet_rows: DataFrame, upload_batches: DataFrame, rules: Rules = DEFAULT_RULES, only: str | None = None,
                 columns: Iterable[str] = clean.STAGED_COLUMNS):
        self.rules = rules
        wanted_columns = {*clean.ROW_KEY, "upload_type", "passout_year", *columns}
        self.columns = [c for c in clean.STAGED_COLUMNS if c in wanted_columns]
        self.batches = upload_batches
        self.rows = sheet_rows
        layouts = clean.broadcast_if_small(clean.load_layouts(sheet_rows, rules), clean.MAX_BROADCAST_LAYOUTS)
        routes, wanted = clean.sheet_types(sheet_rows, rules), sheet_rows
        if only is not None:
            self.sheets = clean.routed_sheets(sheet_rows, rules, layouts, routes).checkpoint()
            routes = clean.broadcast_if_small(routes.filter(F.col("upload_type") == only))
            wanted = sheet_rows.join(routes, ["upload_seq", "sheet_index"], "left_semi")
        cands = clean.candidate_rows(wanted, upload_batches, rules, layouts, routes,
                                     [field for column, field in clean.UNSCREENED.items() if column not in self.columns])
        judged = cands.withColumn(
            "reasons", F.when((F.col("disposition") == "ok")
                              | ((F.col("upload_type") == "khub") & (F.col("disposition") == "no_offer")),
                              clean.rejection_reasons(rules))).withColumn("_accepted", _accepted()).select(
            *[clean.STAGED_NUMBERS.get(c, (c,))[0] for c in self.columns], "layout", "disposition", "reasons", "_accepted")
        # Every later step (column check, staged rows, counts, audit rows,
        # several merge branches) reads these rows, each only some columns of
        # them; they are written once, so the cleaning runs once.
        path = f"{new_run_root(sheet_rows.sparkSession, 'cleaned-rows')}/rows"
        with compiled_in_parts(sheet_rows.sparkSession):
            judged.write.parquet(path)
        every = sheet_rows.sparkSession.read.schema(judged.schema).parquet(path)
        if only is None:
            self.sheets = clean.sheet_columns(every.select("upload_seq", "sheet_index", "upload_type", "layout").distinct(), layouts).checkpoint()
        self.checked = clean.check_required_columns(sheet_rows, rules, self.sheets).checkpoint()
        self.rejected = every.filter(F.size("reasons") > 0).select(*clean.ROW_KEY, "upload_type", "reasons")
        lacking = clean.broadcast_if_small(self.checked.filter(~F.col("file_ok")).select("upload_seq").distinct())
        self.judged = every.filter(F.col("passout_year").isNotNull()).join(lacking, "upload_seq", "left_anti")

    def turned_away(self) -> DataFrame:
        """Files that lack columns."""
        return clean.rejected_files(self.rows, self.batches, self.rules, self.sheets)

    def staged(self) -> DataFrame:
        return clean.staged_from(self.judged.filter("_accepted"), self.columns)

    def counts(self) -> DataFrame:
        """rows, added and skipped per upload and routed type."""
        return self.judged.groupBy("upload_seq", "upload_type").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if("_accepted").alias("added")).select(
            "upload_seq", "upload_type", F.col("rows").cast("long"), F.col("added").cast("long"),
            (F.col("rows") - F.col("added")).cast("long").alias("skipped"))

    def history_rows(self) -> DataFrame:
        """One audit row per loaded sheet: counts and newline-joined skip messages."""
        skipped = self.judged.filter(~F.col("_accepted")).groupBy("upload_seq", "upload_type").agg(
            F.sort_array(F.collect_list(F.struct("row_no", _message().alias("m")))).alias("_msgs"))
        c = self.counts().join(skipped, ["upload_seq", "upload_type"], "left")
        b = self.batches.select("upload_seq", "passout_year", "file_name", "uploaded_by")
        return c.join(b, "upload_seq").select(
            "upload_seq", F.col("passout_year").cast("int"), "upload_type", "file_name",
            F.col("added").cast("int").alias("records_added"),
            F.col("skipped").cast("int").alias("records_skipped"),
            F.when(F.col("skipped") > 0, F.array_join(F.transform("_msgs", lambda x: x["m"]), "\n"))
             .alias("errors"),
            "uploaded_by")


def merged_tables(t: Tables, staged: DataFrame, loaded_at: datetime,
                  rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Stored tables after folding all staged rows in merge order."""
    offers = staged.filter(F.col("upload_type").isin("placements", "khub")
                           & F.col("company_name").isNotNull())
    return {
        "students": merge.merge_students(t.students, staged, loaded_at),
        "placements": merge.merge_offers(t.placements, offers, rules),
        "fmml_participation": merge.merge_fmml(t.fmml, staged),
        "khub_participation": merge.add_khub_members(t.khub, staged, rules),
    }


def append_history(history: DataFrame, new_rows: DataFrame, loaded_at: datetime) -> DataFrame:
    cols = columns_of("upload_history")
    rows = assign_ids(new_rows, ["upload_seq", "upload_type"], max_id(history, "id"), "id").withColumn(
        "uploaded_at", F.lit(loaded_at).cast("timestamp_ntz"))
    return history.select(*cols).unionByName(rows.select(*cols))


def summaries(t: Tables) -> dict[str, DataFrame]:
    return {"placement_overview": placement_overview_view(t),
            "branch_placement_summary": branch_placement_summary_view(t)}


def _refreshed_summaries(store: SnapshotStore, before: Tables, after: Tables, touched: DataFrame | None) -> dict[str, DataFrame]:
    """Both summaries of `after`; stored ones are kept but for the groups that `touched` students left or joined."""
    fresh = summaries(after)
    if touched is None or not all(store.has(name) for name in fresh):
        return fresh
    students = clean.broadcast_if_small(touched.select("roll_no").distinct())
    cells = clean.broadcast_if_small(before.students.unionByName(after.students).join(students, "roll_no", "left_semi").select(
        *CELL).distinct())
    return {name: refreshed(name, after, store.read(name), cells) for name in fresh}


def publish_with_summaries(store: SnapshotStore, frames: dict[str, DataFrame],
                           more: dict[str, DataFrame] | None = None, touched: DataFrame | None = None) -> int:
    """Write changed tables, bring both summaries up to date, and publish
    tables and summaries together in one version.  Rows of `more` are
    appended to the tables they are named for.  `touched` may name the
    students (roll_no) outside of whom nothing has changed, intake included;
    then only their groups are summarised again."""
    version = store.next_version()
    written = store.stage(version, frames)
    current = store.tables()
    fresh = {n: store._read_path(n, p) for n, p in written.items()}
    t = current.with_tables(**fresh)
    written.update(store.stage(version, _refreshed_summaries(store, current, t, touched)))
    written.update(store.appended(store.stage(version, more or {})))
    return store.publish(version, written)


def _arrivals(sheet_rows: DataFrame, upload_batches: DataFrame) -> DataFrame:
    """Uploads of which rows have arrived, with how many."""
    counts = sheet_rows.groupBy("upload_seq").agg(F.count(F.lit(1)).alias("raw_rows"))
    return upload_batches.join(counts, "upload_seq")


def ingest(store: SnapshotStore, sheet_rows: DataFrame, upload_batches: DataFrame,
           loaded_at: datetime | None = None) -> DataFrame:
    """Apply every upload of `upload_batches` not applied yet; return the
    per-sheet counts of all applied uploads.

    An upload none of whose rows have arrived stays pending.  One that comes
    after a newer one, or gains rows after it was applied, changes the stored
    tables as if it had come whole and in its turn (`replay`).
    """
    loaded_at = loaded_at or datetime.now()
    rules = store.rules
    spark = store.spark
    log = store.read("load_log") if store.has("load_log") else spark.createDataFrame([], LOG_SCHEMA)
    applied = store.read("applied_uploads") if store.has("applied_uploads") else \
        spark.createDataFrame([], "upload_seq bigint, raw_rows bigint")
    done = applied.withColumnRenamed("raw_rows", "_rows")
    pending = _arrivals(sheet_rows, upload_batches).join(done, "upload_seq", "left").filter(
        F.col("_rows").isNull() | (F.col("_rows") < F.col("raw_rows"))).checkpoint()
    span = pending.agg(F.min("upload_seq"), F.count("_rows")).first()
    if span[0] is None:
        return log
    newest = applied.agg(F.max("upload_seq")).first()[0]
    late = newest is not None and span[0] <= newest
    again = pending.filter("_rows is not null").select("upload_seq")
    rows = sheet_rows.join(clean.broadcast_if_small(pending.select("upload_seq")), "upload_seq", "left_semi")
    plan = LoadPlan(rows, pending.drop("_rows", "raw_rows"), rules)

    def kept(name: str) -> DataFrame:
        """A table's rows of other uploads than those loaded again."""
        old = store.read(name)
        return old.join(again, "upload_seq", "left_anti") if span[1] else old

    reports = {name: kept(name) for name in ("quarantined_rows", "rejected_files") if store.has(name)}
    replaced = None
    touched = plan.staged() if not span[1] else plan.staged().unionByName(
        store.read("accepted_rows").join(again, "upload_seq", "left_semi"))
    if late:
        accepted = kept("accepted_rows").unionByName(plan.staged())
        replaced = replay(store, accepted, touched, loaded_at)
    frames = loaded_tables(store.tables(), plan, loaded_at, reports, replaced)
    frames["load_log"] = (log.join(again, "upload_seq", "left_anti") if span[1] else log).unionByName(plan.counts())
    frames["applied_uploads"] = applied.join(again, "upload_seq", "left_anti").unionByName(pending.select("upload_seq", "raw_rows"))
    if span[1]:
        frames["accepted_rows"] = accepted
        publish_with_summaries(store, frames, touched=touched)
    else:
        publish_with_summaries(store, frames, {"accepted_rows": plan.staged()}, touched)
    return store.read("load_log")


def loaded_tables(t: Tables, plan: LoadPlan, loaded_at: datetime, reports: dict[str, DataFrame],
                  replaced: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Tables after a load: data (`replaced` if given), history, and earlier `reports` with what this load rejects."""
    frames = dict(replaced or merged_tables(t, plan.staged(), loaded_at, plan.rules))
    frames["upload_history"] = append_history(t["upload_history"], plan.history_rows(), loaded_at)
    for name, new in (("quarantined_rows", plan.rejected), ("rejected_files", plan.turned_away())):
        frames[name] = reports[name].unionByName(new) if name in reports else new
    return frames


def withdraw(store: SnapshotStore, upload_seq: int) -> DataFrame:
    """Take back one applied upload; the data tables become what the other uploads give.

    Returns per table: rows_before, removed, changed and rows_after.  The
    upload counts as not applied afterwards: a load that still finds it
    among its manifests applies it again, in its old place.
    """
    mine = F.col("upload_seq") == upload_seq
    accepted, before = store.read("accepted_rows"), store.tables()
    wrong = accepted.filter(mine)
    frames = replay(store, accepted.filter(~mine), wrong, datetime.now())
    for name in ("accepted_rows", "applied_uploads", "load_log", "quarantined_rows", "rejected_files"):
        frames[name] = store.read(name).filter(~mine)
    publish_with_summaries(store, frames, touched=wrong)
    after, students = store.tables(), clean.broadcast_if_small(wrong.select("roll_no").distinct())
    changes = changes_between(before, after, students)
    counts = []
    for name in ITEMS:
        left = keyed(name, after[name].join(students, "roll_no", "left_semi")).select(*KEY)
        changed = changes.filter(F.col("table_name") == name).select(*KEY).distinct().join(left, KEY, "left_semi")
        sizes = [df.agg(F.count(F.lit(1))).scalar() for df in (before[name], after[name], changed)]
        counts.append(store.spark.range(1).select(
            F.lit(name).alias("table_name"), sizes[0].alias("rows_before"), (sizes[0] - sizes[1]).alias("removed"),
            sizes[2].alias("changed"), sizes[1].alias("rows_after")))
    return reduce(DataFrame.unionByName, counts)


def rebuild(store: SnapshotStore, passout_year: int, loaded_at: datetime | None = None) -> DataFrame:
    """Clear a graduating year and load its uploads afresh, in one version.

    Returns per table: rows_before, deleted, inserted and rows_after.
    Students of other years whom the uploads name keep their year.
    """
    loaded_at = loaded_at or datetime.now()
    t = store.tables()
    cleared = clear_year(t, passout_year, "all")
    batches = t["upload_batches"].filter(F.col("passout_year") == passout_year)
    uploads = clean.broadcast_if_small(batches.select("upload_seq"))
    plan = LoadPlan(t["sheet_rows"].join(uploads, "upload_seq", "left_semi"), batches, store.rules)
    publish_with_summaries(store, loaded_tables(t.with_tables(**cleared), plan, loaded_at, {}))
    counts = []
    for name in (*ITEMS, "upload_history"):
        before, left, after = (df.agg(F.count(F.lit(1))).scalar() for df in (t[name], cleared[name], store.read(name)))
        counts.append(store.spark.range(1).select(
            F.lit(name).alias("table_name"), before.alias("rows_before"), (before - left).alias("deleted"),
            (after - left).alias("inserted"), after.alias("rows_after")))
    return reduce(DataFrame.unionByName, counts)


def load_files(store: SnapshotStore, files: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Load the uploaded files that `store` has not seen; return what became of every file so far.

    `files` has file_id, file_name, passout_year, uploaded_by and content.
    Files apply in the order of their ids, after those of earlier runs.  A
    file is unreadable, rejected (a sheet lacks required columns) or loaded;
    only loaded ones have counts.  All tables of a run, the `loaded_files`
    report included, are published together, so a run that stops leaves
    every one of its files to the next.
    """
    loaded_at = loaded_at or datetime.now()
    known = store.read("loaded_files") if store.has("loaded_files") else None
    new = files if known is None else files.join(known.select("file_id"), "file_id", "left_anti")
    if new.select("file_id").isEmpty():
        return store.spark.createDataFrame([], FILES_SCHEMA) if known is None else known
    path = store.stage(store.next_version(), {"decoded_files": decode_files(new)})["decoded_files"]
    decoded = store.spark.read.parquet(path)
    rows = readable_rows(decoded)
    batches = new.select(F.col("file_id").alias("upload_seq"), "file_name", "passout_year", "uploaded_by")
    plan = LoadPlan(rows, batches, store.rules)
    reports = {name: store.read(name) for name in ("quarantined_rows", "rejected_files") if store.has(name)}
    frames = loaded_tables(store.tables(), plan, loaded_at, reports)
    broken = decoded.filter(F.col("error").isNotNull()).select("file_id", F.lit("unreadable").alias("_broken")).distinct()
    turned = plan.checked.filter(~F.col("file_ok")).select(
        F.col("upload_seq").alias("file_id"), F.lit("rejected").alias("_turned")).distinct()
    counts = plan.counts().groupBy(F.col("upload_seq").alias("file_id")).agg(
        *[F.sum(c).alias(c) for c in ("rows", "added", "skipped")])
    result = (new.select("file_id", "file_name").join(broken, "file_id", "left").join(turned, "file_id", "left")
              .join(counts, "file_id", "left")
              .select("file_id", "file_name", F.coalesce("_broken", "_turned", F.lit("loaded")).alias("status"),
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "added", "skipped")]))
    frames["loaded_files"] = result if known is None else known.unionByName(result)
    publish_with_summaries(store, frames, touched=plan.staged())
    return store.read("loaded_files")
