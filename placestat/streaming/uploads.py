"""Streaming jobs: running raw-row counts, daily upload volume, continuous loads.

Every query keeps its progress in a checkpoint folder and writes its result
with `foreachBatch` into a `SnapshotStore`, tagged by batch id, so a batch
replayed after a restart rewrites the same result instead of adding to it.
Queries run with the `availableNow` trigger: they process what has arrived
and stop; run them again (or on a schedule) to pick up new files.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestat.functions.common import ws_trim
from placestat.operators.clean import ROW_KEY, broadcast_if_small
from placestat.operators.running import max_before
from placestat.plans.ingest import ingest
from placestat.plans.store import SnapshotStore
from placestat.schemas import schema_of

COUNTS = "upload_seq bigint, sheet_index int, raw_rows bigint, blank_rows bigint, batch_id int"


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stream over one stored table: its folder of Parquet files, or the
    single file `<folder>/<name>.parquet` picked out of a shared folder."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def _blank_row() -> F.Column:
    return (F.size("cells") == 0) | F.forall("cells", lambda c: ws_trim(F.coalesce(c["text"], F.lit(""))) == "")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _count_rows(store: SnapshotStore):
    """foreachBatch writer: append the batch's counts per sheet, which add up over batches.

    Copies of a raw row count once.  Those of earlier batches are found among
    the keys already stored, of which only the batch's range of uploads is
    read; the stream itself keeps no state.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        last = store.read("counted_batches").agg(F.max("batch_id")).first()[0] if store.has("counted_batches") else None
        if last is not None and last >= batch_id:
            return  # published before a restart
        rows = batch.dropDuplicates(ROW_KEY).select(*ROW_KEY, _blank_row().alias("blank"))
        if store.has("counted_rows"):
            low, high = batch.agg(F.min("upload_seq"), F.max("upload_seq")).first()
            earlier = store.read("counted_rows").filter(F.col("upload_seq").between(low, high))
            rows = rows.join(earlier, ROW_KEY, "left_anti")
        version = store.next_version()
        written = store.stage(version, {"counted_rows": rows})
        counts = store.spark.read.parquet(written["counted_rows"]).groupBy("upload_seq", "sheet_index").agg(
            F.count(F.lit(1)).alias("raw_rows"), F.count_if("blank").alias("blank_rows"))
        written |= store.stage(version, {"counted_batches": counts.withColumn("batch_id", F.lit(batch_id))})
        store.publish(version, store.appended(written))
    return write


def run_sheet_counts(rows: DataFrame, store: SnapshotStore) -> DataFrame:
    """Count what has arrived; return raw and blank rows per upload and sheet so far."""
    q = (rows.writeStream.option("checkpointLocation", f"{store.root}/checkpoints/counted_rows")
         .foreachBatch(_count_rows(store)).trigger(availableNow=True).start())
    _run(q)
    counted = store.read("counted_batches") if store.has("counted_batches") else store.spark.createDataFrame([], COUNTS)
    return counted.groupBy("upload_seq", "sheet_index").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("raw_rows", "blank_rows")])


def stream_upload_counts(spark: SparkSession, folder: str, store: SnapshotStore,
                         max_files: int | None = None) -> DataFrame:
    """Keep running raw-row counts per upload as sheet rows stream in."""
    sheets = run_sheet_counts(stream_table(spark, folder, "sheet_rows", max_files), store)
    batches = spark.read.schema(schema_of("upload_batches")).parquet(f"{folder}/upload_batches.parquet")
    per = sheets.groupBy("upload_seq").agg(
        F.count(F.lit(1)).alias("sheets"), F.sum("raw_rows").alias("raw_rows"), F.sum("blank_rows").alias("blank_rows"))
    return per.join(batches.select("upload_seq", "file_name", "passout_year"), "upload_seq", "left").select(
        "upload_seq", "file_name", "passout_year", "sheets", "raw_rows", "blank_rows").orderBy("upload_seq")


def _late_flags(store: SnapshotStore):
    """foreachBatch writer for the manifest stream: an upload is late when an
    upload with a smaller sequence number (earlier batches included) was
    submitted later.  The running maximum of submission times is carried
    from batch to batch in the store."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if store.has("late_progress"):
            done = store.read("late_progress").agg(F.max("batch_id")).scalar()
            prev = store.read("late_progress").filter(F.col("batch_id") == done)
            if prev.filter(F.col("batch_id") >= batch_id).limit(1).count() > 0:
                return
            carried = prev.select("max_uploaded_at")
        else:
            carried = None
        b = batch.select("upload_seq", "uploaded_at").dropDuplicates(["upload_seq"])
        # The running maximum inside the batch is computed range by range;
        # the carried maximum covers older batches.
        b = max_before(b, "upload_seq", "uploaded_at", "_before")
        if carried is not None:
            b = b.withColumn("_before", F.greatest(F.col("_before"), carried.scalar()))
        flags = b.select("upload_seq", F.to_date("uploaded_at").alias("day"),
                         F.coalesce(F.col("_before") > F.col("uploaded_at"), F.lit(False)).alias("late"),
                         F.lit(batch_id).alias("batch_id"))
        mx = b.agg(F.max("uploaded_at").alias("m")).select(
            F.greatest(F.col("m"), carried.scalar()).alias("m") if carried is not None else F.col("m"))
        progress = mx.select(F.col("m").alias("max_uploaded_at"), F.lit(batch_id).alias("batch_id"))
        old = store.read("upload_days") if store.has("upload_days") else None
        days = flags if old is None else old.filter(F.col("batch_id") < batch_id).unionByName(flags)
        store.commit({"upload_days": days, "late_progress": progress})
    return write


def stream_daily_upload_volume(spark: SparkSession, folder: str, store: SnapshotStore,
                               max_files: int | None = None) -> DataFrame:
    """Uploads, raw rows and late uploads per submission day.

    A file counts in the day of its own `uploaded_at` however late it
    arrives (40 days or more), because days are assigned per upload and
    joined to the running row counts only when the result is read.
    """
    sheets = run_sheet_counts(stream_table(spark, folder, "sheet_rows", max_files), store)
    # No watermark drops anything here: days are assigned per upload, so a
    # file arriving 40 days (or more) after its submission still counts in
    # its own day; state is one running maximum, not per-day buffers.
    manifests = stream_table(spark, folder, "upload_batches", max_files)
    q = (manifests.writeStream.option("checkpointLocation", f"{store.root}/checkpoints/upload_days")
         .foreachBatch(_late_flags(store)).trigger(availableNow=True).start())
    _run(q)
    rows = sheets.groupBy("upload_seq").agg(F.sum("raw_rows").alias("raw_rows"))
    days = store.read("upload_days").join(rows, "upload_seq", "left")
    return days.groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("uploads"),
        F.coalesce(F.sum("raw_rows"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count_if("late").cast("long").alias("late_uploads")).orderBy("day")


def _land_rows(store: SnapshotStore):
    """foreachBatch writer landing raw rows, one folder per batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store.root}/landed_rows/batch_id={batch_id}")
    return write


def _load_landed(store: SnapshotStore, loaded_at: datetime | None) -> DataFrame:
    """Load every stored manifest whose rows have landed with the same job as
    the batch load, which skips uploads already applied.  Those are passed
    too, so that a late, lower upload can be folded in order together with them."""
    spark = store.spark
    try:
        rows = spark.read.schema(schema_of("sheet_rows")).parquet(f"{store.root}/landed_rows")
    except AnalysisException:  # no row has landed yet
        rows = spark.createDataFrame([], schema_of("sheet_rows"))
    seen = store.read("upload_manifests") if store.has("upload_manifests") else \
        spark.createDataFrame([], schema_of("upload_batches"))
    return ingest(store, rows.join(broadcast_if_small(seen.select("upload_seq")), "upload_seq", "left_semi"), seen, loaded_at)


def _apply_uploads(store: SnapshotStore, loaded_at: datetime | None):
    """foreachBatch writer for the manifest stream: add the batch to the
    stored manifests, applied or waiting for their rows, and load them."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if store.has("upload_manifests"):
            seen = store.read("upload_manifests")
            batch = seen.unionByName(batch.select(*seen.columns)).dropDuplicates(["upload_seq"])
        store.commit({"upload_manifests": batch})
        _load_landed(store, loaded_at)
    return write


def stream_ingest_uploads(spark: SparkSession, folder: str, store: SnapshotStore,
                          max_files: int | None = None, loaded_at: datetime | None = None) -> DataFrame:
    """Ingest uploads as files arrive; same end state and counts as `ingest`.

    A manifest may arrive before its rows: it waits in the store, also over
    several runs, until they land.
    """
    land = (stream_table(spark, folder, "sheet_rows", max_files).writeStream
            .option("checkpointLocation", f"{store.root}/checkpoints/landed_rows")
            .foreachBatch(_land_rows(store)).trigger(availableNow=True).start())
    _run(land)
    apply = (stream_table(spark, folder, "upload_batches", max_files).writeStream
             .option("checkpointLocation", f"{store.root}/checkpoints/applied")
             .foreachBatch(_apply_uploads(store, loaded_at)).trigger(availableNow=True).start())
    _run(apply)
    # Rows that landed without a new manifest belong to uploads still waiting.
    return _load_landed(store, loaded_at).orderBy("upload_seq", "upload_type")
