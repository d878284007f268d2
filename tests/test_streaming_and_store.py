"""Loads and streams survive restarts: nothing is applied or counted twice,
and the final state equals the one-shot batch load."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from placestat.plans.ingest import ingest
from placestat.plans.store import SnapshotStore
from placestat.schemas import schema_of
from placestat.sources.tables import load_tables
from placestat.streaming import uploads
from tests.sheets import sheet

WHEN = datetime(2030, 1, 1)


def _split(src_folder: str, dst: str, name: str, parts: int, key: str = "upload_seq") -> list[str]:
    """Copy a table into `parts` files, cut at the same upload ranges for
    every table (a manifest never arrives before its upload's rows)."""
    seqs = sorted(set(pq.read_table(os.path.join(src_folder, "upload_batches.parquet"))
                      .column("upload_seq").to_pylist()))
    step = -(-len(seqs) // parts)
    bounds = [seqs[min(i * step, len(seqs) - 1)] for i in range(1, parts)]
    t = pq.read_table(os.path.join(src_folder, f"{name}.parquet")).sort_by(key)
    os.makedirs(os.path.join(dst, f"{name}.parquet"), exist_ok=True)
    vals = t.column(key).to_pylist()
    paths, lo = [], 0
    for i in range(parts):
        hi = len(vals) if i == parts - 1 else sum(1 for v in vals if v < bounds[i])
        p = os.path.join(dst, f"{name}.parquet", f"part-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), p)
        paths.append(p)
        lo = hi
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def store_root(spark):
    root = spark.conf.get("spark.checkpoint.dir").replace("file:", "")
    return tempfile.mkdtemp(prefix="placestat-test-", dir=root if os.path.isdir(root) else None)


def test_ingest_twice_applies_nothing_new(spark, small, store_root):
    store = SnapshotStore(spark, store_root, base=small)
    t = load_tables(spark, small)
    first = _rows(ingest(store, t["sheet_rows"], t["upload_batches"], WHEN))
    students = _rows(store.read("students"))
    history = store.read("upload_history").count()
    second = _rows(ingest(store, t["sheet_rows"], t["upload_batches"], WHEN))
    assert first == second
    assert _rows(store.read("students")) == students
    assert store.read("upload_history").count() == history


def test_unpublished_version_is_invisible(spark, small, store_root):
    store = SnapshotStore(spark, store_root, base=small)
    before = store.read("students").count()
    version = store.next_version()
    store.stage(version, {"students": store.read("students").limit(3)})
    assert store.read("students").count() == before


def test_streamed_load_with_restart_equals_batch_load(spark, small, store_root):
    t = load_tables(spark, small)
    batch_store = SnapshotStore(spark, os.path.join(store_root, "batch"), base=small)
    want_log = _rows(ingest(batch_store, t["sheet_rows"], t["upload_batches"], WHEN))
    want_students = _rows(batch_store.read("students"))
    want_offers = _rows(batch_store.read("placements").drop("placement_id"))

    src = os.path.join(store_root, "incoming")
    rows = _split(small, src, "sheet_rows", 4, "upload_seq")
    manifests = _split(small, src, "upload_batches", 4, "upload_seq")
    # First run sees half of the files, as if the job stopped there.
    hidden = rows[2:] + manifests[2:]
    later = os.path.join(store_root, "later")
    os.makedirs(later)
    for i, p in enumerate(hidden):
        os.rename(p, os.path.join(later, str(i)))
    store = SnapshotStore(spark, os.path.join(store_root, "stream"), base=small)
    uploads.stream_ingest_uploads(spark, src, store, max_files=1, loaded_at=WHEN)
    for i, p in enumerate(hidden):
        os.rename(os.path.join(later, str(i)), p)
    got_log = _rows(uploads.stream_ingest_uploads(spark, src, store, max_files=1, loaded_at=WHEN))
    assert got_log == want_log
    assert _rows(store.read("students")) == want_students
    assert _rows(store.read("placements").drop("placement_id")) == want_offers


def test_rows_that_arrive_runs_after_their_manifest_are_loaded(spark, small, store_root):
    src, later = os.path.join(store_root, "incoming"), os.path.join(store_root, "later")
    os.makedirs(later)
    rows = _split(small, src, "sheet_rows", 2)
    manifests = _split(small, src, "upload_batches", 2)
    hidden = [*rows, manifests[1]]
    for i, p in enumerate(hidden):
        os.rename(p, os.path.join(later, str(i)))
    store = SnapshotStore(spark, os.path.join(store_root, "stream"), base=small)
    # Manifests alone, one file a run; then rows alone.
    assert _rows(uploads.stream_ingest_uploads(spark, src, store, loaded_at=WHEN)) == []
    os.rename(os.path.join(later, "2"), manifests[1])
    assert _rows(uploads.stream_ingest_uploads(spark, src, store, loaded_at=WHEN)) == []
    for i, p in enumerate(rows):
        os.rename(os.path.join(later, str(i)), p)
    log = uploads.stream_ingest_uploads(spark, src, store, loaded_at=WHEN)
    t = load_tables(spark, small)
    want = t["sheet_rows"].join(t["upload_batches"], "upload_seq", "left_semi").groupBy("upload_seq").count()
    assert _rows(store.read("applied_uploads")) == _rows(want)
    assert log.count() > 0


def test_out_of_order_upload_is_folded_in_order(spark, small, store_root):
    t = load_tables(spark, small)
    batch_store = SnapshotStore(spark, os.path.join(store_root, "batch"), base=small)
    ingest(batch_store, t["sheet_rows"], t["upload_batches"], WHEN)
    seqs = sorted(r[0] for r in t["upload_batches"].select("upload_seq").collect())
    store = SnapshotStore(spark, os.path.join(store_root, "ooo"), base=small)
    ingest(store, t["sheet_rows"], t["upload_batches"].filter(f"upload_seq <> {seqs[1]}"), WHEN)
    ingest(store, t["sheet_rows"], t["upload_batches"], WHEN)
    assert _rows(store.read("students")) == _rows(batch_store.read("students"))
    assert _rows(store.read("load_log")) == _rows(batch_store.read("load_log"))


def test_stream_counts_restart_counts_each_row_once(spark, medium, store_root):
    from placestat.operators.sql import load
    from tests.oracle import duck, same_rows
    src = os.path.join(store_root, "incoming")
    rows = _split(medium, src, "sheet_rows", 3, "upload_seq")
    os.symlink(os.path.join(medium, "upload_batches.parquet"), os.path.join(src, "upload_batches.parquet"))
    later = os.path.join(store_root, "later")
    os.makedirs(later)
    for i, p in enumerate(rows[1:]):
        os.rename(p, os.path.join(later, str(i)))
    store = SnapshotStore(spark, os.path.join(store_root, "counts"), base=medium)
    uploads.stream_upload_counts(spark, src, store, max_files=1)
    for i, p in enumerate(rows[1:]):
        os.rename(os.path.join(later, str(i)), p)
    got = uploads.stream_upload_counts(spark, src, store, max_files=1).collect()
    ok, why = same_rows(got, duck(medium, load("stream_upload_counts")))
    assert ok, why


def test_copies_of_rows_in_later_batches_count_once(spark, store_root):
    rows = sheet(1, 1, "A", ["x"], [("1",), ("",), ("2",)]) + sheet(2, 1, "A", ["x"], [("3",)]) + sheet(1, 2, "B", ["x"], [(" ",)])
    src = os.path.join(store_root, "incoming")
    store = SnapshotStore(spark, os.path.join(store_root, "counts"))
    spark.createDataFrame([], schema_of("upload_batches")).write.parquet(f"{src}/upload_batches.parquet")
    for part in (rows[:2], rows[1:4], rows, rows[:1]):
        spark.createDataFrame(part, schema_of("sheet_rows")).coalesce(1).write.mode("append").parquet(f"{src}/sheet_rows.parquet")
        got = uploads.stream_upload_counts(spark, src, store)
    assert [tuple(r) for r in got.collect()] == [(1, None, None, 2, 4, 2), (2, None, None, 1, 1, 0)]
