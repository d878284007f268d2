"""Properties of loads, deletes and reports that hold for any input."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from placestat.operators import audits, deletes, reports
from placestat.plans.ingest import ingest
from placestat.plans.store import SnapshotStore
from placestat.sources.tables import load_tables

WHEN = datetime(2030, 1, 1)
DATA = ["students", "placements", "fmml_participation", "khub_participation"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def _root(spark):
    base = spark.conf.get("spark.checkpoint.dir").replace("file:", "")
    return tempfile.mkdtemp(prefix="placestat-prop-", dir=base if os.path.isdir(base) else None)


def test_loading_the_same_files_again_changes_only_history(spark, small):
    t = load_tables(spark, small)
    store = SnapshotStore(spark, _root(spark), base=small)
    ingest(store, t["sheet_rows"], t["upload_batches"], WHEN)
    before = {n: _rows(store.read(n)) for n in DATA}
    history = store.read("upload_history").count()
    shift = t["upload_batches"].agg(F.max("upload_seq")).collect()[0][0]
    again_rows = t["sheet_rows"].withColumn("upload_seq", F.col("upload_seq") + F.lit(shift))
    again = t["upload_batches"].withColumn("upload_seq", F.col("upload_seq") + F.lit(shift))
    log = ingest(store, again_rows, again, WHEN)
    for n in DATA:
        assert _rows(store.read(n)) == before[n], n
    added = log.filter(F.col("upload_seq") > shift).count()
    assert store.read("upload_history").count() == history + added
    assert log.filter(F.col("rows") != F.col("added") + F.col("skipped")).count() == 0


def test_deletes_leave_no_orphans(spark, odd):
    t = load_tables(spark, odd)
    orphans_before = audits.orphan_child_rows(t).count()
    for kind in deletes.CLEAR_TYPES:
        new = t.with_tables(**deletes.clear_year(t, 2024, kind))
        assert audits.orphan_child_rows(new).count() <= orphans_before
    dropped = t.with_tables(**deletes.drop_cohort(t, 2024))
    assert dropped.students.filter("passout_year = 2024").count() == 0
    assert dropped.intake.filter("passout_year = 2024").count() == 0


def test_reports_do_not_depend_on_partitioning(spark, medium):
    t = load_tables(spark, medium)
    jobs = [reports.year_summary, reports.placement_rate, reports.fmml_impact, reports.company_summary,
            reports.offer_type_stats, reports.fmml_detail]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [_rows(j(t)) for j in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = [_rows(j(t)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b
