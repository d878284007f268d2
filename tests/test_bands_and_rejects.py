"""Salary bands at their bounds, the top list against a plain model, and what a load rejects."""

from decimal import Decimal

from pyspark.sql import functions as F

from placestat.config import DEFAULT_RULES
from placestat.plans import jobs
from placestat.plans.ingest import ingest
from placestat.plans.store import SnapshotStore, new_run_root
from placestat.sources.tables import load_tables
from placestat.operators import reports


def test_salary_bands_on_and_beside_each_bound(spark, small):
    bounds = [Decimal(str(low)) for low, *_ in DEFAULT_RULES.ctc_bands]
    salaries = sorted({x for b in bounds for x in (b, b - Decimal("0.01")) if x >= 0})
    t = load_tables(spark, small)
    cols = t.placements.columns
    offer = t.placements.filter("company_name = 'Trivance Infotech'").limit(1)
    offers = offer.crossJoin(F.broadcast(spark.createDataFrame([(s,) for s in salaries], "s decimal(6,2)"))).withColumn(
        "ctc_lpa", F.col("s")).select(cols)
    want = {}
    for s in salaries:
        band = next((label for low, label, *_ in DEFAULT_RULES.ctc_bands if s >= Decimal(str(low))), None)
        want[band] = want.get(band, 0) + 1
    got = {r.salary_band: r.offer_count for r in reports.ctc_bands(t.with_tables(placements=offers)).collect()}
    assert {k: v for k, v in want.items() if k is not None}.items() <= got.items()
    assert sum(got.values()) == len(salaries)


def test_load_publishes_what_it_rejects_and_survives_a_stop(spark, small):
    rows, batches = (spark.read.parquet(f"{small}/{n}.parquet") for n in ("sheet_rows", "upload_batches"))
    last = batches.agg(F.max("upload_seq")).first()[0]
    store = SnapshotStore(spark, new_run_root(spark, "stopped"), base=small)
    store.stage(store.next_version(), {"students": store.read("students").limit(3)})  # a load that stopped here
    ingest(store, rows.filter(F.col("upload_seq") < last), batches)
    assert store.read("applied_uploads").filter(F.col("upload_seq") == last).count() == 0
    log = ingest(store, rows, batches)
    assert {tuple(r) for r in log.collect()} == {tuple(r) for r in jobs.ingest_uploads(spark, small).collect()}
    want = jobs.quarantine_invalid_rows(spark, small).count()
    assert store.read("quarantined_rows").count() == want > 0
    files = store.read("rejected_files").collect()
    assert {tuple(map(str, r)) for r in files} == {tuple(map(str, r)) for r in jobs.rejected_files(spark, small).collect()}
    assert all(r.missing and not set(r.missing) & set(r.present) for r in files)
