"""The set-based merges equal a row-by-row model of the upsert rules, on
the real upload rows (repeated copies, later corrections, stored keys)."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from placestat.plans.ingest import LoadPlan, merged_tables
from placestat.sources.tables import load_tables
from tests.models import apply_rows


@pytest.fixture(scope="module", params=["small", "odd"])
def loaded(request, spark):
    path = request.getfixturevalue(request.param)
    t = load_tables(spark, path)
    staged = LoadPlan(t["sheet_rows"], t["upload_batches"]).staged()
    when = datetime(2030, 1, 1)
    return t, staged, merged_tables(t, staged, when), when


def _model(t, staged):
    students = {r["roll_no"]: {**r.asDict(), "_new": False} for r in t.students.collect()}
    offers = {(r["roll_no"], r["company_name"].lower()): {**r.asDict(), "_new": False}
              for r in t.placements.collect()}
    fmml = {(r["roll_no"], r["fmml_batch"]): {**r.asDict(), "_new": False}
            for r in t.fmml.collect() if r["fmml_batch"] is not None}
    khub = {(r["roll_no"], r["activity_type"]): {**r.asDict(), "_new": False}
            for r in t.khub.collect() if r["activity_type"] is not None}
    apply_rows(students, offers, fmml, khub, [r.asDict() for r in staged.collect()])
    return students, offers, fmml, khub


def test_students_offers_fmml_khub_match_model(loaded):
    t, staged, out, when = loaded
    students, offers, fmml, khub = _model(t, staged)
    got_s = {r["roll_no"]: r for r in out["students"].collect()}
    assert set(got_s) == set(students)
    for k, m in students.items():
        g = got_s[k]
        for c in ("name", "college", "branch", "passout_year", "gender", "tenth_pct", "twelfth_pct",
                  "grad_cgpa", "phone", "email"):
            assert g[c] == m[c], (k, c, g[c], m[c])
        if m["_new"]:
            assert g["created_at"] == when
    got_o = {(r["roll_no"], r["company_name"].lower()): r for r in out["placements"].collect()}
    assert set(got_o) == set(offers)
    for k, m in offers.items():
        for c in ("company_name", "ctc_lpa", "offer_type", "role", "source", "offer_date"):
            assert got_o[k][c] == m[c], (k, c, got_o[k][c], m[c])
        if not m["_new"]:
            assert got_o[k]["placement_id"] == m["placement_id"]
    ids = [r["placement_id"] for r in got_o.values()]
    assert len(ids) == len(set(ids))
    got_f = {(r["roll_no"], r["fmml_batch"]): r for r in out["fmml_participation"].collect()
             if r["fmml_batch"] is not None}
    assert set(got_f) == set(fmml)
    for k, m in fmml.items():
        for c in ("status", "module_name", "score", "certificate_id", "completion_date"):
            assert got_f[k][c] == m[c], (k, c)
    got_k = out["khub_participation"].collect()
    assert len({r["id"] for r in got_k}) == len(got_k)
    placement_rows = {(r["roll_no"], r["activity_type"]): r for r in got_k if r["activity_type"] is not None}
    for k, m in khub.items():
        assert placement_rows[k]["status"] == m["status"]


def test_null_batch_rows_pass_through(loaded):
    t, _, out, _ = loaded
    before = t.fmml.filter(F.col("fmml_batch").isNull()).count()
    assert out["fmml_participation"].filter(F.col("fmml_batch").isNull()).count() == before
