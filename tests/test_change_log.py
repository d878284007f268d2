"""The change log against the stored tables before and after a load, and a model of single uploads."""

import pytest

from placestat.operators.change_log import upload_change_log
from placestat.plans.ingest import LoadPlan
from placestat.sources.tables import load_tables
from tests.models import apply_rows

SKIP = {"roll_no", "created_at", "placement_id", "_new"}


def state(students, offers):
    found = {("students", roll, ""): row for roll, row in students.items()}
    found |= {("placements", roll, company): row for (roll, company), row in offers.items()}
    return {(*key, c): str(v) for key, row in found.items() for c, v in row.items() if c not in SKIP and v is not None}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_log_is_what_a_row_by_row_load_changes(spark, request, folder):
    t = load_tables(spark, request.getfixturevalue(folder))
    staged = LoadPlan(t["sheet_rows"], t["upload_batches"]).staged()
    rows = [r.asDict() for r in staged.collect()]
    students = {r.roll_no: r.asDict() for r in t.students.collect()}
    offers = {(r.roll_no, r.company_name.lower()): r.asDict() for r in t.placements.collect()}
    want, before = set(), state(students, offers)
    for seq in sorted({r["upload_seq"] for r in rows}):
        there = {k[:3] for k in before}
        apply_rows(students, offers, {}, {}, [r for r in rows if r["upload_seq"] == seq])
        after = state(students, offers)
        want |= {(seq, *k, "update" if k[:3] in there else "insert", before.get(k), after.get(k))
                 for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
        before = after
    got = [tuple(r) for r in upload_change_log(t, staged).collect()]
    assert len(got) == len(set(got)) and set(got) == want
