"""Summaries refreshed for touched groups only equal summaries of all students.

All names, roll numbers and companies in these rows are made up for the tests.
"""

from placestat.operators.views import summary_changes
from placestat.plans.ingest import ingest, summaries, withdraw
from placestat.plans.store import SnapshotStore, new_run_root
from tests.sheets import frames, sheet

OFFER = ["roll_no", "student_name", "college", "branch", "company_name", "ctc_lpa", "source"]
KEYS, FIGURES = ("branch", "passout_year", "college"), ("placed_students", "fmml_placed", "khub_students", "max_ctc")


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_loads_and_withdrawals_refresh_the_groups_they_touch(spark, small):
    store = SnapshotStore(spark, new_run_root(spark, "refresh"), base=small)
    store.commit(summaries(store.tables()))
    groups = sorted(tuple(r) for r in store.read("branch_placement_summary").select("college", "branch", "passout_year").collect())
    (college, branch, year), other = groups[0], groups[-1]
    known = store.read("students").filter(f"passout_year = {other[2]}").orderBy("roll_no").first().roll_no
    raw = (sheet(1, 1, "Placements", OFFER, [("X1", "Ann", college, branch, "Acme", "99", "Pool"), ("X2", "Bo", college, branch, "Bolt", "4", "KHUB")])
           + sheet(2, 1, "Placements", OFFER, [("X1", "Ann", *other[:2], "Crux", "5", "Pool"), (known, "Cy", college, branch, "Crux", "98", "Pool")]))
    rows, batches = frames(spark, raw, [(1, "a.xlsx", year), (2, "b.xlsx", other[2])])
    first = store.read("branch_placement_summary")
    for step in (lambda: ingest(store, rows, batches.filter("upload_seq = 1")), lambda: ingest(store, rows, batches), lambda: withdraw(store, 1)):
        before = {tuple(r[k] for k in KEYS): r for r in store.read("branch_placement_summary").collect()}
        old = store.read("branch_placement_summary")
        step()
        for name, whole in summaries(store.tables()).items():
            assert rows_of(store.read(name)) == rows_of(whole), name
        after = {tuple(r[k] for k in KEYS): r for r in store.read("branch_placement_summary").collect()}
        changed = [tuple(r) for r in summary_changes(old, store.read("branch_placement_summary")).collect()]
        want = [(*k, *[r[f] for f in FIGURES for r in (before[k], after[k])]) for k in before
                if any(before[k][f] != after[k][f] for f in FIGURES)]
        assert sorted(changed) == sorted(want) and want
    assert summary_changes(first, first).isEmpty()
