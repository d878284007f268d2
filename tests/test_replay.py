"""Uploads that come late, in parts or are withdrawn leave the tables that a load in order gives.

All names, roll numbers and companies in these rows are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from placestat.plans import jobs
from placestat.plans.ingest import ingest
from placestat.plans.store import SnapshotStore, new_run_root
from tests.sheets import frames, sheet

OFFER = ["roll_no", "student_name", "company_name", "ctc_lpa", "phone", "source"]
CLUB = ["roll_no", "student_name", "company_name", "ctc_lpa", "status"]
COURSE = ["roll_no", "student_name", "fmml_batch", "status", "score"]
RAW = (
    sheet(1, 1, "Placements", OFFER, [("22B21A0501", "Ann Late", "acme", "9", "91", "Pool"), ("22B21A0502", "Bo Late", "Bolt", "4", "92", "Pool"),
                                      ("22B21A0503", "Cy Only", "Crux", "5", "93", "")])
    + sheet(1, 2, "FMML", COURSE, [("22B21A0501", "Ann Late", "F1", "dropped", "40"), ("22B21A0504", "Di Only", "F1", "", "")])
    + sheet(1, 3, "KHUB", CLUB, [("22B21A0502", "Bo Late", "Bolt", "4", "inactive"), ("22B21A0505", "Ed Late", "", "", "completed")])
    + sheet(2, 1, "Placements", OFFER, [("22B21A0501", "Ann New", "ACME", "7", "", "Off"), ("22B21A0506", "Flo", "Dyne", "6", "96", "")])
    + sheet(3, 1, "Placements", OFFER, [("22B21A0502", "Bo New", "Bolt", "3", "", ""), ("22B21A0506", "Flo", "Dyne", "8", "97", "Pool")])
    + sheet(3, 2, "FMML", COURSE, [("22B21A0501", "Ann New", "F1", "completed", "")])
    + sheet(3, 3, "KHUB", CLUB, [("22B21A0505", "Ed New", "Bolt", "2", "active")]))


@pytest.fixture(scope="module")
def uploads(spark):
    return frames(spark, RAW, [(1, "a.xlsx", 2026), (2, "b.xlsx", 2026), (3, "c.xlsx", 2027)])


def test_late_upload_brings_no_deleted_student_back(spark, small, uploads):
    rows, batches = uploads
    root = new_run_root(spark, "deleted")
    ingest(SnapshotStore(spark, root, base=small), rows, batches.filter("upload_seq = 2"))
    jobs.clear_year(spark, small, 2026, store_root=root)
    store = SnapshotStore(spark, root, base=small)
    ingest(store, rows, batches)
    students = {r.roll_no: r for r in store.read("students").filter("passout_year >= 2026").collect()}
    # Upload 3 came after the deletion; what upload 1 says of students deleted before stays away.
    assert students["22B21A0501"].name == "Ann New" and students["22B21A0501"].phone is None
    assert students["22B21A0506"].phone == "97" and students["22B21A0503"].name == "Cy Only"
    offers = store.read("placements").filter(F.col("roll_no") == "22B21A0501")
    assert offers.count() == 0
