"""Cleaning rules on hand-made sheets, including odd rows: blank rows,
serial-only rows, duplicate headers, padded and lower-case roll numbers,
placeholder companies and overflowing numbers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from placestat.functions.cleaning import with_salary
from placestat.operators import clean
from tests.sheets import frames, sheet

SALARIES = [
    ("10k", "1.20"), ("15000", "1.80"), ("Rs. 25000", "3.00"), ("4.5 LPA", "4.50"), ("99.99", "99.99"),
    ("100", "12.00"), ("999", "119.88"), ("1000", "0.12"), ("360000", "43.20"), ("3,60,000", "3.00"),
    ("1.005", "1.00"), ("4.125", "4.13"), ("TBD", "0.00"), ("", "0.00"), ("-2", "-2.00"),
    ("90000000", "10800.00"), ("₹ 30,000", "30.00"), ("INR 12000", "1.44"), ("7.50", "7.50"), ("25k", "3.00"),
]


def test_salary_text_to_lpa(spark):
    df = spark.createDataFrame([(t,) for t, _ in SALARIES], "t string")
    got = {r["t"]: r["v"] for r in with_salary(df, "t", "v").collect()}
    for text, want in SALARIES:
        assert got[text] == Decimal(want), text


def test_headers_aliases_and_blank_rows(spark):
    raw = sheet(1, 1, "Placements",
                ["S.No", "ROLL NO", "Name", "Company", "IT/NON IT", "Package", "__EMPTY", " Phone "],
                [[1, "22B21A0501", "Asha", "Acme", "IT", "7.5", "", "98765"],
                 [2, "", "", "", "", "", "", ""],           # only a serial number: dropped
                 [None, "", "", "", "", "", "", ""],        # all blank: dropped
                 [4, " 22jn1a4201\t", "Bala", "n/a", "non it", "", "", ""]])
    rows, batches = frames(spark, raw, [(1, "a.xlsx", 2024)])
    n = clean.normalize_sheet_rows(rows).orderBy("row_no").collect()
    assert [r["row_no"] for r in n] == [2, 5]
    assert set(n[0]["fields"]) == {"roll_no", "student_name", "company_name", "offer_type", "ctc_lpa", "phone"}
    assert n[1]["fields"]["roll_no"] == "22jn1a4201"
    chk = clean.check_required_columns(rows).collect()
    assert [(r["upload_type"], r["missing"], r["file_ok"]) for r in chk] == [("placements", [], True)]


def test_rightmost_duplicate_header_wins(spark):
    raw = sheet(1, 1, "Placements", ["roll_no", "Roll No", "student_name", "company_name", "ctc_lpa"],
                [["LEFT1", "RIGHT1", "Asha", "Acme", "5"]])
    rows, _ = frames(spark, raw, [(1, "a.xlsx", 2024)])
    assert clean.normalize_sheet_rows(rows).collect()[0]["fields"]["roll_no"] == "RIGHT1"


def test_number_zero_is_blank_for_aliases(spark):
    raw = sheet(1, 1, "Placements", ["roll_no", "student_name", "name", "company", "package"],
                [["R1", 0, "Asha", "Acme", "5"]])
    rows, _ = frames(spark, raw, [(1, "a.xlsx", 2024)])
    f = clean.normalize_sheet_rows(rows).collect()[0]["fields"]
    assert f["student_name"] == "Asha" and "name" not in f and f["company_name"] == "Acme"


def test_routing_by_name_and_position(spark):
    raw = (sheet(1, 1, "Summary", ["x"], [["1"]]) + sheet(1, 2, "K Hub", ["x"], [["1"]])
           + sheet(2, 1, "KHUB", ["x"], [["1"]]))
    rows, _ = frames(spark, raw, [(1, "a", 2024), (2, "b", 2024)])
    got = {(r["upload_seq"], r["upload_type"]): (r["sheet_index"], r["by_name"])
           for r in clean.route_sheets(rows).collect()}
    assert got == {(1, "placements"): (1, False), (1, "fmml"): (2, False), (1, "khub"): (2, True),
                   (2, "placements"): (1, False), (2, "khub"): (1, True)}


def test_missing_required_columns_reject_the_file(spark):
    raw = (sheet(1, 1, "Placements", ["roll_no", "name", "company"], [["R1", "A", "Acme"]])
           + sheet(1, 2, "FMML", ["roll_no", "name"], [["R1", "A"]]))
    rows, batches = frames(spark, raw, [(1, "a", 2024)])
    chk = {r["upload_type"]: (r["missing"], r["file_ok"]) for r in clean.check_required_columns(rows).collect()}
    assert chk == {"placements": (["ctc_lpa"], False), "fmml": ([], False)}
    assert clean.staged_upload_rows(rows, batches).count() == 0


def test_categories_codes_screening_and_quarantine(spark):
    raw = (sheet(1, 1, "Placements",
                 ["roll_no", "student_name", "company_name", "ctc_lpa", "offer_type", "source", "gender",
                  "college", "grad_cgpa", "phone"],
                 [["22jn1a4201", "Asha", "Acme", "5", "non it", "Campus Offer", "f", "", "", ""],
                  ["22ZZ1A0301", "Bala", "Bolt", "5", "Non_IT", "pool drive", "x", "", "", ""],
                  ["22JN1A0", "Chen", "Core", "5", "", "", "", "ABC", "", ""],
                  ["22B21A0501", "Devi", "N/A", "5", "", "", "", "", "", ""],
                  ["", "Eli", "Acme", "5", "", "", "", "", "", ""],
                  ["22B21A0502", "Fay", "Acme", "5", "", "", "", "", "100", "1234567890123456"]])
           + sheet(1, 3, "KHUB", ["roll_no", "student_name", "company_name", "ctc_lpa", "status"],
                   [["22B21A0503", "Gia", "nil", "", "inactive"],
                    ["22B21A0504", "Hal", "Acme", "90000000", ""]])
           + sheet(1, 2, "FMML", ["roll_no", "student_name", "status", "score"],
                   [["22B21A0505", "Ivy", "Incomplete", "85"], ["22B21A0506", "Jo", "dropout", 0]]))
    rows, batches = frames(spark, raw, [(1, "a", 2024)])
    cb = {r["row_no"]: (r["college"], r["branch"])
          for r in clean.derive_college_branch(rows).filter("sheet_index = 1").collect()}
    assert cb[2] == ("KIEW", "CSM") and cb[3] == ("KIET", "MECH") and cb[4] == ("ABC", "CSE")
    cat = {(r["sheet_index"], r["row_no"]): r for r in clean.standardize_categories(rows).collect()}
    assert (cat[(1, 2)]["gender"], cat[(1, 2)]["offer_type"], cat[(1, 2)]["source"]) == ("Female", "Non-IT", "Off-Campus")
    assert (cat[(1, 3)]["gender"], cat[(1, 3)]["offer_type"], cat[(1, 3)]["source"]) == ("Other", "NA", "Pool")
    assert cat[(2, 2)]["status"] == "Completed" and cat[(2, 3)]["status"] == "Dropped"
    assert cat[(3, 2)]["status"] == "Inactive"
    disp = {(r["sheet_index"], r["row_no"]): r["disposition"] for r in clean.screen_rows(rows).collect()}
    assert disp[(1, 5)] == "placeholder" and disp[(1, 6)] == "no_roll" and disp[(3, 2)] == "no_offer"
    q = {(r["sheet_index"], r["row_no"]): r["reasons"] for r in clean.quarantine_invalid_rows(rows, batches).collect()}
    assert q == {(1, 4): ["college"], (1, 7): ["phone_length", "marks_overflow"], (3, 3): ["ctc_overflow"]}
    staged = {(r["upload_type"], r["row_no"]): r for r in clean.staged_upload_rows(rows, batches).collect()}
    assert set(staged) == {("placements", 2), ("placements", 3), ("khub", 2), ("fmml", 2), ("fmml", 3)}
    assert staged[("khub", 2)]["company_name"] is None and staged[("khub", 2)]["ctc_lpa"] is None
    assert staged[("fmml", 2)]["score"] == Decimal("85.00") and staged[("fmml", 3)]["score"] is None
    assert staged[("fmml", 2)]["fmml_batch"] == "FMML-2024"
    assert staged[("placements", 2)]["roll_no"] == "22jn1a4201"


@pytest.mark.parametrize("text,kind,want", [
    ("2024-02-29", "text", "2024-02-29"), ("2023-02-30", "text", None), ("15/06/2025", "text", "2025-06-15"),
    ("45000", "number", "2023-03-15"), ("junk", "text", None), ("", "text", None)])
def test_dates(spark, text, kind, want):
    raw = sheet(1, 1, "Placements", ["roll_no", "student_name", "company_name", "ctc_lpa", "offer_date"],
                [["R1", "A", "Acme", "5", text]], kinds={"offer_date": kind})
    rows, batches = frames(spark, raw, [(1, "a", 2024)])
    r = clean.staged_upload_rows(rows, batches).collect()[0]
    assert (r["offer_date"].isoformat() if r["offer_date"] else None) == want
