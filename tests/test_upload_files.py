"""Uploaded files: decoding, and loading them run after run into one store.

All names, roll numbers and companies in the files are made up for the tests.
"""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from placestat.plans.ingest import ingest, load_files
from placestat.plans.store import SnapshotStore, new_run_root
from placestat.sources.sheets import csv_pieces, decode_files, file_rows, files_in_folder, number_text, readable_rows

SHEET_XML = '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{}</sheetData></worksheet>'
FILES = "file_id bigint, file_name string, passout_year int, uploaded_by bigint, content binary"


def workbook(sheets: dict[str, str], shared: str = "") -> bytes:
    """A workbook of sheets given as XML rows."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
        book.writestr("xl/workbook.xml", f'<workbook xmlns="x" xmlns:r="{rel}"><sheets>' + "".join(
            f'<sheet name="{name}" sheetId="{i}" r:id="r{i}"/>' for i, name in enumerate(sheets)) + "</sheets></workbook>")
        book.writestr("xl/_rels/workbook.xml.rels", "<Relationships>" + "".join(
            f'<Relationship Id="r{i}" Target="worksheets/sheet{i}.xml"/>' for i in range(len(sheets))) + "</Relationships>")
        book.writestr("xl/sharedStrings.xml", f"<sst>{shared}</sst>")
        for i, rows in enumerate(sheets.values()):
            book.writestr(f"xl/worksheets/sheet{i}.xml", SHEET_XML.format(rows))
    return out.getvalue()


def cells_of(name: str, content: bytes) -> list:
    return [(i, s, n, [(c["header"], c["text"], c["kind"]) for c in cells]) for i, s, n, cells in file_rows(name, content)]


@pytest.mark.parametrize("stored, text", [
    ("12", "12"), ("7.2000000000000002", "7.2"), ("1E-3", "0.001"), ("1e+20", "100000000000000000000"),
    ("9876543210123456789", "9876543210123456789"), ("5.0", "5"), ("-0.5", "-0.5")])
def test_numbers_read_as_plain_decimals(stored, text):
    assert number_text(stored) == text


def test_workbook_cells():
    book = workbook({"Placed": '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>ctc</t></is></c></row>'
                               '<row r="4"><c r="A4" t="s"><v>1</v></c><c r="C4"><v>6.5</v></c><c r="E4" t="b"><v>1</v></c></row>'},
                    "<si><t>Roll No</t></si><si><r><t>21</t></r><r><t>A9</t></r><rPh><t>x</t></rPh></si>")
    assert cells_of("list.xlsx", book) == [(1, "Placed", 4, [
        ("Roll No", "21A9", "text"), ("__EMPTY", "", "text"), ("ctc", "6.5", "number"),
        ("__EMPTY", "", "text"), ("__EMPTY", "true", "boolean")])]


def test_csv_cells():
    text = '﻿Roll No,,ctc\r\n"a\r\nb",1\r\n\r\nc,2,3,4\r\n'.encode()
    assert cells_of(" List.CSV ", text) == [
        (1, "Sheet1", 2, [("Roll No", "a\r\nb", "text"), ("__EMPTY", "1", "text"), ("ctc", "", "text")]),
        (1, "Sheet1", 4, [("Roll No", "c", "text"), ("__EMPTY", "2", "text"), ("ctc", "3", "text"), ("__EMPTY", "4", "text")])]


def test_large_csv_is_decoded_in_pieces(spark):
    fields = ["plain", "", '5" pipe', '"quoted, with comma"', '"line\nbreak"', '"a ""word"" and\r\nmore"', '"open" end', "é"]
    lines = [",".join(fields[(i * k) % len(fields)] for k in (1, 3, 5)) for i in range(400)]
    content = ("\ufeffname,,city\r\n" + "".join(line + ("\n", "\r\n", "\r", "\n\n")[i % 4] for i, line in enumerate(lines))).encode()
    whole = [(n, [(c["header"], c["text"]) for c in cells]) for _, _, n, cells in file_rows("a.csv", content)]
    assert len(whole) == 400
    pieces = list(csv_pieces(content, 300))
    assert len(pieces) > 10 and max(len(text) for *_, text in pieces) < 400
    files = spark.createDataFrame([(1, "a.csv", 2024, 1, content), (2, "b.csv", 2024, 1, content + b"\xff")], FILES)
    decoded = decode_files(files, piece=300)
    got = sorted((r.row_no, [(c.header, c.text) for c in r.cells]) for r in readable_rows(decoded).collect())
    assert got == whole
    assert decoded.filter("file_id = 1").select(F.spark_partition_id()).distinct().count() > 1


def test_unreadable_files_are_reported_and_give_no_rows(spark):
    late = workbook({"a": '<row r="1"><c r="A1"><v>1</v></c></row><row r="2"><c r="A2"><v>2</v></c></row><broken'})
    files = spark.createDataFrame([
        (1, "cut.xlsx", 2024, 1, workbook({"a": ""})[:60]), (2, "bytes.csv", 2024, 1, b"a\n\xff\n"), (3, "none.csv", 2024, 1, None),
        (4, "late.xlsx", 2024, 1, late), (5, "good.csv", 2024, 1, b"a\nb\n"), (6, None, 2024, 1, b"a\nb\n")], FILES)
    decoded = decode_files(files)
    assert {r.file_id for r in decoded.filter("error is not null").collect()} == {1, 2, 4, 6}
    assert [(r.upload_seq, r.row_no) for r in readable_rows(decoded).collect()] == [(5, 2)]


def test_files_of_a_folder(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    for path in ("a.csv", "sub/a.csv", "notes.txt"):
        (tmp_path / path).write_bytes(b"h\nv\n")
    found = files_in_folder(spark, str(tmp_path)).collect()
    assert [r.file_name for r in found] == ["a.csv", "a.csv"] and len({r.file_id for r in found}) == 2


def stored(store: SnapshotStore, name: str, drop: tuple[str, ...] = ()) -> list:
    return sorted(map(str, store.read(name).drop("created_at", "updated_at", "uploaded_at", *drop).collect()))


def test_runs_in_order_end_as_one_load_of_the_same_rows(spark, small):
    files = spark.read.parquet(f"{small}/upload_files.parquet")
    middle = sorted(r.file_id for r in files.select("file_id").collect())[files.count() // 2]
    stepwise = SnapshotStore(spark, new_run_root(spark, "files"), base=small)
    load_files(stepwise, files.filter(F.col("file_id") < middle))
    version = stepwise.manifest()[0]
    stepwise.stage(version + 1, {"students": stepwise.read("students").limit(1)})  # a run that stopped before publishing
    report = load_files(stepwise, files).collect()
    assert load_files(stepwise, files).count() == len(report) == files.count()
    assert stepwise.manifest()[0] == version + 1

    at_once = SnapshotStore(spark, new_run_root(spark, "files"), base=small)
    rows = readable_rows(decode_files(files)).checkpoint()
    log = ingest(at_once, rows, files.withColumnRenamed("file_id", "upload_seq")).collect()
    for name in ("students", "placements", "fmml_participation", "khub_participation"):
        drop = () if name == "students" else (("placement_id",) if name == "placements" else ("id",))
        assert stored(stepwise, name, drop) == stored(at_once, name, drop)
    for name in ("quarantined_rows", "rejected_files"):
        assert stored(stepwise, name) == stored(at_once, name)
    counts = {r.file_id: (r.rows, r.added, r.skipped) for r in report}
    for file_id, got in counts.items():
        own = [r for r in log if r.upload_seq == file_id]
        assert got == tuple(sum(r[c] for r in own) for c in ("rows", "added", "skipped"))
    turned = {r.upload_seq for r in stepwise.read("rejected_files").collect()}
    assert {r.file_id for r in report if r.status == "rejected"} == turned
    assert stepwise.has("placement_overview")


def test_reports_stay_when_every_earlier_upload_was_rejected(spark, small):
    files = spark.createDataFrame([(i, f"{i}.csv", 2024, 1, b"a\nb\n") for i in (1, 2)], FILES)
    rows = readable_rows(decode_files(files))
    store = SnapshotStore(spark, new_run_root(spark, "rejected"), base=small)
    for last in (1, 2):
        ingest(store, rows, files.filter(F.col("file_id") <= last).withColumnRenamed("file_id", "upload_seq"))
        assert {r.upload_seq for r in store.read("rejected_files").collect()} == set(range(1, last + 1))
