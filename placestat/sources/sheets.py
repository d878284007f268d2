"""Decode uploaded .xlsx and .csv files into raw sheet rows.

Files come as a DataFrame of key, name and content, from a table of uploads
or from a folder.  Executors decode a workbook as a whole (it cannot be
split); a CSV file is first cut between records, so that many tasks can share
a large one.  Rows are passed on in small batches, so a large file's decoded
rows are never held together.  A file that cannot be decoded gives one row
with the reason instead of ending the job.

A name ending in .csv is UTF-8 text with one sheet, Sheet1; anything else is
a workbook, read from its XML parts with the standard library.  Row 1 is the
header of a sheet.  An empty header, or a cell beyond the header, reads
__EMPTY, and a missing cell is an empty text.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from functools import partial
from itertools import islice
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestat.functions.common import ws_trim

Cells = dict[int, tuple[str, str]]  # column -> (text, kind)
Row = tuple[int, str, int, list[dict[str, str]]]
ROWS_AT_ONCE = 2000
PIECE = 1 << 20  # characters of a CSV file that are decoded together
CELL = pa.struct([("header", pa.string()), ("text", pa.string()), ("kind", pa.string())])
DECODED = pa.schema([("file_id", pa.int64()), ("sheet_index", pa.int32()), ("sheet_name", pa.string()),
                     ("row_no", pa.int64()), ("cells", pa.list_(CELL)), ("error", pa.string())])
PIECES = pa.schema([("file_id", pa.int64()), ("file_name", pa.string()), ("content", pa.binary()),
                    ("header", pa.list_(pa.string())), ("first_row", pa.int64()), ("error", pa.string())])
PIECES_DDL = "file_id bigint, file_name string, content binary, header array<string>, first_row bigint, error string"
DECODED_DDL = ("file_id bigint, sheet_index int, sheet_name string, row_no bigint, "
               "cells array<struct<header:string,text:string,kind:string>>, error string")


def column_index(reference: str) -> int:
    """Position of a cell reference's column: 0 for A7, 26 for AA7."""
    n = 0
    for letter in re.match(r"[A-Z]+", reference).group():
        n = n * 26 + ord(letter) - 64
    return n - 1


def number_text(value: str) -> str:
    """Plain decimal text of a stored number: whole numbers as they are, others in their shortest form."""
    value = value.strip()
    if re.fullmatch(r"-?\d+", value):
        return value
    text = format(Decimal(repr(float(value))), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def _texts(element: ET.Element) -> str:
    """Text of a string item, plain or in formatted runs, without phonetic hints."""
    return "".join(t.text or "" for path in ("{*}t", "{*}r/{*}t") for t in element.findall(path))


def _elements(book: zipfile.ZipFile, part: str, name: str) -> Iterator[ET.Element]:
    """Each finished element of that name in a part; its content is dropped after use."""
    with book.open(part) as stream:
        for _, element in ET.iterparse(stream):
            if element.tag.rpartition("}")[2] == name:
                yield element
                element.clear()


def _cell(c: ET.Element, shared: list[str]) -> tuple[str, str] | None:
    kind, value = c.get("t", "n"), c.findtext("{*}v")
    if kind == "inlineStr":
        return _texts(c.find("{*}is")), "text"
    if value is None:
        return None
    if kind == "s":
        return shared[int(value)], "text"
    if kind == "b":
        return "true" if value == "1" else "false", "boolean"
    return (number_text(value), "number") if kind == "n" else (value, "text")


def _workbook_rows(book: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, Cells]]:
    number = 0
    for row in _elements(book, part, "row"):
        number = int(row.get("r", number + 1))
        cells, at = {}, -1
        for c in row.findall("{*}c"):
            at = column_index(c.get("r")) if c.get("r") else at + 1
            if (cell := _cell(c, shared)) is not None:
                cells[at] = cell
        yield number, cells


def workbook_sheets(content: bytes) -> Iterator[tuple[str, Iterator[tuple[int, Cells]]]]:
    """(name, numbered rows) of every sheet in workbook order."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        parts = set(book.namelist())
        strings = "xl/sharedStrings.xml"
        shared = [_texts(item) for item in _elements(book, strings, "si")] if strings in parts else []
        targets = {r.get("Id"): r.get("Target") for r in ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))}
        for sheet in ET.fromstring(book.read("xl/workbook.xml")).findall("{*}sheets/{*}sheet"):
            link = next(v for k, v in sheet.attrib.items() if k.endswith("}id"))
            part = targets[link].lstrip("/")
            yield sheet.get("name"), _workbook_rows(book, part if part in parts else f"xl/{part}", shared)


def _is_csv(name: str) -> bool:
    return name.strip().lower().endswith(".csv")


def _named(header: list[str], cells: Cells) -> list[dict[str, str]]:
    """Every cell up to the end of the row or of the header, under its header."""
    return [{"header": header[j] if j < len(header) and header[j] else "__EMPTY", "text": text, "kind": kind}
            for j in range(max(max(cells) + 1, len(header))) for text, kind in [cells.get(j, ("", "text"))]]


def csv_pieces(content: bytes, size: int = PIECE) -> Iterator[tuple[list[str], int, str]]:
    """(header, number of the first row, text) of pieces of a CSV file that hold whole records.

    The reader that decodes the pieces also finds where records end, so line
    breaks and quotes inside fields mean the same to both.  A piece ends with
    the record that brings it to `size` characters.
    """
    csv.field_size_limit(sys.maxsize)
    held, header, first = io.StringIO(newline=""), None, 1

    def lines() -> Iterator[str]:
        for line in io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline=""):
            held.write(line)
            yield line

    for number, record in enumerate(csv.reader(lines()), 1):
        header = record if header is None else header
        if held.tell() >= size:
            yield header, first, held.getvalue()
            held, first = io.StringIO(newline=""), number + 1
    if held.tell():
        yield header or [], first, held.getvalue()


def piece_rows(header: list[str], first: int, text: str) -> Iterator[Row]:
    """Rows of one piece of a CSV file."""
    csv.field_size_limit(sys.maxsize)
    for number, line in enumerate(csv.reader(io.StringIO(text, newline="")), first):
        if number > 1 and line:
            yield 1, "Sheet1", number, _named(header, {j: (value, "text") for j, value in enumerate(line)})


def workbook_rows(content: bytes) -> Iterator[Row]:
    for index, (sheet, rows) in enumerate(workbook_sheets(content), 1):
        header: list[str] = []
        for number, cells in rows:
            if number == 1:
                header = [cells[j][0] if j in cells else "" for j in range(max(cells, default=-1) + 1)]
            elif cells:
                yield index, sheet, number, _named(header, cells)


def file_rows(name: str, content: bytes) -> Iterator[Row]:
    """(sheet_index, sheet_name, row_no, cells) of every row below the headers of one file."""
    if _is_csv(name):
        return (row for piece in csv_pieces(content) for row in piece_rows(*piece))
    return workbook_rows(content)


def _batches(file_id: int, rows: Iterator[Row]) -> Iterator[pa.RecordBatch]:
    """Rows of one file or piece in batches; what stops the decoding comes as a last row."""
    while True:
        held, error = [], None
        try:
            for row in islice(rows, ROWS_AT_ONCE):
                held.append((file_id, *row, None))
        except Exception as e:  # whatever a damaged file raises is the reason it is reported with
            error = _reason(e)
            held.append((file_id, None, None, None, None, error))
        yield pa.RecordBatch.from_pylist([dict(zip(DECODED.names, row)) for row in held], DECODED)
        if error or len(held) < ROWS_AT_ONCE:
            return


def _reason(e: Exception) -> str:
    return f"{type(e).__name__}: {e}"


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Workbooks as they are, CSV files in pieces."""
    def piece(*values) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(PIECES.names, values))], PIECES)

    for batch in batches:
        for file_id, name, content in zip(*batch.columns):
            file_id, name, content = file_id.as_py(), name.as_py() or "", content.as_py() or b""
            if not _is_csv(name):
                yield piece(file_id, name, content, None, 1, None)
                continue
            try:
                for header, first, text in csv_pieces(content, size):
                    yield piece(file_id, name, text.encode(), header, first, None)
            except Exception as e:  # as for workbooks, the reason is reported
                yield piece(file_id, name, None, None, 0, _reason(e))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for values in zip(*batch.columns):
            file_id, name, content, header, first, error = (v.as_py() for v in values)
            if error:
                yield pa.RecordBatch.from_pylist([{"file_id": file_id, "error": error}], DECODED)
            else:
                yield from _batches(file_id, piece_rows(header, first, content.decode()) if _is_csv(name) else workbook_rows(content))


def decode_files(files: DataFrame, piece: int = PIECE) -> DataFrame:
    """Raw rows of `files` (file_id, file_name, content), and a row with `error` per unreadable file.

    An unreadable file may have given some rows before its damaged part;
    `readable_rows` leaves them out.  CSV files are dealt to tasks in pieces
    of about `piece` characters.
    """
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = files.select("file_id", "file_name", "content").mapInArrow(partial(_cut, size=piece), PIECES_DDL)
    return pieces.repartition(parts, "file_id", "first_row").mapInArrow(_decode, DECODED_DDL)


def readable_rows(decoded: DataFrame) -> DataFrame:
    """Rows of the files that were decoded to their end, keyed as uploads."""
    broken = decoded.filter(F.col("error").isNotNull()).select("file_id").distinct()
    return decoded.join(broken, "file_id", "left_anti").select(
        F.col("file_id").alias("upload_seq"), "sheet_index", "sheet_name", "row_no", "cells")


def files_in_folder(spark: SparkSession, path: str) -> DataFrame:
    """(file_id, file_name, content) of every .xlsx and .csv file under `path`, at any depth.

    The id is a hash of the whole path, so equal names in two folders are two files.
    """
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .filter(F.lower(ws_trim(F.col("path"))).rlike(r"\.(xlsx|csv)$")))
    return found.select(F.xxhash64("path").alias("file_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
