"""Build small raw-sheet inputs for tests.  All names, roll numbers and
companies in these rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from placestat.schemas import schema_of


def sheet(upload_seq, sheet_index, sheet_name, headers, rows, kinds=None):
    """Raw rows of one sheet; row numbers start at 2 below the header."""
    out = []
    for n, values in enumerate(rows):
        cells = []
        for j, (h, v) in enumerate(zip(headers, values)):
            k = (kinds or {}).get(h, "number" if isinstance(v, (int, float)) and not isinstance(v, bool) else "text")
            cells.append((h, "" if v is None else str(v), k))
        out.append((upload_seq, sheet_index, sheet_name, n + 2, cells))
    return out


def frames(spark, raw, batches):
    rows = spark.createDataFrame(raw, schema_of("sheet_rows"))
    b = spark.createDataFrame(
        [(seq, name, year, 1, datetime(2024, 1, 1)) for seq, name, year in batches], schema_of("upload_batches"))
    return rows, b
