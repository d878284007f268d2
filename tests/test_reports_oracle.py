"""Every report with a DuckDB statement of its result must agree with it,
row for row, on the regular tables and on the odd ones (nulls, repeated
keys, orphans)."""

from __future__ import annotations

import pytest

from placestat.operators.sql import oracle_queries
from placestat.plans import jobs
from tests.oracle import duck, same_rows

ORACLES = oracle_queries()
ORDERED = {"top_packages", "search_placements", "list_intake",
           "company_summary", "company_summary_corrected", "upload_history_report"}


@pytest.mark.parametrize("name", sorted(n for n in ORACLES if hasattr(jobs, n)))
@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_matches_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, path).collect()
    want = duck(path, ORACLES[name])
    ok, why = same_rows(got, want, ordered=name in ORDERED)
    assert ok, f"{name} @ {folder}: {why}"
