"""Approximate jobs stay within their stated error: distinct companies
within 5% (exact under 100), quantiles within one percent of rank."""

from __future__ import annotations

import math

import pytest

from placestat.plans import jobs
from tests.oracle import duck


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_distinct_companies_error_bound(spark, request, folder):
    path = request.getfixturevalue(folder)
    exact = {(y, b): n for y, b, n in duck(path, """
        SELECT s.passout_year, s.branch, COUNT(DISTINCT lower(trim(p.company_name)))
        FROM placements p JOIN students s ON s.roll_no = p.roll_no GROUP BY 1, 2""")}
    got = {(r["passout_year"], r["branch"]): r["companies"]
           for r in jobs.approx_distinct_companies(spark, path).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_quantiles_within_rank_window(spark, request, folder):
    path = request.getfixturevalue(folder)
    values = {}
    for y, v in duck(path, """SELECT s.passout_year, p.ctc_lpa FROM placements p
                              JOIN students s ON s.roll_no = p.roll_no WHERE p.ctc_lpa IS NOT NULL"""):
        values.setdefault(y, []).append(v)
    for r in jobs.approx_ctc_quantiles(spark, path).collect():
        vs = sorted(values[r["passout_year"]])
        n = len(vs)
        assert r["n"] == n
        for q, name in ((0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            lo = min(max(1, math.floor((q - 0.01) * n)), n)
            hi = min(max(1, math.ceil((q + 0.01) * n)), n)
            assert r[name] in vs[lo - 1:hi], (r["passout_year"], name)
