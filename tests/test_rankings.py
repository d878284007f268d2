"""The highest offers, against a plain model over the stored rows."""

from __future__ import annotations

from collections import Counter

from placestat.operators.reports import top_packages
from placestat.sources.tables import load_tables


def test_top_packages_repeat_by_programme_rows(spark, odd):
    t = load_tables(spark, odd)
    names = {r.roll_no: r.name for r in t.students.select("roll_no", "name").collect()}
    fmml, khub = (Counter(r.roll_no for r in df.select("roll_no").collect()) for df in (t.fmml, t.khub))
    offers = [r for r in t.placements.collect() if r.roll_no in names and (r.company_name or "").strip()
              and r.company_name.strip().upper() not in t.rules.placeholder_companies]
    offers.sort(key=lambda r: (r.ctc_lpa is not None, -(r.ctc_lpa or 0), r.placement_id))
    want = [(r.placement_id, names[r.roll_no], r.ctc_lpa, fmml[r.roll_no] > 0, khub[r.roll_no] > 0) for r in offers
            for _ in range(max(1, fmml[r.roll_no]) * max(1, khub[r.roll_no]))]
    got = [(r.placement_id, r.name, r.ctc_lpa, r.has_fmml, r.has_khub) for r in top_packages(t, 50).collect()]
    assert got == want[:50]
