"""Nested profiles hold exactly each student's child rows, in the stated
order, with empty lists (not NULL) for students without any."""

from __future__ import annotations

from placestat.operators import search
from placestat.sources.tables import load_tables


def test_profiles_match_child_tables(spark, odd):
    t = load_tables(spark, odd)
    offers, fmml, khub = {}, {}, {}
    for r in t.placements.collect():
        offers.setdefault(r["roll_no"], []).append(r)
    for r in t.fmml.collect():
        fmml.setdefault(r["roll_no"], []).append(r)
    for r in t.khub.collect():
        khub.setdefault(r["roll_no"], []).append(r)
    got = search.student_profiles(t).collect()
    assert len(got) == t.students.count()
    for p in got:
        want_o = sorted(offers.get(p["roll_no"], []),
                        key=lambda r: (r["ctc_lpa"] is not None, -(r["ctc_lpa"] or 0), r["placement_id"]))
        assert [o["placement_id"] for o in p["offers"]] == [o["placement_id"] for o in want_o]
        assert [f["id"] for f in p["fmml"]] == sorted(f["id"] for f in fmml.get(p["roll_no"], []))
        assert [k["id"] for k in p["khub"]] == sorted(k["id"] for k in khub.get(p["roll_no"], []))
        assert p["offers"] is not None and p["fmml"] is not None and p["khub"] is not None


def test_profiles_for_chosen_keys(spark, small):
    t = load_tables(spark, small)
    some = [r["roll_no"] for r in t.students.limit(3).collect()] + ["NO-SUCH-ROLL"]
    got = search.student_profiles(t, some).collect()
    assert sorted(r["roll_no"] for r in got) == sorted(some[:3])
