"""Exported files by name and order; student search and programme comparisons by plain-Python models."""

import csv
import glob
import os
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from placestat.config import DEFAULT_RULES
from placestat.operators import search, views
from placestat.operators.clusters import name_key
from placestat.plans import export
from placestat.plans.store import new_run_root
from placestat.sources.tables import load_tables


def lines_of(folder):
    found = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, newline="", encoding="utf-8") as f:
            head, *rows = csv.reader(f)
            assert head == [h for _, h in export.HEADERS]
            found += rows
    return found


def test_each_year_has_a_file_in_order(spark, small):
    t = load_tables(spark, small)
    empty = t.students.limit(1).withColumns({"roll_no": F.lit("NO-OFFERS"), "passout_year": F.lit(1999)})
    t = t.with_tables(students=t.students.unionByName(empty))
    path = new_run_root(spark, "export-test")
    rows = export.export_placed_by_year(t, path, partitions=5).collect()
    years = {r.passout_year for r in t.students.select("passout_year").distinct().collect()}
    assert set(os.listdir(path)) == {f"Year {y}" for y in years} and 1999 in years
    for year in years:
        want = [(r.name or "", "" if r.ctc_lpa is None else str(r.ctc_lpa)) for r in rows if r.passout_year == year]
        assert [(r[1].strip(), r[9]) for r in lines_of(f"{path}/Year {year}")] == [(n.strip(), c) for n, c in want]
    combined = export.export_placed_combined(t, path, partitions=5).collect()
    got = lines_of(f"{path}/Placed Students")
    assert [r[4] for r in got] == [str(r.passout_year) for r in combined] and len(got) == len(rows)


@pytest.mark.parametrize("options", [{}, {"search": "ra", "placed": True, "page": 2, "limit": 5},
                                     {"branch": "CSE", "sort_by": "passout_year", "sort_order": "desc", "placed": False}])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_search_finds_the_page_of_a_plain_model(spark, request, folder, options):
    t = load_tables(spark, request.getfixturevalue(folder))
    having = {name: {r.roll_no for r in df.collect()} for name, df in (("is_placed", t.placements), ("has_fmml", t.fmml), ("has_khub", t.khub))}
    found = [r.asDict() for r in t.students.collect()]
    if "search" in options:
        found = [r for r in found if any(options["search"] in (r[c] or "").lower() for c in ("name", "roll_no"))]
    if "branch" in options:
        found = [r for r in found if r["branch"] == options["branch"]]
    if "placed" in options:
        found = [r for r in found if (r["roll_no"] in having["is_placed"]) == options["placed"]]
    found.sort(key=lambda r: r["roll_no"] or "")
    key = options.get("sort_by", "name")
    found.sort(key=lambda r: (r[key] is not None, r[key]) if options.get("sort_order") == "desc" else (r[key] is None, r[key]),
               reverse=options.get("sort_order") == "desc")
    size = options.get("limit", 20)
    start = (options.get("page", 1) - 1) * size
    want = [{**r, **{flag: r["roll_no"] in rolls for flag, rolls in having.items()}} for r in found[start:start + size]]
    assert [r.asDict() for r in search.search_students(t, **options).collect()] == want


@pytest.mark.parametrize("view, members, flag", [(views.fmml_impact_view, "fmml_participation", "is_fmml"), (views.khub_impact_view, "khub_participation", "is_khub")])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_members_and_others_compare_as_in_a_plain_model(spark, request, folder, view, members, flag):
    t = load_tables(spark, request.getfixturevalue(folder))
    inside = {r.roll_no for r in t[members].collect()}
    offers = [r for r in t.placements.collect() if r.company_name.strip().upper() not in DEFAULT_RULES.placeholder_companies]
    got = {r[flag]: r for r in view(t).collect()}
    for member in {int(r.roll_no in inside) for r in offers}:
        mine = [r for r in offers if (r.roll_no in inside) == member]
        pay = [r.ctc_lpa for r in mine if r.ctc_lpa is not None]
        assert got[member].placed_students == len({r.roll_no for r in mine})
        assert (got[member].min_ctc, got[member].max_ctc) == (min(pay), max(pay))
        assert got[member].it_offers == len({r.roll_no for r in mine if r.offer_type == "IT"})
        if flag == "is_fmml":
            assert got[member].median_ctc == median(pay).quantize(Decimal("0.01"), ROUND_HALF_UP)
            assert got[member].non_it_offers == len({r.roll_no for r in mine if r.offer_type == "Non-IT"})
    assert set(got) == {int(r.roll_no in inside) for r in offers}


def test_a_name_of_legal_forms_alone_has_no_key(spark):
    names = {"Pvt Ltd": "", "Acme Pvt. Ltd": "acme", "Limited Brands": "limitedbrands", "Ltd": ""}
    rows = spark.createDataFrame(list(names.items()), "name string, key string")
    assert rows.filter(name_key(F.col("name")) != F.col("key")).isEmpty()
