"""The stored summaries and named views over the placement tables.

Each differs from its closest report: placeholders are excluded, groups are
keyed by a 1/0 flag, or the campus-only placed count is used.  The two
"materialized" summaries are written as tables by `refresh_summaries`.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.functions.common import is_placeholder, median_2dp, pct
from placestat.operators.facts import student_facts
from placestat.operators.reports import CELL, company_summary, ctc_bands, member_comparison
from placestat.sources.tables import Tables


def placement_overview_view(t: Tables) -> DataFrame:
    """Per intake year: campus placement rate with the stored intake weighting,
    and salary spread of non-placeholder offers of any source.

    Intake rows join their cell's students and those students' remaining
    offers; each intake total is weighted by the sum over its students of
    max(1, remaining offers), and by 1 for an empty cell.
    """
    offers = t.placements.filter(~is_placeholder("company_name", t.rules))
    cell = student_facts(t, offers).groupBy(*CELL).agg(
        F.sum(F.greatest(F.lit(1), F.col("offers"))).alias("weight"),
        F.count_if(F.col("campus_offers") > 0).alias("placed"),
        F.count_if(F.col("it_offers") > 0).alias("it_placed"),
        F.count_if(F.col("non_it_offers") > 0).alias("non_it_placed"),
        F.max("ctc_max").alias("max_ctc"),
        F.min("ctc_min").alias("min_ctc"))
    g = t.intake.join(cell, CELL, "left").groupBy("passout_year").agg(
        F.sum(F.col("total_students") * F.coalesce(F.col("weight"), F.lit(1))).cast("long").alias("total_students"),
        F.coalesce(F.sum("placed"), F.lit(0)).cast("long").alias("placed_students"),
        F.coalesce(F.sum("it_placed"), F.lit(0)).cast("long").alias("it_placed"),
        F.coalesce(F.sum("non_it_placed"), F.lit(0)).cast("long").alias("non_it_placed"),
        F.max("max_ctc").cast("decimal(6,2)").alias("max_ctc"),
        F.min("min_ctc").cast("decimal(6,2)").alias("min_ctc"))
    located = (offers.select("roll_no", "ctc_lpa")
               .join(t.students.select("roll_no", *CELL), "roll_no")
               .join(t.intake.select(*CELL), CELL, "left_semi"))
    med = located.groupBy("passout_year").agg(median_2dp("ctc_lpa").alias("median_ctc"))
    return g.join(med, "passout_year", "left").select(
        "passout_year", "total_students", "placed_students",
        pct("placed_students", "total_students").alias("placement_rate_pct"),
        "it_placed", "non_it_placed", "max_ctc", "min_ctc", "median_ctc",
    ).orderBy("passout_year")


def branch_placement_summary_view(t: Tables) -> DataFrame:
    """Per intake (branch, year, college): intake, campus-placed students and
    placed programme members (with the stored copies of those columns)."""
    keys = ["branch", "passout_year", "college"]
    intake = t.intake.groupBy(*keys).agg(F.sum("total_students").cast("long").alias("total_students"))
    placed = F.col("offers") > 0
    facts = student_facts(t).groupBy(*keys).agg(
        F.count_if(F.col("campus_offers") > 0).alias("placed_students"),
        F.count_if((F.col("fmml_rows") > 0) & placed).alias("fmml_placed"),
        F.count_if((F.col("khub_rows") > 0) & placed).alias("khub_students"),
        F.max("ctc_max").alias("max_ctc"))
    j = intake.join(facts, keys, "left")
    c = {n: F.coalesce(F.col(n), F.lit(0)).cast("long") for n in ("placed_students", "fmml_placed", "khub_students")}
    return j.select(
        "branch", "passout_year", "college", "total_students",
        c["placed_students"].alias("placed_students"), c["fmml_placed"].alias("fmml_placed"),
        c["khub_students"].alias("khub_students"), c["fmml_placed"].alias("fmml_and_placed"),
        c["khub_students"].alias("khub_and_placed"), F.col("max_ctc").cast("decimal(6,2)").alias("max_ctc"),
    ).orderBy("passout_year", "branch", "college")


SUMMARY_KEYS = {"placement_overview": ["passout_year"], "branch_placement_summary": ["branch", "passout_year", "college"]}


def refreshed(name: str, t: Tables, stored: DataFrame, touched: DataFrame) -> DataFrame:
    """The stored summary `name` after a change of students: only groups in `touched` are computed again.

    `t` holds the changed tables and `touched` the cells (year, college,
    branch) that changed students were or are in.  Intake rows must be as
    they were when `stored` was written.
    """
    keys = SUMMARY_KEYS[name]
    groups = touched.select(*keys).distinct()
    students = t.students.join(groups, keys, "left_semi")
    theirs = {name: t[name].join(students.select("roll_no"), "roll_no", "left_semi")
              for name in ("placements", "fmml_participation", "khub_participation")}
    part = t.with_tables(students=students, yearly_intake=t.intake.join(groups, keys, "left_semi"), **theirs)
    view = placement_overview_view if name == "placement_overview" else branch_placement_summary_view
    return stored.join(groups, keys, "left_anti").unionByName(view(part))


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Groups of two branch summaries over the same intake whose figures differ, with both values."""
    keys = SUMMARY_KEYS["branch_placement_summary"]
    figures = {"placed": "placed_students", "fmml": "fmml_placed", "khub": "khub_students", "max_ctc": "max_ctc"}
    old, new = (df.select(*keys, *[F.col(c).alias(f"{name}_{when}") for name, c in figures.items()])
                for df, when in ((before, "before"), (after, "after")))
    same = [F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after")) for name in figures]
    return old.join(new, keys).filter(~reduce(and_, same)).select(
        *keys, *[f"{name}_{when}" for name in figures for when in ("before", "after")]).orderBy("passout_year", "branch", "college")


def fmml_impact_view(t: Tables) -> DataFrame:
    """FMML (is_fmml 1) against non-FMML (0) offers, placeholders excluded."""
    return member_comparison(t, t.fmml, "is_fmml", (), with_median=True, with_non_it=True,
                             drop_placeholders=True)


def khub_impact_view(t: Tables) -> DataFrame:
    """KHUB (is_khub 1) against non-KHUB (0) offers, placeholders excluded."""
    return member_comparison(t, t.khub, "is_khub", (), with_median=False, with_non_it=False,
                             drop_placeholders=True)


def ctc_bands_view(t: Tables) -> DataFrame:
    """Offers and students per salary band, placeholders excluded."""
    return ctc_bands(t, drop_placeholders=True)


def company_summary_view(t: Tables) -> DataFrame:
    """All recruiters per company and type, placeholders excluded, with the
    stored fan-out weighting of `total_offers` and no limit."""
    return company_summary(t, limit=None, corrected=False, drop_placeholders=True)
