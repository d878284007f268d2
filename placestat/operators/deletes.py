"""Cohort deletes and placeholder purges as anti-joins.

Each function returns the new tables; the caller publishes them as one
version.  Child rows are removed with the cohort, so no offer, FMML or KHUB
row outlives its student.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.functions.common import is_placeholder
from placestat.sources.tables import Tables

CLEAR_TYPES = ("placements", "fmml", "khub", "all")


def _cohort(t: Tables, year: int) -> DataFrame:
    return t.students.filter(F.col("passout_year") == F.lit(year)).select("roll_no")


def _drop_of(df: DataFrame, cohort: DataFrame, cond=None) -> DataFrame:
    """Rows of `df` that are not (cohort rows matching `cond`)."""
    hit = df.join(cohort, "roll_no", "left_semi")
    if cond is not None:
        hit = hit.filter(cond)
    keep_other = df.join(cohort, "roll_no", "left_anti")
    if cond is None:
        return keep_other
    spared = df.join(cohort, "roll_no", "left_semi").filter(~F.coalesce(cond, F.lit(False)))
    return keep_other.unionByName(spared)


def clear_year(t: Tables, passout_year: int = 2024, kind: str = "all") -> dict[str, DataFrame]:
    """New tables after deleting one cohort's placement, FMML, KHUB or all data.

    placements: offers whose source is not KHUB (a NULL source stays).
    khub: offers with source KHUB and KHUB rows.  all: every child row, the
    students and that year's upload history.  Intake is never touched.
    """
    if kind not in CLEAR_TYPES:
        raise ValueError(f"type must be one of {CLEAR_TYPES}")
    c = _cohort(t, passout_year)
    out: dict[str, DataFrame] = {}
    if kind == "placements":
        out["placements"] = _drop_of(t.placements, c, F.col("source") != "KHUB")
    elif kind == "fmml":
        out["fmml_participation"] = _drop_of(t.fmml, c)
    elif kind == "khub":
        out["placements"] = _drop_of(t.placements, c, F.col("source") == "KHUB")
        out["khub_participation"] = _drop_of(t.khub, c)
    else:
        out["placements"] = _drop_of(t.placements, c)
        out["fmml_participation"] = _drop_of(t.fmml, c)
        out["khub_participation"] = _drop_of(t.khub, c)
        out["students"] = t.students.filter(F.col("passout_year") != F.lit(passout_year))
        out["upload_history"] = t["upload_history"].filter(F.col("passout_year") != F.lit(passout_year))
    return out


def drop_cohort(t: Tables, passout_year: int = 2024) -> dict[str, DataFrame]:
    """New tables after removing one graduating year everywhere, intake included."""
    out = clear_year(t, passout_year, "all")
    out["yearly_intake"] = t.intake.filter(F.col("passout_year") != F.lit(passout_year))
    return out


def purge_placeholder_offers(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(placements without placeholder offers, deleted offers per stored spelling)."""
    ph = is_placeholder("company_name", t.rules)
    kept = t.placements.filter(~ph)
    counts = t.placements.filter(ph).groupBy("company_name").agg(
        F.count(F.lit(1)).cast("long").alias("deleted")).orderBy(F.col("deleted").desc(), "company_name")
    return kept, counts
