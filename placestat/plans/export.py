"""Exports of placed students: one folder per graduating year, or one in all.

Rows are range-partitioned on the sort key and sorted inside each task, so
the part files of an export folder, read in name order, are in the stated
order; no single task has to hold a whole year.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.operators.facts import member_rows
from placestat.sources.tables import Tables

HEADERS = [("roll_no", "Roll No"), ("name", "Name"), ("college", "College"), ("branch", "Branch"),
           ("passout_year", "Year"), ("gender", "Gender"), ("company_name", "Company"),
           ("role", "Role"), ("offer_type", "Offer Type"), ("ctc_lpa", "CTC (LPA)"),
           ("source", "Source"), ("fmml", "FMML"), ("khub", "KHUB")]


def _yes(c: str) -> F.Column:
    return F.when(F.coalesce(F.col(c), F.lit(0)) > 0, "Yes").otherwise("No")


def placed_rows(t: Tables) -> DataFrame:
    """Every offer of a registered student with programme flags Yes/No."""
    s = t.students.select("roll_no", "name", "college", "branch", "passout_year", "gender")
    flags = (member_rows(t.fmml, "_f").join(member_rows(t.khub, "_k"), "roll_no", "full"))
    j = t.placements.join(s, "roll_no").join(flags, "roll_no", "left")
    return j.select("roll_no", "name", "college", "branch", "passout_year", "gender", "company_name",
                    "role", "offer_type", "ctc_lpa", "source", _yes("_f").alias("fmml"),
                    _yes("_k").alias("khub"))


def _headed(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(h) for c, h in HEADERS])


def export_placed_by_year(t: Tables, path: str, partitions: int | None = None) -> DataFrame:
    """Write CSV folders `<path>/Year <y>` (header row included), one per year
    in `students`, years without offers as header-only files; return the rows.
    Offers of students without a year are in `Year unknown`."""
    rows = placed_rows(t)
    order = [F.col("ctc_lpa").desc_nulls_last(), F.col("name").asc()]
    n = partitions or t.spark.sparkContext.defaultParallelism
    # Ordered once for all years; every file then takes its share as it stands.
    ordered = rows.repartitionByRange(n, "passout_year", *order).sortWithinPartitions("passout_year", *order).persist(
        StorageLevel.MEMORY_AND_DISK)
    for (year,) in t.students.select("passout_year").distinct().orderBy("passout_year").collect():
        mine = ordered.filter(F.col("passout_year").eqNullSafe(F.lit(year)))
        _headed(mine).write.option("header", True).mode("errorifexists").csv(f"{path}/Year {'unknown' if year is None else year}")
    ordered.unpersist()
    return rows.orderBy("passout_year", *order)


def export_placed_combined(t: Tables, path: str, partitions: int | None = None) -> DataFrame:
    """Write one CSV folder `<path>/Placed Students`, newest year first; return the rows."""
    rows = placed_rows(t)
    order = [F.col("passout_year").desc(), F.col("ctc_lpa").desc_nulls_last(), F.col("name").asc()]
    n = partitions or t.spark.sparkContext.defaultParallelism
    _headed(rows.repartitionByRange(n, *order).sortWithinPartitions(*order)).write.option(
        "header", True).mode("errorifexists").csv(f"{path}/Placed Students")
    return rows.orderBy(*order)
