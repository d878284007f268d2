"""The per-student fact table that most reports aggregate.

Each child table is aggregated once to one row per roll number (partial
aggregation runs map-side, so a student with a huge number of rows costs no
more than a normal one) and left-joined to `students`.  Distinct-student
counts in the reports then become `count_if` over these rows instead of
several COUNT(DISTINCT ...), which Spark would plan with a row-multiplying
Expand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.functions.common import is_campus, is_placeholder
from placestat.sources.tables import Tables

FACT_COUNTS = ("offers", "campus_offers", "it_offers", "non_it_offers", "placeholder_offers",
               "ctc_count", "fmml_rows", "khub_rows")


def offer_stats(t: Tables, offers: DataFrame | None = None) -> DataFrame:
    """Per roll number: offer counts by kind and salary aggregates."""
    p = t.placements if offers is None else offers
    return p.groupBy("roll_no").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if(is_campus("source", t.rules)).alias("campus_offers"),
        F.count_if(F.col("offer_type") == "IT").alias("it_offers"),
        F.count_if(F.col("offer_type") == "Non-IT").alias("non_it_offers"),
        F.count_if(is_placeholder("company_name", t.rules)).alias("placeholder_offers"),
        F.count("ctc_lpa").alias("ctc_count"),
        F.sum("ctc_lpa").cast("decimal(16,2)").alias("ctc_sum"),
        F.min("ctc_lpa").alias("ctc_min"),
        F.max("ctc_lpa").alias("ctc_max"),
    )


def member_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows per roll number of a membership table."""
    return df.groupBy("roll_no").agg(F.count(F.lit(1)).alias(name))


def student_facts(t: Tables, offers: DataFrame | None = None) -> DataFrame:
    """One row per student with offer, salary and programme aggregates."""
    s = t.students.select("roll_no", "passout_year", "college", "branch")
    facts = (s.join(offer_stats(t, offers), "roll_no", "left")
              .join(member_rows(t.fmml, "fmml_rows"), "roll_no", "left")
              .join(member_rows(t.khub, "khub_rows"), "roll_no", "left"))
    return facts.select(
        "roll_no", "passout_year", "college", "branch",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("offers", "campus_offers", "it_offers", "non_it_offers", "placeholder_offers",
                    "ctc_count")],
        "ctc_sum", "ctc_min", "ctc_max",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("fmml_rows", "khub_rows")],
    )


def rows_of_students(students: DataFrame, **tables: DataFrame) -> DataFrame:
    """`students` with a column per table: how many of its rows each student has.

    All tables are looked up together, so a few students read each table once.
    """
    names = list(tables)
    marks = reduce(DataFrame.unionByName, [df.select("roll_no", F.lit(name).alias("_table")) for name, df in tables.items()])
    counts = marks.join(students.select("roll_no"), "roll_no", "left_semi").groupBy("roll_no").agg(
        *[F.count_if(F.col("_table") == name).alias(name) for name in names])
    return students.join(counts, "roll_no", "left").fillna(0, names)
