"""How graduating classes compare with the class before: pace of placement, and pay at the same recruiters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placestat.functions.common import is_placeholder, pct
from placestat.sources.tables import Tables

MISREAD = date(1970, 1, 1)  # what a date that could not be read was stored as


def placement_pace(t: Tables) -> DataFrame:
    """Students placed per graduating class and month, beside the class before at the same point of its season.

    A student counts in the month of their earliest dated offer.  Months run
    from a class's first placement to its last, without gaps.  The earlier
    class is read twelve months back: 0 before it started, its final share
    once it was over, null if it has no dated placements.
    """
    dated = F.when(F.col("offer_date") != F.lit(MISREAD), F.col("offer_date"))
    first = t.placements.filter(~is_placeholder("company_name", t.rules)).groupBy("roll_no").agg(F.min(dated).alias("placed"))
    months = t.students.select("roll_no", "passout_year").join(
        first.withColumn("offered", F.lit(True)), "roll_no", "left").groupBy(
        "passout_year", F.trunc("placed", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("students"), F.count("offered").alias("offered"))
    classes = months.groupBy("passout_year").agg(
        F.sum("students").alias("students"), F.min("month").alias("first"), F.max("month").alias("last"),
        F.coalesce(F.sum(F.when(F.col("month").isNull(), F.col("offered"))), F.lit(0)).alias("undated"))
    every = classes.filter("first is not null").withColumn(
        "month", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))))
    so_far = Window.partitionBy("passout_year").orderBy("month")
    pace = (every.join(months.select("passout_year", "month", F.col("offered").alias("newly")), ["passout_year", "month"], "left")
            .withColumn("newly_placed", F.coalesce("newly", F.lit(0)))
            .withColumn("placed_to_date", F.sum("newly_placed").over(so_far))
            .withColumn("pct", pct("placed_to_date", "students")))
    # A class's share by month, and its last one for every month after it.
    earlier = pace.select((F.col("passout_year") + 1).alias("passout_year"), F.add_months("month", 12).alias("month"),
                          F.col("pct").alias("then"))
    ended = earlier.groupBy("passout_year").agg(F.min("month").alias("_from"), F.max("then").alias("_final"))
    return pace.join(earlier, ["passout_year", "month"], "left").join(ended, "passout_year", "left").select(
        "passout_year", "month", "newly_placed", "placed_to_date", "pct",
        F.when(F.col("month") < F.col("_from"), F.lit(0).cast("decimal(10,2)"))
         .otherwise(F.coalesce("then", "_final")).alias("previous_pct"),
        "undated").orderBy("passout_year", "month")


def like_for_like_pay(t: Tables) -> DataFrame:
    """Mean salary per graduating year against the year before, over all recruiters and over those of both years.

    `same_recruiter_ratio` divides what offers of returning recruiters pay by
    what the same offers would have paid at each recruiter's earlier mean, so
    it moves with pay and not with who came or how many they hired.
    """
    offers = t.placements.filter(~is_placeholder("company_name", t.rules) & (F.col("ctc_lpa") > 0)).select(
        "roll_no", F.upper(F.trim("company_name")).alias("company"), "ctc_lpa")
    paid = offers.join(t.students.select("roll_no", "passout_year"), "roll_no").groupBy("passout_year", "company").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ctc_lpa").cast("decimal(28,2)").alias("total"))
    in_order = Window.orderBy("passout_year")  # one row per graduating year
    years = paid.groupBy("passout_year").agg(F.sum("n").alias("offers"), F.sum("total").cast("double").alias("total")).select(
        "passout_year", "offers", (F.col("total") / F.col("offers")).alias("mean_ctc"),
        F.lag("passout_year").over(in_order).alias("before"))
    years = years.withColumn("pay_ratio", F.col("mean_ctc") / F.lag("mean_ctc").over(in_order))
    then = paid.select(F.col("passout_year").alias("before"), "company",
                       (F.col("total").cast("double") / F.col("n")).alias("mean_then"))
    same = paid.join(years.select("passout_year", "before"), "passout_year").join(then, ["before", "company"]).groupBy(
        "passout_year").agg(F.sum("n").alias("compared"),
                            (F.sum("total").cast("double") / F.sum(F.col("n") * F.col("mean_then"))).alias("same_recruiter_ratio"))
    return years.join(same, "passout_year", "left").select(
        "passout_year", "offers", "mean_ctc", "pay_ratio", F.coalesce("compared", F.lit(0)).cast("long").alias("compared"),
        "same_recruiter_ratio").orderBy("passout_year")
