"""Which upload set each stored value, and what it replaced.

The merge rules are running aggregates over a key's rows in upload order, so
one window per table gives the state of every stored row after every upload,
without applying the uploads one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placestat.functions.common import is_campus
from placestat.operators.merge import seq_of_staged, seq_of_stored
from placestat.sources.tables import Tables

STUDENT_LAST = ("name", "college", "branch")
STUDENT_KNOWN = ("gender", "tenth_pct", "twelfth_pct", "grad_cgpa", "phone", "email")
OFFER_KNOWN = ("offer_type", "role", "offer_date")


def _so_far(*key: str) -> Window:
    return Window.partitionBy(*key).orderBy("_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _changes(rows: DataFrame, table: str, state: dict[str, Column]) -> DataFrame:
    """Differences between the states that successive uploads leave.

    `state` gives each column's value after a row, as a running aggregate.
    """
    key = ["roll_no", "company"]
    order = Window.partitionBy(*key).orderBy("_seq")
    after = rows.select(*key, "_seq", F.struct(*[c.alias(n) for n, c in state.items()]).alias("state"))
    last = F.lead("_seq.u").over(order)
    after = after.withColumn("_next", last).filter(F.col("_next").isNull() | (F.col("_next") != F.col("_seq.u")))
    steps = after.withColumn("before", F.lag("state").over(order)).filter("_seq.s = 1")
    # Only values that differ are turned into text.
    cells = F.array(*[F.when(~F.col("before")[n].eqNullSafe(F.col("state")[n]), F.struct(
        F.lit(n).alias("column_name"), F.col("before")[n].cast("string").alias("old_value"),
        F.col("state")[n].cast("string").alias("new_value"))) for n in state])
    return steps.select(
        F.col("_seq.u").alias("upload_seq"), F.lit(table).alias("table_name"), *key,
        F.when(F.col("before").isNull(), "insert").otherwise("update").alias("action"), F.explode(cells).alias("cell"),
    ).filter(F.col("cell").isNotNull()).select(
        "upload_seq", "table_name", *key, "cell.column_name", "action", "cell.old_value", "cell.new_value")


def upload_change_log(t: Tables, staged: DataFrame) -> DataFrame:
    """One row per upload, stored row and column whose value the upload changes.

    `staged` has the accepted rows of all uploads.  Values are text.  A new
    row gives its columns that are not NULL; what is set and set back within
    one upload gives nothing.  The last new value of a column is the stored
    one after a load of all uploads.
    """
    staged = seq_of_staged(staged)
    columns = ["roll_no", *STUDENT_LAST, "passout_year", *STUDENT_KNOWN]
    new = staged.select(*columns, "_seq")
    old = t.students.join(new.select("roll_no").distinct(), "roll_no", "left_semi").select(*columns, seq_of_stored().alias("_seq"))
    w = _so_far("roll_no")
    students = _changes(
        old.unionByName(new).withColumn("company", F.lit("")), "students",
        {c: F.col(c) for c in STUDENT_LAST} | {"passout_year": F.first("passout_year").over(w)}
        | {c: F.last(c, ignorenulls=True).over(w) for c in STUDENT_KNOWN})

    khub = F.col("upload_type") == "khub"
    columns = ["roll_no", "company_name", "ctc_lpa", *OFFER_KNOWN, "source"]
    new = staged.filter(F.col("upload_type").isin("placements", "khub") & F.col("company_name").isNotNull()).withColumn(
        "source", F.when(khub, "KHUB").otherwise(F.col("source"))).select(
        *columns, "_seq", khub.alias("_khub"), F.lower("company_name").alias("company"))
    old = t.placements.select(*columns, seq_of_stored().alias("_seq"), F.lit(False).alias("_khub"), F.lower("company_name").alias("company"))
    old = old.join(new.select("roll_no", "company").distinct(), ["roll_no", "company"], "left_semi")
    w = _so_far("roll_no", "company")
    campus = F.when(is_campus("source", t.rules) & ~F.col("_khub"), F.col("source"))
    source = F.coalesce(F.last(campus, ignorenulls=True).over(w), F.when(F.max("_khub").over(w), "KHUB"), F.first("source").over(w))
    offers = _changes(
        old.unionByName(new), "placements",
        {"company_name": F.first("company_name").over(w), "ctc_lpa": F.max("ctc_lpa").over(w), "source": source}
        | {c: F.last(c, ignorenulls=True).over(w) for c in OFFER_KNOWN})
    return students.unionByName(offers)
