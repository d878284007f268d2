"""Students behind uploaded rows that name them but give no roll number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestat.config import DEFAULT_RULES, Rules
from placestat.functions.common import WS_CLASS, ws_trim
from placestat.operators import clean

NOBODY = ("", "unknown")


def name_key(name: str | Column) -> Column:
    """Names agree if these do: case and white space don't count, accents do.  NULL for names that say nothing."""
    key = F.regexp_replace(F.lower(ws_trim(name)), WS_CLASS + "+", " ")
    return F.when(~key.isin(*NOBODY), key)


def match_unnumbered_rows(sheet_rows: DataFrame, uploads: DataFrame, students: DataFrame,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """KHUB rows without a roll number in files that a load accepts, with the student they name.

    `candidates` counts the students of the upload's graduating year whose
    name agrees.  Only a single one is taken; an ambiguous name stays open.
    """
    normalized = clean.normalize_sheet_rows(sheet_rows, rules).checkpoint()
    accepted = clean.check_required_columns(sheet_rows, rules).filter("file_ok").select("upload_seq").distinct()
    khub = clean.routed_rows(sheet_rows, rules, normalized).filter("upload_type = 'khub'")
    open_rows = clean.screen_rows(sheet_rows, rules, khub).filter("disposition = 'no_roll'").select(*clean.ROW_KEY)
    name = F.element_at("fields", F.lit("student_name"))
    named = (khub.join(open_rows, clean.ROW_KEY, "left_semi").join(accepted, "upload_seq", "left_semi")
             .join(uploads.select("upload_seq", "passout_year"), "upload_seq")
             .select(*clean.ROW_KEY, "passout_year", F.when(name != "", name).alias("student_name"), name_key(name).alias("name_key")))
    known = students.select("passout_year", name_key("name").alias("name_key"), "roll_no").filter("name_key is not null")
    known = known.groupBy("passout_year", "name_key").agg(
        F.count_distinct("roll_no").alias("candidates"), F.min("roll_no").alias("roll_no"))
    # Rows that name nobody stay out of the join: they would all meet in one task.
    found = named.filter("name_key is not null").join(known, ["passout_year", "name_key"], "left")
    nobody = named.filter("name_key is null").select("*", F.lit(None).cast("long").alias("candidates"), F.lit(None).cast("string").alias("roll_no"))
    return found.unionByName(nobody).select(
        *clean.ROW_KEY, "student_name", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("roll_no")).alias("roll_no"))
