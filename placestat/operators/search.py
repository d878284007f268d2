"""Searches, student profiles and lookup lists.

A search builds one filtered DataFrame that feeds both the page and the
count; filters are ANDed and a blank one is ignored.  Pages are a global
sort plus OFFSET/LIMIT, which Spark runs as a distributed top-k.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestat.operators.facts import rows_of_students
from placestat.schemas import columns_of
from placestat.sources.tables import Tables

STUDENT_SORTS = ("name", "roll_no", "passout_year", "branch", "college")


def _blank(v) -> bool:
    return v is None or (isinstance(v, str) and v.strip() == "")


def contains_pattern(text: str) -> str:
    """An ILIKE pattern matching `text` anywhere; '%' and '_' stay wildcards.

    A backslash before an ordinary character is dropped (it escapes nothing),
    so user input never makes the pattern invalid.
    """
    text = re.sub(r"\\(?![%_\\])", "", text)
    if text.endswith("\\") and not text.endswith("\\\\"):
        text = text[:-1]
    return f"%{text}%"


def student_matches(t: Tables, search=None, branch=None, passout_year=None, college=None,
                    gender=None, placed=None) -> DataFrame:
    """Students that match every filter; offers are only read when `placed` is given."""
    s = t.students
    cond: Column = F.lit(True)
    if not _blank(search):
        pat = contains_pattern(str(search))
        cond = cond & (F.col("name").ilike(pat) | F.col("roll_no").ilike(pat))
    for name, value in (("branch", branch), ("college", college), ("gender", gender)):
        if not _blank(value):
            cond = cond & (F.col(name) == F.lit(value))
    if not _blank(passout_year):
        cond = cond & (F.col("passout_year") == F.lit(int(passout_year)))
    if not _blank(placed):
        want = placed if isinstance(placed, bool) else str(placed).lower() == "true"
        s = s.join(t.placements.select("roll_no"), "roll_no", "left_semi" if want else "left_anti")
    return s.filter(cond)


def search_students(t: Tables, search=None, branch=None, passout_year=None, college=None,
                    gender=None, placed=None, sort_by: str = "name", sort_order: str = "asc",
                    page: int = 1, limit: int = 20) -> DataFrame:
    """One page of matching students with placement and programme flags.

    The page is taken first, so only its students are looked up in the
    offer and programme tables.
    """
    m = student_matches(t, search, branch, passout_year, college, gender, placed)
    key = sort_by if sort_by in STUDENT_SORTS else "name"
    desc = str(sort_order).lower() == "desc"
    first = F.col(key).desc_nulls_last() if desc else F.col(key).asc_nulls_last()
    order = [first] if key == "roll_no" else [first, F.col("roll_no").asc()]
    page, limit = max(1, int(page)), max(1, int(limit))
    found = rows_of_students(m.orderBy(*order).offset((page - 1) * limit).limit(limit),
                             is_placed=t.placements, has_fmml=t.fmml, has_khub=t.khub)
    return found.orderBy(*order).select(*columns_of("students"), *[
        (F.col(flag) > 0).alias(flag) for flag in ("is_placed", "has_fmml", "has_khub")])


def page_info(matches: DataFrame, limit: int = 20) -> DataFrame:
    """Total matches and the number of pages of `limit` rows."""
    limit = max(1, int(limit))
    return matches.agg(F.count(F.lit(1)).cast("long").alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(limit)).cast("long").alias("total_pages"))


def search_students_count(t: Tables, search=None, branch=None, passout_year=None, college=None,
                          gender=None, placed=None, limit: int = 20) -> DataFrame:
    return page_info(student_matches(t, search, branch, passout_year, college, gender, placed), limit)


def placement_matches(t: Tables, company=None, offer_type=None, passout_year=None, branch=None,
                      source=None, min_ctc=None, max_ctc=None) -> DataFrame:
    s = t.students.select("roll_no", "name", "branch", "college", "passout_year")
    cond: Column = F.lit(True)
    if not _blank(company):
        cond = cond & F.col("company_name").ilike(contains_pattern(str(company)))
    for name, value in (("offer_type", offer_type), ("branch", branch), ("source", source)):
        if not _blank(value):
            cond = cond & (F.col(name) == F.lit(value))
    if not _blank(passout_year):
        cond = cond & (F.col("passout_year") == F.lit(int(passout_year)))
    if not _blank(min_ctc):
        cond = cond & (F.col("ctc_lpa") >= F.lit(float(min_ctc)))
    if not _blank(max_ctc):
        cond = cond & (F.col("ctc_lpa") <= F.lit(float(max_ctc)))
    return t.placements.join(s, "roll_no").filter(cond).select(
        *columns_of("placements"), "name", "branch", "college", "passout_year")


def search_placements(t: Tables, company=None, offer_type=None, passout_year=None, branch=None,
                      source=None, min_ctc=None, max_ctc=None, page: int = 1,
                      limit: int = 20) -> DataFrame:
    """One page of matching offers with student details, best paid first."""
    m = placement_matches(t, company, offer_type, passout_year, branch, source, min_ctc, max_ctc)
    page, limit = max(1, int(page)), max(1, int(limit))
    return m.orderBy(F.col("ctc_lpa").desc_nulls_first(), F.col("placement_id").asc()).offset(
        (page - 1) * limit).limit(limit)


def search_placements_count(t: Tables, company=None, offer_type=None, passout_year=None,
                            branch=None, source=None, min_ctc=None, max_ctc=None,
                            limit: int = 20) -> DataFrame:
    return page_info(placement_matches(t, company, offer_type, passout_year, branch, source,
                                       min_ctc, max_ctc), limit)


def _keys(t: Tables, roll_nos) -> DataFrame:
    if roll_nos is None:
        return t.students
    if isinstance(roll_nos, DataFrame):
        keys = roll_nos.select("roll_no")
    else:
        keys = t.spark.createDataFrame([(r,) for r in roll_nos], "roll_no string")
    return t.students.join(keys, "roll_no", "left_semi")


def _nested(df: DataFrame, sort: list[Column], fields: list[str], name: str) -> DataFrame:
    """Child rows of each student as a sorted array of structs."""
    packed = df.groupBy("roll_no").agg(F.sort_array(F.collect_list(
        F.struct(F.struct(*sort).alias("k"), F.struct(*fields).alias("v")))).alias("_a"))
    return packed.select("roll_no", F.transform("_a", lambda x: x["v"]).alias(name))


def student_profiles(t: Tables, roll_nos=None) -> DataFrame:
    """Each selected student with nested lists of offers (best paid first,
    NULL salary first), FMML rows and KHUB rows (by id); empty lists, not
    NULL, when a student has none."""
    s = _keys(t, roll_nos)
    offer_fields = [c for c in columns_of("placements") if c != "roll_no"]
    fmml_fields = [c for c in columns_of("fmml_participation") if c != "roll_no"]
    khub_fields = [c for c in columns_of("khub_participation") if c != "roll_no"]
    own = lambda df: df if roll_nos is None else df.join(s.select("roll_no"), "roll_no", "left_semi")
    offers = _nested(own(t.placements),
                     [F.col("ctc_lpa").isNotNull().alias("a"), (-F.col("ctc_lpa")).alias("b"),
                      F.col("placement_id").alias("c")], offer_fields, "offers")
    fmml = _nested(own(t.fmml), [F.col("id")], fmml_fields, "fmml")
    khub = _nested(own(t.khub), [F.col("id")], khub_fields, "khub")
    out = s.join(offers, "roll_no", "left").join(fmml, "roll_no", "left").join(khub, "roll_no", "left")
    empty = {
        "offers": t.placements.drop("roll_no").schema,
        "fmml": t.fmml.drop("roll_no").schema,
        "khub": t.khub.drop("roll_no").schema,
    }
    return out.select(*columns_of("students"), *[
        F.coalesce(F.col(n), F.array().cast(f"array<{empty[n].simpleString()}>")).alias(n)
        for n in ("offers", "fmml", "khub")])


def student_profiles_flat(t: Tables, roll_nos=None) -> DataFrame:
    """One row per combination of a student's offers, FMML rows and KHUB rows;
    a missing side contributes one row of NULLs."""
    s = _keys(t, roll_nos).select("roll_no", "name", "college", "branch", "passout_year", "gender",
                                 "tenth_pct", "twelfth_pct", "grad_cgpa")
    p = t.placements.select("roll_no", "company_name", "ctc_lpa", "offer_type", "role", "source",
                            "offer_date")
    f = t.fmml.select("roll_no", F.col("status").alias("fmml_status"), "fmml_batch",
                      F.col("score").alias("fmml_score"))
    k = t.khub.select("roll_no", F.col("status").alias("khub_status"),
                      F.col("club_name").alias("khub_club"))
    out = s.join(p, "roll_no", "left").join(f, "roll_no", "left").join(k, "roll_no", "left")
    return out.orderBy(F.col("roll_no"), F.col("ctc_lpa").desc_nulls_last())


def list_branches(t: Tables) -> DataFrame:
    """Distinct branch values of the register, exactly as stored."""
    return t.students.select("branch").distinct().orderBy("branch")


def list_years(t: Tables, of: str = "intake") -> DataFrame:
    """Distinct graduating years of intake (default) or of students, newest first."""
    src = t.students if of == "students" else t.intake
    return src.select("passout_year").distinct().orderBy(F.col("passout_year").desc())


def list_intake(t: Tables, limit: int = 20) -> DataFrame:
    """The first intake rows by year, college and branch."""
    return t.intake.select("id", "passout_year", "college", "branch", "total_students").orderBy(
        "passout_year", "college", "branch").limit(limit)


def upload_history_report(t: Tables, passout_year: int | None = None) -> DataFrame:
    """Upload audit rows with the uploader's username and full name, newest first.

    The user lookup joins without a hint: Spark broadcasts it only when its
    measured size is under the broadcast threshold, and shuffles otherwise.
    """
    h = t["upload_history"]
    if passout_year is not None:
        h = h.filter(F.col("passout_year") == F.lit(passout_year))
    u = t["app_users"].select(F.col("id").alias("uploaded_by"), "username",
                              F.col("full_name").alias("uploaded_by_name"))
    return h.join(u, "uploaded_by", "left").select(
        *columns_of("upload_history"), "username", "uploaded_by_name"
    ).orderBy(F.col("uploaded_at").desc_nulls_last(), F.col("id").desc())
