"""Data-quality audits and recruiter statistics over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.functions.common import is_placeholder
from placestat.functions.cleaning import code_lookup
from placestat.sources.tables import Tables

CELL = ["passout_year", "college", "branch"]


def intake_coverage_audit(t: Tables) -> DataFrame:
    """(year, college, branch) cells with students but no intake row, or
    intake but no students (exact text)."""
    s = t.students.groupBy(*CELL).agg(F.count(F.lit(1)).alias("students"))
    i = t.intake.groupBy(*CELL).agg(F.sum("total_students").cast("int").alias("intake_total"))
    j = s.join(i, CELL, "full")
    return j.filter(F.col("students").isNull() | F.col("intake_total").isNull()).select(
        *CELL, F.coalesce(F.col("students"), F.lit(0)).cast("long").alias("students"),
        "intake_total",
        F.when(F.col("intake_total").isNull(), F.lit("no_intake")).otherwise(F.lit("no_students")).alias("issue"),
    ).orderBy(*CELL)


def orphan_child_rows(t: Tables) -> DataFrame:
    """Offer, FMML and KHUB rows whose roll number names no student."""
    keys = t.students.select("roll_no")
    parts = [
        t.placements.join(keys, "roll_no", "left_anti").select(
            F.lit("placements").alias("table_name"), F.col("placement_id").alias("id"), "roll_no"),
        t.fmml.join(keys, "roll_no", "left_anti").select(
            F.lit("fmml_participation").alias("table_name"), "id", "roll_no"),
        t.khub.join(keys, "roll_no", "left_anti").select(
            F.lit("khub_participation").alias("table_name"), "id", "roll_no"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.orderBy("table_name", "id")


def roll_case_collisions(t: Tables) -> DataFrame:
    """Students whose roll numbers differ only in case or surrounding spaces.

    The group sizes are aggregated first and joined back, so a very large
    group is never gathered into one task.
    """
    s = t.students.select("roll_no", "name", "passout_year",
                          F.upper(F.trim("roll_no")).alias("norm_roll"))
    sizes = s.groupBy("norm_roll").agg(F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    return s.join(sizes, "norm_roll").select(
        "norm_roll", "roll_no", "name", "passout_year", F.col("group_size").cast("long")
    ).orderBy("norm_roll", "roll_no")


def company_spelling_variants(t: Tables) -> DataFrame:
    """Normalised company names stored under two or more spellings."""
    norm = F.regexp_replace(F.lower(F.trim("company_name")), r"\s+", " ")
    per = t.placements.groupBy(norm.alias("norm_name"), "company_name").agg(
        F.count(F.lit(1)).alias("n"))
    g = per.groupBy("norm_name").agg(
        F.sort_array(F.collect_list("company_name")).alias("spellings"),
        F.sum("n").cast("long").alias("offers"),
        F.count(F.lit(1)).alias("_k"))
    return g.filter("_k > 1").select("norm_name", "spellings", "offers").orderBy("norm_name")


def roll_code_mismatch(t: Tables) -> DataFrame:
    """Students whose stored college or branch disagrees with a recognised
    code inside the roll number."""
    r = F.upper(F.col("roll_no"))
    code_college = code_lookup(F.substring(r, 3, 2), t.rules.college_codes)
    code_branch = code_lookup(F.substring(r, 7, 2), t.rules.branch_codes)
    s = t.students.filter(F.length(r) >= 8).select(
        "roll_no", "college", "branch", code_college.alias("code_college"),
        code_branch.alias("code_branch"))
    bad = ((F.col("code_college").isNotNull() & (F.col("code_college") != F.col("college")))
           | (F.col("code_branch").isNotNull() & (F.col("code_branch") != F.col("branch"))))
    return s.filter(bad).orderBy("roll_no")


def upload_error_digest(t: Tables) -> DataFrame:
    """Per year and upload type: uploads, rows added and skipped, non-empty
    error lines and the share of rows skipped."""
    h = t["upload_history"]
    lines = F.size(F.filter(F.split(F.coalesce(F.col("errors"), F.lit("")), "\n"), lambda x: x != ""))
    g = h.groupBy("passout_year", "upload_type").agg(
        F.count(F.lit(1)).cast("long").alias("uploads"),
        F.coalesce(F.sum("records_added"), F.lit(0)).cast("long").alias("added"),
        F.coalesce(F.sum("records_skipped"), F.lit(0)).cast("long").alias("skipped"),
        F.sum(lines).cast("long").alias("error_lines"))
    share = F.when((F.col("added") + F.col("skipped")) == 0, F.lit(None).cast("double")).otherwise(
        F.col("skipped").cast("double") / (F.col("added") + F.col("skipped")).cast("double"))
    return g.select("passout_year", "upload_type", "uploads", "added", "skipped", "error_lines",
                    share.alias("skip_share")).orderBy("passout_year", "upload_type")


def multi_offer_students(t: Tables) -> DataFrame:
    """Students with two or more offers and their best-paid offer (lowest id
    on ties; both NULL when no offer has a salary)."""
    rank = F.when(F.col("ctc_lpa").isNotNull(), F.struct(F.col("ctc_lpa"), -F.col("placement_id")))
    per = t.placements.groupBy("roll_no").agg(
        F.count(F.lit(1)).cast("long").alias("offers"),
        F.max_by("company_name", rank).alias("best_company"),
        F.max("ctc_lpa").cast("decimal(6,2)").alias("best_ctc")).filter("offers >= 2")
    return per.join(t.students.select("roll_no", "name", "passout_year"), "roll_no").select(
        "roll_no", "name", "passout_year", "offers", "best_company", "best_ctc").orderBy("roll_no")


def _located_offers(t: Tables) -> DataFrame:
    return t.placements.join(t.students.select("roll_no", "passout_year", "branch"), "roll_no")


def repeat_recruiters(t: Tables) -> DataFrame:
    """Per company (lower-cased, trimmed; placeholders left out): first and
    last graduating year, years active, offers, students and top salary.

    Three aggregation levels, each with a map-side partial step, keep a
    dominant recruiter spread across tasks until its rows are a handful.
    """
    company = F.lower(F.trim("company_name"))
    o = _located_offers(t).filter(~is_placeholder("company_name", t.rules))
    per_student = o.groupBy(company.alias("company"), "passout_year", "roll_no").agg(
        F.count(F.lit(1)).alias("n"), F.max("ctc_lpa").alias("mx"))
    per_year = per_student.groupBy("company", "passout_year").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("students"), F.max("mx").alias("mx"))
    g = per_year.groupBy("company").agg(
        F.min("passout_year").alias("first_year"), F.max("passout_year").alias("last_year"),
        F.count(F.lit(1)).cast("long").alias("years_active"),
        F.sum("n").cast("long").alias("offers"), F.sum("students").cast("long").alias("students"),
        F.max("mx").cast("decimal(6,2)").alias("max_ctc"))
    return g.orderBy(F.col("years_active").desc(), F.col("offers").desc(), "company")


def approx_ctc_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Per graduating year: offers with a salary and approximate salary
    quantiles (p10 ... p90) from mergeable sketches (rank error 1/accuracy)."""
    o = _located_offers(t).filter(F.col("ctc_lpa").isNotNull())
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    g = o.groupBy("passout_year").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("ctc_lpa", qs, accuracy).alias("_q"))
    return g.select("passout_year", "n", *[
        F.col("_q")[i].cast("decimal(6,2)").alias(name)
        for i, name in enumerate(("p10", "p25", "p50", "p75", "p90"))]).orderBy("passout_year")


def approx_distinct_companies(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Per year and branch: offers and an HLL estimate of distinct companies.

    The DataSketches HLL sketch keeps exact coupon lists for small groups
    and about 0.8% relative error at lgK=14 for large ones; sketches merge,
    so the same aggregate can be rolled up across days or partitions.
    """
    o = _located_offers(t)
    company = F.lower(F.trim("company_name"))
    g = o.groupBy("passout_year", "branch").agg(
        F.count(F.lit(1)).cast("long").alias("offers"),
        F.hll_sketch_estimate(F.hll_sketch_agg(company, lg_config_k)).cast("long").alias("companies"))
    return g.orderBy("passout_year", "branch")
