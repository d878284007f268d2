"""Placement reports: rates, salary spreads, programme impact and rankings.

Every report is a pure function from the table bundle to a DataFrame.  Most
aggregate `student_facts` (one row per student) instead of joining raw child
rows, so distinct-student counts need no COUNT(DISTINCT) and joins never fan
out.  The reports whose published figures count join fan-out
(`placement_rate`, `company_summary`, `top_packages`, `fmml_detail`) compute
those weights explicitly and also offer a `corrected` form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestat.functions.common import (is_campus, is_placeholder, median_2dp, pct,
                                        ratio_half_up, salary_band)
from placestat.operators.facts import member_rows, rows_of_students, student_facts
from placestat.sources.tables import Tables


def _year(df: DataFrame, passout_year: int | None) -> DataFrame:
    return df if passout_year is None else df.filter(F.col("passout_year") == F.lit(passout_year))


def _counts0(*names: str) -> list[Column]:
    return [F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]


def overview(t: Tables, passout_year: int | None = None) -> DataFrame:
    """Headline figures for all years or one year, always exactly one row.

    `placed_students` counts campus offers only (On-Campus, Off-Campus,
    Pool); `total_placed_all` counts any source.  Programme members count
    when they have any row in the programme table; `*_placed` members hold
    any offer.  The denominator of `placement_pct` is the hand-entered
    intake, not the number of registered students.
    """
    facts = _year(student_facts(t), passout_year)
    total_students = _year(t.intake, passout_year).agg(
        F.coalesce(F.sum("total_students"), F.lit(0)).cast("long")).scalar()
    in_scope = _year(t.students, passout_year).select("roll_no")
    companies = (t.placements.join(in_scope, "roll_no", "left_semi")
                 .agg(F.count_distinct("company_name"))).scalar()
    placed = F.col("offers") > 0
    agg = facts.agg(
        F.count_if(F.col("campus_offers") > 0).alias("placed_students"),
        F.count_if(placed).alias("total_placed_all"),
        F.coalesce(F.sum("offers"), F.lit(0)).cast("long").alias("total_offers"),
        F.max("ctc_max").alias("max_ctc"),
        F.count_if(F.col("fmml_rows") > 0).alias("total_fmml"),
        F.count_if((F.col("fmml_rows") > 0) & placed).alias("fmml_placed"),
        F.count_if(F.col("khub_rows") > 0).alias("total_khub"),
        F.count_if((F.col("khub_rows") > 0) & placed).alias("khub_placed"),
        F.max(F.when(F.col("khub_rows") > 0, F.col("ctc_max"))).alias("khub_max_ctc"),
    )
    return agg.select(
        total_students.alias("total_students"),
        F.col("placed_students").cast("long").alias("placed_students"),
        F.col("total_placed_all").cast("long").alias("total_placed_all"),
        pct("placed_students", total_students).alias("placement_pct"),
        "total_offers",
        F.col("max_ctc").cast("decimal(6,2)").alias("max_ctc"),
        F.col("total_fmml").cast("long").alias("total_fmml"),
        F.col("fmml_placed").cast("long").alias("fmml_placed"),
        pct("fmml_placed", "total_fmml").alias("fmml_pct"),
        F.col("total_khub").cast("long").alias("total_khub"),
        F.col("khub_placed").cast("long").alias("khub_placed"),
        F.col("khub_max_ctc").cast("decimal(6,2)").alias("khub_max_ctc"),
        companies.cast("long").alias("companies_visited"),
    )


def year_summary(t: Tables) -> DataFrame:
    """Per intake year: campus, FMML, KHUB and total placement counts and rates.

    Programme rates divide by programme members; the others by intake.
    """
    intake = t.intake.groupBy("passout_year").agg(
        F.sum("total_students").cast("long").alias("total_students"))
    placed = F.col("offers") > 0
    facts = student_facts(t).groupBy("passout_year").agg(
        F.count_if(F.col("campus_offers") > 0).alias("campus_placed"),
        F.count_if(F.col("fmml_rows") > 0).alias("fmml_registered"),
        F.count_if((F.col("fmml_rows") > 0) & placed).alias("fmml_placed"),
        F.count_if(F.col("khub_rows") > 0).alias("khub_registered"),
        F.count_if((F.col("khub_rows") > 0) & placed).alias("khub_placed"),
        F.count_if(placed).alias("total_placed"),
    )
    j = intake.join(facts, "passout_year", "left").select(
        "passout_year", "total_students",
        *_counts0("campus_placed", "fmml_registered", "fmml_placed", "khub_registered",
                  "khub_placed", "total_placed"))
    return j.select(
        "passout_year", "total_students", "campus_placed",
        pct("campus_placed", "total_students").alias("campus_pct"),
        "fmml_registered", "fmml_placed", pct("fmml_placed", "fmml_registered").alias("fmml_pct"),
        "khub_registered", "khub_placed", pct("khub_placed", "khub_registered").alias("khub_pct"),
        "total_placed", pct("total_placed", "total_students").alias("total_pct"),
    ).orderBy("passout_year")


CELL = ["passout_year", "college", "branch"]


def placement_rate(t: Tables, corrected: bool = False) -> DataFrame:
    """Per intake year: placed students (any source), rate, salary and type counts.

    Students join intake rows on year, college and branch (exact text);
    students outside every intake cell drop out.  The published figure
    sums intake after joining students and offers, so each intake total is
    counted once per joined row; `corrected=False` reproduces that weight
    (the sum over the cell's students of max(1, offers), 1 for an empty
    cell), `corrected=True` counts each intake row once.
    """
    cell = student_facts(t).groupBy(*CELL).agg(
        F.sum(F.greatest(F.lit(1), F.col("offers"))).alias("weight"),
        F.count_if(F.col("offers") > 0).alias("placed"),
        F.count_if(F.col("it_offers") > 0).alias("it_placed"),
        F.count_if(F.col("non_it_offers") > 0).alias("non_it_placed"),
        F.sum("ctc_sum").alias("ctc_sum"),
        F.sum("ctc_count").alias("ctc_count"),
        F.max("ctc_max").alias("max_ctc"),
    )
    weight = F.lit(1) if corrected else F.coalesce(F.col("weight"), F.lit(1))
    g = t.intake.join(cell, CELL, "left").groupBy("passout_year").agg(
        F.sum(F.col("total_students") * weight).cast("long").alias("total_students"),
        F.coalesce(F.sum("placed"), F.lit(0)).cast("long").alias("placed_students"),
        F.sum("ctc_sum").alias("ctc_sum"),
        F.coalesce(F.sum("ctc_count"), F.lit(0)).alias("ctc_count"),
        F.max("max_ctc").alias("max_ctc"),
        F.coalesce(F.sum("it_placed"), F.lit(0)).cast("long").alias("it_placed"),
        F.coalesce(F.sum("non_it_placed"), F.lit(0)).cast("long").alias("non_it_placed"),
    )
    return g.select(
        "passout_year", "total_students", "placed_students",
        pct("placed_students", "total_students").alias("placement_rate_pct"),
        ratio_half_up("ctc_sum", "ctc_count").alias("avg_ctc"),
        F.col("max_ctc").cast("decimal(6,2)").alias("max_ctc"),
        "it_placed", "non_it_placed",
    ).orderBy("passout_year")


def member_comparison(t: Tables, members: DataFrame, key: str, labels: tuple,
                      with_median: bool, with_non_it: bool,
                      drop_placeholders: bool) -> DataFrame:
    """Offers of programme members against those of everybody else.

    `members` is the programme table; a roll number with any row is a
    member.  Student counts come from a per-(group, student) pre-aggregate,
    salary figures from the offers themselves; both read the same joined
    shuffle, which Spark reuses.
    """
    offers = t.placements
    if drop_placeholders:
        offers = offers.filter(~is_placeholder("company_name", t.rules))
    keys = member_rows(members, "_rows").select("roll_no", F.lit(True).alias("_member"))
    flagged = offers.join(keys, "roll_no", "left").withColumn(
        "_grp", F.when(F.col("_member"), F.lit(1)).otherwise(F.lit(0)))
    per_student = flagged.groupBy("_grp", "roll_no").agg(
        F.bool_or(F.col("offer_type") == "IT").alias("_it"),
        F.bool_or(F.col("offer_type") == "Non-IT").alias("_non_it"))
    counts = per_student.groupBy("_grp").agg(
        F.count(F.lit(1)).alias("placed_students"),
        F.count_if("_it").alias("it_offers"),
        F.count_if("_non_it").alias("non_it_offers"))
    stats = [F.max("ctc_lpa").alias("max_ctc"), F.min("ctc_lpa").alias("min_ctc")]
    if with_median:
        stats.append(median_2dp("ctc_lpa").alias("median_ctc"))
    salary = flagged.groupBy("_grp").agg(*stats)
    j = counts.join(salary, "_grp")
    label = (F.when(F.col("_grp") == 1, F.lit(labels[0])).otherwise(F.lit(labels[1]))
             if labels else F.col("_grp").cast("int"))
    cols = [label.alias(key), F.col("placed_students").cast("long").alias("placed_students"),
            F.col("max_ctc").cast("decimal(6,2)").alias("max_ctc"),
            F.col("min_ctc").cast("decimal(6,2)").alias("min_ctc")]
    if with_median:
        cols.append("median_ctc")
    cols.append(F.col("it_offers").cast("long").alias("it_offers"))
    if with_non_it:
        cols.append(F.col("non_it_offers").cast("long").alias("non_it_offers"))
    return j.orderBy(F.col("_grp").desc()).select(*cols)


def fmml_impact(t: Tables) -> DataFrame:
    """FMML members' offers against non-members' (placeholders count).

    `it_offers` and `non_it_offers` count students, not offers (names kept for
    compatibility with existing dashboards).
    """
    return member_comparison(t, t.fmml, "group_label", ("FMML", "Non-FMML"),
                             with_median=True, with_non_it=True, drop_placeholders=False)


def khub_impact(t: Tables) -> DataFrame:
    """KHUB club members' offers against non-members', by membership, not source."""
    return member_comparison(t, t.khub, "group_label", ("KHUB", "Non-KHUB"),
                             with_median=False, with_non_it=True, drop_placeholders=False)


def offer_type_stats(t: Tables) -> DataFrame:
    """Per offer type (NULL is its own group): offers, students, salary range."""
    g = t.placements.groupBy("offer_type").agg(
        F.count(F.lit(1)).alias("offer_count"),
        F.count_distinct("roll_no").alias("student_count"),
        F.min("ctc_lpa").alias("min_ctc"),
        F.max("ctc_lpa").alias("max_ctc"),
        median_2dp("ctc_lpa").alias("median_ctc"),
    )
    return g.orderBy(F.col("max_ctc").desc_nulls_first(), F.col("offer_type").asc_nulls_last()).select(
        "offer_type", F.col("offer_count").cast("long"), F.col("student_count").cast("long"),
        F.col("min_ctc").cast("decimal(6,2)"), F.col("max_ctc").cast("decimal(6,2)"), "median_ctc")


def ctc_bands(t: Tables, drop_placeholders: bool = False) -> DataFrame:
    """Offers and distinct students per salary band, highest band first."""
    p = t.placements
    if drop_placeholders:
        p = p.filter(~is_placeholder("company_name", t.rules))
    label, order = salary_band("ctc_lpa", t.rules)
    g = p.groupBy(label.alias("salary_band"), order.alias("band_order")).agg(
        F.count(F.lit(1)).alias("offer_count"),
        F.count_distinct("roll_no").alias("student_count"))
    return g.orderBy(F.col("band_order").desc()).select(
        "salary_band", F.col("offer_count").cast("long"), F.col("student_count").cast("long"),
        "band_order")


def ctc_band_share(t: Tables) -> DataFrame:
    """Each band's share of all offers, to one decimal."""
    total = t.placements.agg(F.count(F.lit(1))).scalar()
    b = ctc_bands(t)
    return b.select("salary_band", "band_order", "offer_count",
                    pct("offer_count", total, scale=1).alias("share")).orderBy(F.col("band_order").desc())


def _placement_by(t: Tables, key: str, passout_year: int | None) -> DataFrame:
    """Intake and student facts grouped by one key, intake side kept."""
    intake = _year(t.intake, passout_year).groupBy(key).agg(
        F.sum("total_students").cast("long").alias("total_students"))
    placed = F.col("offers") > 0
    facts = _year(student_facts(t), passout_year).groupBy(key).agg(
        F.count_if(F.col("campus_offers") > 0).alias("placed_students"),
        F.count_if((F.col("fmml_rows") > 0) & placed).alias("fmml_placed"),
        F.count_if((F.col("khub_rows") > 0) & placed).alias("khub_students"),
        F.max("ctc_max").alias("max_ctc"))
    j = intake.join(facts, key, "left").select(
        key, "total_students", *_counts0("placed_students", "fmml_placed", "khub_students"),
        F.col("max_ctc").cast("decimal(6,2)").alias("max_ctc"))
    return j.select(key, "total_students", "placed_students",
                    pct("placed_students", "total_students").alias("placement_rate"),
                    "fmml_placed", "khub_students", "max_ctc"
                    ).orderBy(F.col("placement_rate").desc_nulls_last(), F.col(key))


def branch_summary(t: Tables, passout_year: int | None = None) -> DataFrame:
    """Per intake branch: intake, campus-placed students and rate, programme
    members placed (`khub_students` counts placed KHUB members), top salary."""
    return _placement_by(t, "branch", passout_year)


def college_summary(t: Tables) -> DataFrame:
    """`branch_summary`'s measures per intake college over all years."""
    return _placement_by(t, "college", None)


def branch_totals(t: Tables, passout_year: int | None = None) -> DataFrame:
    """Grand totals of `branch_summary`; the rate has one decimal, 0 if no intake."""
    b = branch_summary(t, passout_year).agg(
        F.coalesce(F.sum("total_students"), F.lit(0)).cast("long").alias("total_students"),
        F.coalesce(F.sum("placed_students"), F.lit(0)).cast("long").alias("placed_students"),
        F.coalesce(F.sum("fmml_placed"), F.lit(0)).cast("long").alias("fmml_placed"),
        F.coalesce(F.sum("khub_students"), F.lit(0)).cast("long").alias("khub_students"))
    return b.select("total_students", "placed_students",
                    pct("placed_students", "total_students", scale=1, zero=True).alias("placement_rate"),
                    "fmml_placed", "khub_students")


def source_breakdown(t: Tables, passout_year: int | None = None) -> DataFrame:
    """Placed count, base and percentage for Campus, Total, KHUB and FMML."""
    o = overview(t, passout_year)
    rows = F.array(
        F.struct(F.lit("Campus").alias("category"), F.col("placed_students").alias("placed"),
                 F.col("total_students").alias("base")),
        F.struct(F.lit("Total").alias("category"), F.col("total_placed_all").alias("placed"),
                 F.col("total_students").alias("base")),
        F.struct(F.lit("KHUB").alias("category"), F.col("khub_placed").alias("placed"),
                 F.col("total_khub").alias("base")),
        F.struct(F.lit("FMML").alias("category"), F.col("fmml_placed").alias("placed"),
                 F.col("total_fmml").alias("base")),
    )
    return o.select(F.inline(rows)).select(
        "category", F.col("placed").cast("long"), F.col("base").cast("long"),
        pct("placed", "base", zero=True).alias("pct"))


def company_summary(t: Tables, limit: int | None = 30, corrected: bool = False,
                    drop_placeholders: bool = False) -> DataFrame:
    """Recruiters per exact company spelling and offer type.

    The published figure joins each offer to every FMML and KHUB row of its
    student, so an offer counts max(1, FMML rows) x max(1, KHUB rows) times
    in `total_offers`; `corrected=True` counts each offer once.  Students
    are first reduced to one row per (company, type, student), so a very
    large recruiter is spread over many tasks before the final group-by.
    """
    p = t.placements
    if drop_placeholders:
        p = p.filter(~is_placeholder("company_name", t.rules))
    j = (p.join(member_rows(t.fmml, "fmml_rows"), "roll_no", "left")
          .join(member_rows(t.khub, "khub_rows"), "roll_no", "left"))
    copies = (F.greatest(F.lit(1), F.coalesce(F.col("fmml_rows"), F.lit(0)))
              * F.greatest(F.lit(1), F.coalesce(F.col("khub_rows"), F.lit(0))))
    per = j.groupBy("company_name", "offer_type", "roll_no").agg(
        F.sum(F.lit(1) if corrected else copies).alias("n"),
        F.max("ctc_lpa").alias("mx"),
        F.bool_or(F.col("fmml_rows") > 0).alias("f"),
        F.bool_or(F.col("khub_rows") > 0).alias("k"))
    g = per.groupBy("company_name", "offer_type").agg(
        F.sum("n").cast("long").alias("total_offers"),
        F.count(F.lit(1)).cast("long").alias("unique_students"),
        F.max("mx").cast("decimal(6,2)").alias("max_ctc"),
        F.count_if(F.coalesce(F.col("f"), F.lit(False))).cast("long").alias("fmml_students"),
        F.count_if(F.coalesce(F.col("k"), F.lit(False))).cast("long").alias("khub_students"))
    g = g.orderBy(F.col("total_offers").desc(), F.col("company_name").asc_nulls_last(),
                  F.col("offer_type").asc_nulls_last())
    return g.limit(limit) if limit is not None else g


def top_packages(t: Tables, limit: int = 20) -> DataFrame:
    """Highest offers of registered students, placeholders removed.

    As in the published list, an offer repeats once per combination of its
    student's FMML and KHUB rows.  Copies share the sort key, so the top
    `limit` offers are taken first (a distributed top-k) and only they are
    looked up in the programme tables and repeated.
    """
    s = t.students.select("roll_no", "name", "branch", "college", "passout_year")
    p = t.placements.filter(~is_placeholder("company_name", t.rules)).join(s, "roll_no")
    order = [F.col("ctc_lpa").desc_nulls_first(), F.col("placement_id").asc()]
    top = rows_of_students(p.orderBy(*order).limit(limit), fmml_rows=t.fmml, khub_rows=t.khub)
    copies = (F.greatest(F.lit(1), "fmml_rows") * F.greatest(F.lit(1), "khub_rows")).cast("int")
    rep = top.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.least(copies, F.lit(limit)))))
    return rep.orderBy(*order).limit(limit).select(
        "placement_id", "roll_no", "name", "branch", "college", "passout_year", "company_name",
        "ctc_lpa", "offer_type", "role", "source",
        (F.col("fmml_rows") > 0).alias("has_fmml"), (F.col("khub_rows") > 0).alias("has_khub"))


def fmml_detail(t: Tables, corrected: bool = False) -> DataFrame:
    """Per FMML batch and status: participants, placed members, average score.

    The published figure joins each FMML row to every offer of its student, so
    rows and scores weigh max(1, offers); `corrected=True` weighs each row once.
    """
    oc = t.placements.groupBy("roll_no").agg(F.count(F.lit(1)).alias("offers"))
    f = t.fmml.join(oc, "roll_no", "left")
    w = F.lit(1).cast("long") if corrected else F.greatest(F.lit(1), F.coalesce(F.col("offers"), F.lit(0))).cast("long")
    per = f.groupBy("fmml_batch", "status", "roll_no").agg(
        F.sum(w).alias("part"),
        F.sum(F.when(F.col("score").isNotNull(), F.col("score") * w)).alias("ssum"),
        F.sum(F.when(F.col("score").isNotNull(), w)).alias("scnt"),
        F.bool_or(F.coalesce(F.col("offers"), F.lit(0)) > 0).alias("placed"))
    g = per.groupBy("fmml_batch", "status").agg(
        F.sum("part").cast("long").alias("participants"),
        F.count_if("placed").cast("long").alias("placed"),
        F.sum("ssum").alias("ssum"), F.sum("scnt").alias("scnt"))
    return g.select("fmml_batch", "status", "participants", "placed",
                    ratio_half_up("ssum", "scnt").alias("avg_score")
                    ).orderBy(F.col("fmml_batch").asc_nulls_last(), F.col("status").asc_nulls_last())


def batch_summary(t: Tables) -> DataFrame:
    """Per intake year (newest first): the intake rows as a nested list and
    registered, placed, FMML and KHUB student counts."""
    i = t.intake.groupBy("passout_year").agg(
        F.sort_array(F.collect_list(F.struct("college", "branch", "id", "total_students"))).alias("_rows"),
        F.sum("total_students").cast("long").alias("total_intake"))
    data = F.transform("_rows", lambda r: F.struct(
        r["id"].alias("id"), r["college"].alias("college"), r["branch"].alias("branch"),
        r["total_students"].alias("total_students")))
    f = student_facts(t).groupBy("passout_year").agg(
        F.count(F.lit(1)).alias("registered_students"),
        F.count_if(F.col("offers") > 0).alias("placed_students"),
        F.count_if(F.col("fmml_rows") > 0).alias("fmml_count"),
        F.count_if(F.col("khub_rows") > 0).alias("khub_count"))
    return i.join(f, "passout_year", "left").select(
        "passout_year", data.alias("intake_data"), "total_intake",
        *_counts0("registered_students", "placed_students", "fmml_count", "khub_count")
    ).orderBy(F.col("passout_year").desc())


def placeholder_audit(t: Tables) -> DataFrame:
    """Stored placeholder offers per raw spelling, most first, then a total row
    (company_name NULL).  No rows at all when there is no placeholder."""
    ph = t.placements.filter(is_placeholder("company_name", t.rules))
    r = ph.rollup("company_name").agg(F.count(F.lit(1)).cast("long").alias("cnt"),
                                      F.grouping("company_name").alias("_total"))
    return r.orderBy("_total", F.col("cnt").desc(), "company_name").select("company_name", "cnt")


def reconciliation_counts(t: Tables) -> DataFrame:
    """Seven cross-check totals of intake, offers and FMML membership."""
    per = t.placements.groupBy("roll_no").agg(
        F.bool_or(F.col("source").isNotNull() & (F.col("source") != "KHUB")).alias("nk"),
        F.bool_or(F.col("source") == "KHUB").alias("k"),
        F.lit(True).alias("placed"))
    fm = member_rows(t.fmml, "fmml_rows")
    j = per.join(fm, "roll_no", "full")
    member = F.col("fmml_rows").isNotNull()
    agg = j.agg(
        F.count_if(F.coalesce(F.col("nk"), F.lit(False))).cast("long").alias("non_khub_placed"),
        F.count_if(F.coalesce(F.col("k"), F.lit(False))).cast("long").alias("khub_offer_students"),
        F.count_if(member).cast("long").alias("fmml_members"),
        F.count_if(member & F.col("placed").isNotNull()).cast("long").alias("fmml_placed"),
        F.count_if(member & F.coalesce(F.col("k"), F.lit(False))).cast("long").alias("fmml_khub_placed"),
        F.count_if(F.col("placed").isNotNull()).cast("long").alias("total_placed"))
    total_intake = t.intake.agg(F.coalesce(F.sum("total_students"), F.lit(0)).cast("long")).scalar()
    return agg.select(total_intake.alias("total_intake"), "non_khub_placed", "khub_offer_students",
                      "fmml_members", "fmml_placed", "fmml_khub_placed", "total_placed")


def cohort_trend(t: Tables) -> DataFrame:
    """Per branch and intake year: campus placement rate and its change from
    the branch's previous intake year."""
    from pyspark.sql import Window

    intake = t.intake.groupBy("branch", "passout_year").agg(
        F.sum("total_students").cast("long").alias("intake"))
    facts = student_facts(t).groupBy("branch", "passout_year").agg(
        F.count_if(F.col("campus_offers") > 0).alias("campus_placed"))
    j = intake.join(facts, ["branch", "passout_year"], "left").select(
        "branch", "passout_year", "intake", *_counts0("campus_placed"))
    j = j.withColumn("rate", pct("campus_placed", "intake"))
    w = Window.partitionBy("branch").orderBy("passout_year")
    return j.withColumn("change", (F.col("rate") - F.lag("rate").over(w)).cast("decimal(10,2)")).orderBy(
        "branch", "passout_year")


def ctc_by_branch_year(t: Tables) -> DataFrame:
    """Salary spread per graduating year and branch of registered students:
    offers, placed students, and min, median and max salary, placeholder
    offers excluded.  Medians are exact and rounded half up."""
    o = (t.placements.filter(~is_placeholder("company_name", t.rules))
         .join(t.students.select("roll_no", "passout_year", "branch"), "roll_no"))
    g = o.groupBy("passout_year", "branch").agg(
        F.count(F.lit(1)).cast("long").alias("offers"),
        F.count_distinct("roll_no").cast("long").alias("placed_students"),
        F.min("ctc_lpa").cast("decimal(6,2)").alias("min_ctc"),
        median_2dp("ctc_lpa").alias("median_ctc"),
        F.max("ctc_lpa").cast("decimal(6,2)").alias("max_ctc"))
    return g.orderBy("passout_year", "branch")


def offer_source_mix(t: Tables) -> DataFrame:
    """Per graduating year and offer source (NULL its own group): offers,
    distinct students and median salary of registered students' offers."""
    o = t.placements.join(t.students.select("roll_no", "passout_year"), "roll_no")
    g = o.groupBy("passout_year", "source").agg(
        F.count(F.lit(1)).cast("long").alias("offers"),
        F.count_distinct("roll_no").cast("long").alias("students"),
        median_2dp("ctc_lpa").alias("median_ctc"))
    return g.orderBy("passout_year", F.col("source").asc_nulls_last())


def gender_placement(t: Tables) -> DataFrame:
    """Per graduating year and gender (NULL its own group): registered
    students, students with any offer, and the share placed (pct, 2 places)."""
    g = student_facts(t).join(t.students.select("roll_no", "gender"), "roll_no").groupBy(
        "passout_year", "gender").agg(
        F.count(F.lit(1)).cast("long").alias("registered"),
        F.count_if(F.col("offers") > 0).cast("long").alias("placed"))
    return g.select("passout_year", "gender", "registered", "placed",
                    pct("placed", "registered").alias("placed_pct")).orderBy(
        "passout_year", F.col("gender").asc_nulls_last())
