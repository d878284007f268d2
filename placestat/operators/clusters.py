"""Entity resolution: students sharing contact details, companies under
several spellings.  Both build a graph and take its connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.functions.common import is_campus, is_placeholder
from placestat.operators.graph import connected_components
from placestat.sources.tables import Tables

# Node ids: records sort before hub nodes, so a component's smallest id is
# always a record (the smallest roll number or spelling, by code point).
RECORD, HUB = "0", "1"


def duplicate_student_clusters(t: Tables) -> DataFrame:
    """Students linked by a shared phone (last 10 digits, at least 10 digits)
    or e-mail (lower-cased, trimmed), transitively.  One row per student in
    a cluster of two or more."""
    digits = F.regexp_replace(F.coalesce(F.col("phone"), F.lit("")), r"\D", "")
    phone = F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))
    mail = F.lower(F.trim(F.col("email")))
    email = F.when(mail != "", mail)
    s = t.students.select(F.concat(F.lit(RECORD), F.col("roll_no")).alias("src"),
                          phone.alias("p"), email.alias("m"))
    edges = (s.filter(F.col("p").isNotNull()).select("src", F.concat(F.lit(HUB + "p"), "p").alias("dst"))
             .unionByName(s.filter(F.col("m").isNotNull())
                          .select("src", F.concat(F.lit(HUB + "e"), "m").alias("dst"))))
    comp = connected_components(edges).filter(F.col("node").startswith(RECORD))
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")).filter("cluster_size >= 2")
    return comp.join(sizes, "label").select(
        F.col("node").substr(F.lit(2), F.length("node")).alias("roll_no"),
        F.col("label").substr(F.lit(2), F.length("label")).alias("cluster_id"),
        F.col("cluster_size").cast("long")).orderBy("cluster_id", "roll_no")


def name_key(c) -> F.Column:
    """Lower-cased letters and digits as words, trailing legal-form words
    (pvt, private, ltd, limited, inc) dropped, then joined without spaces."""
    words = F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", " "))
    core = F.regexp_replace(words, r"((^|\s)(pvt|private|ltd|limited|inc))+$", "")
    return F.regexp_replace(core, " ", "")


def company_name_clusters(t: Tables, min_len: int = 8) -> DataFrame:
    """Company spellings linked when their name keys are equal, or when both
    keys have at least `min_len` characters and differ by one insertion,
    deletion or substitution; transitively.  Placeholders are left out.

    Keys differing by one substitution at position i share the hub
    (i, key without character i); a key one character longer than another
    links to it when deleting one of its characters gives that key.  Both
    are found with equi-joins on generated deletions, never by comparing
    all pairs.
    """
    names = t.placements.filter(~is_placeholder("company_name", t.rules)).groupBy("company_name").agg(
        F.count(F.lit(1)).cast("long").alias("offers")).withColumn("key", name_key(F.col("company_name")))
    keys = names.select("key").distinct()
    to_key = names.select(F.concat(F.lit(RECORD), "company_name").alias("src"),
                          F.concat(F.lit(HUB + "k"), "key").alias("dst"))
    long_keys = keys.filter(F.length("key") >= min_len)
    dels = long_keys.select("key", F.posexplode(F.sequence(F.lit(1), F.length("key"))).alias("_p", "i")).select(
        "key", "i", F.overlay(F.col("key"), F.lit(""), F.col("i"), F.lit(1)).alias("d"))
    subst = dels.select(F.concat(F.lit(HUB + "k"), "key").alias("src"),
                        F.concat(F.lit(HUB + "s"), F.col("i").cast("string"), F.lit(":"), "d").alias("dst"))
    shorter = long_keys.select(F.col("key").alias("d"))
    insert = dels.filter(F.length("d") >= min_len).join(shorter, "d").select(
        F.concat(F.lit(HUB + "k"), "key").alias("src"), F.concat(F.lit(HUB + "k"), "d").alias("dst"))
    comp = connected_components(to_key.unionByName(subst).unionByName(insert)).filter(
        F.col("node").startswith(RECORD)).select(
        F.col("node").substr(F.lit(2), F.length("node")).alias("company_name"),
        F.col("label").substr(F.lit(2), F.length("label")).alias("cluster_id"))
    sizes = comp.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return comp.join(sizes, "cluster_id").join(names.select("company_name", "offers"), "company_name").select(
        "company_name", "cluster_id", "cluster_size", "offers").orderBy("cluster_id", "company_name")


def unify_company_names(t: Tables, clusters: DataFrame) -> DataFrame:
    """Offers under one name per recruiter, and one offer per student and recruiter.

    `clusters` is what `company_name_clusters` found.  A recruiter's name is
    its most used spelling, ties to the smallest.  Merged offers keep the
    smallest id, the best salary and the latest known type, role, date and
    source, a campus source before others.  Offers without a recruiter stay as
    they are.
    """
    names = clusters.groupBy("cluster_id").agg(
        F.min(F.struct((-F.col("offers")).alias("rank"), "company_name"))["company_name"].alias("name"))
    renamed = clusters.join(names, "cluster_id").select("company_name", "name")
    offers = t.placements.join(renamed, "company_name", "left")
    own = F.col("name").isNull() | F.col("roll_no").isNull()

    def latest(column: str, wanted: F.Column | None = None) -> F.Column:
        known = F.col(column).isNotNull() if wanted is None else wanted
        return F.max_by(column, F.when(known, F.col("placement_id")))

    merged = offers.filter(~own).groupBy("roll_no", F.col("name").alias("company_name")).agg(
        F.min("placement_id").alias("placement_id"), F.max("ctc_lpa").alias("ctc_lpa"),
        latest("offer_type").alias("offer_type"), latest("role").alias("role"),
        F.coalesce(latest("source", is_campus("source", t.rules)), latest("source")).alias("source"),
        latest("offer_date").alias("offer_date"))
    columns = t.placements.columns
    return merged.select(*columns).unionByName(
        offers.filter(own).withColumn("company_name", F.coalesce("name", "company_name")).select(*columns))
