"""Intake edits: upserts by (year, college, branch), corrections and deletions by id.

Edits apply in `edit_seq` order, but the outcome per intake key depends only
on a few order statistics of its own edits, so the whole stream is resolved
with one group-by per key instead of a sequential loop:

* a stored row deleted by its first valid delete (at seq D) is gone unless
  an upsert of its key follows D; that upsert inserts a new row with a new
  id, and the last later upsert sets its total;
* otherwise the row's total is the last of its valid upserts and updates;
* a key with no stored row exists once any valid upsert names it.

Updates and deletes name stored ids only; ids of inserted rows are new.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestat.config import DEFAULT_RULES, Rules
from placestat.operators.ids import assign_ids, max_id

KEY = ["passout_year", "college", "branch"]
OUT = ["id", "passout_year", "college", "branch", "total_students"]


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c).cast("string") == "")


def upsert_status(edits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Upsert edits with `status` skipped, failed or ok and a failure reason."""
    u = edits.filter(F.col("action") == "upsert")
    skipped = (_blank("passout_year") | _blank("college") | _blank("branch")
               | F.col("total_students").isNull() | (F.col("total_students") == 0))
    reason = (F.when(~F.col("college").isin(*rules.colleges), F.lit("unknown college"))
              .when(F.col("total_students") < 0, F.lit("negative total"))
              .when(F.length("branch") > rules.max_branch, F.lit("branch too long")))
    return u.withColumn("status", F.when(skipped, "skipped").when(reason.isNotNull(), "failed")
                        .otherwise("ok")).withColumn("reason", F.when(~skipped, reason))


def _deletes(stored: DataFrame, edits: DataFrame) -> DataFrame:
    """First delete of each stored id."""
    d = edits.filter((F.col("action") == "delete") & F.col("intake_id").isNotNull())
    return d.groupBy(F.col("intake_id").alias("id")).agg(F.min("edit_seq").alias("_del_seq")).join(
        stored.select("id"), "id", "left_semi")


def update_status(stored: DataFrame, edits: DataFrame, with_deletes: bool = True) -> DataFrame:
    """Update edits with `status` ok or failed and the reason of a failure."""
    u = edits.filter(F.col("action") == "update")
    ids = stored.select(F.col("id").alias("intake_id"), F.lit(True).alias("_known"))
    u = u.join(ids, "intake_id", "left")
    if with_deletes:
        dels = _deletes(stored, edits).withColumnRenamed("id", "intake_id")
        u = u.join(dels, "intake_id", "left")
        gone = F.coalesce(F.col("_del_seq") < F.col("edit_seq"), F.lit(False))
    else:
        gone = F.lit(False)
    reason = (F.when(F.col("_known").isNull() | gone, F.lit("unknown intake id"))
              .when(F.coalesce(F.col("total_students"), F.lit(0)) <= 0, F.lit("total must be positive")))
    return u.withColumn("status", F.when(reason.isNull(), "ok").otherwise("failed")).withColumn("reason", reason)


def apply_intake_edits(stored: DataFrame, edits: DataFrame, rules: Rules = DEFAULT_RULES,
                       actions: tuple[str, ...] = ("upsert", "update", "delete")) -> DataFrame:
    """The intake table after applying the chosen kinds of edits in order."""
    edits = edits.filter(F.col("action").isin(*actions))
    ups = upsert_status(edits, rules).filter(F.col("status") == "ok").select(
        *KEY, "edit_seq", "total_students", F.lit("upsert").alias("_kind"))
    upd = update_status(stored, edits, "delete" in actions).filter(F.col("status") == "ok").drop(*KEY).join(
        stored.select(F.col("id").alias("intake_id"), *KEY), "intake_id").select(
        *KEY, "edit_seq", "total_students", F.lit("update").alias("_kind"))
    dels = _deletes(stored, edits).join(stored.select("id", *KEY), "id").select(
        *KEY, F.col("_del_seq").alias("edit_seq"), F.lit(None).cast("int").alias("total_students"),
        F.lit("delete").alias("_kind"))
    ev = ups.unionByName(upd).unionByName(dels)
    per_key = ev.groupBy(*KEY).agg(
        F.min(F.when(F.col("_kind") == "delete", F.col("edit_seq"))).alias("_d"),
        F.max_by("total_students", F.when(F.col("_kind") != "delete", F.col("edit_seq"))).alias("_last"),
        F.max(F.when(F.col("_kind") != "delete", F.col("edit_seq"))).alias("_last_seq"))
    # Upserts after the delete decide whether the key comes back.
    after = ev.alias("e").join(per_key.select(*KEY, "_d").alias("k"), KEY).filter(
        (F.col("_kind") == "upsert") & F.col("_d").isNotNull() & (F.col("edit_seq") > F.col("_d"))
    ).groupBy(*KEY).agg(F.max_by("total_students", "edit_seq").alias("_after"))
    per_key = per_key.join(after, KEY, "left")
    s = stored.select(*OUT).join(per_key, KEY, "left")
    kept = s.filter(F.col("_d").isNull()).select(
        "id", *KEY, F.coalesce(F.col("_last"), F.col("total_students")).cast("int").alias("total_students"))
    stored_keys = stored.select(*KEY)
    revived = per_key.filter(F.col("_after").isNotNull()).select(*KEY, F.col("_after").alias("total_students"))
    fresh = per_key.join(stored_keys, KEY, "left_anti").filter(F.col("_last").isNotNull()).select(
        *KEY, F.col("_last").alias("total_students"))
    new = revived.unionByName(fresh)
    new = assign_ids(new, KEY, max_id(stored, "id"), "id").select(
        "id", *KEY, F.col("total_students").cast("int"))
    return kept.unionByName(new).select(*OUT)


def failed_intake_edits(stored: DataFrame, edits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every upsert or update that failed, with its reason."""
    ups = upsert_status(edits, rules).filter(F.col("status") == "failed")
    upd = update_status(stored, edits).filter(F.col("status") == "failed")
    cols = ["edit_seq", "action", "passout_year", "college", "branch", "total_students", "intake_id", "reason"]
    return ups.select(*cols).unionByName(upd.select(*cols)).orderBy("edit_seq")
