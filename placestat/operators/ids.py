"""Dense, unique ids for new rows without a sequence and without one task.

New keys are hashed into a bounded number of buckets; a per-bucket count
(at most `buckets` rows, so safe to broadcast) gives each bucket an offset,
and a row number inside the bucket finishes the id.  Ids are deterministic
for a given input, so a recomputed partition after an executor loss gets
the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_ids(df: DataFrame, order: list[str | Column], start: Column, name: str,
               buckets: int | None = None) -> DataFrame:
    """Add `name` = start + 1, start + 2, ... to every row of `df`.

    `order` must identify rows uniquely; it fixes the order inside a bucket.
    `start` is a scalar column (for example the largest stored id).
    """
    if buckets is None:
        # As many buckets as shuffle partitions (at least 256), so the
        # numbering runs in parallel; the offsets table stays that small.
        buckets = max(256, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(buckets)))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    rn = F.row_number().over(Window.partitionBy("_bucket").orderBy(*cols))
    out = b.join(F.broadcast(offsets), "_bucket").withColumn(
        name, (start + F.coalesce(F.col("_off"), F.lit(0)) + rn).cast("long"))
    return out.drop("_bucket", "_off")


def max_id(df: DataFrame, col: str) -> Column:
    """The largest stored id (0 for an empty table) as a scalar column."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("long")).scalar()
