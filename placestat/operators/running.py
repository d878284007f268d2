"""Running maximum over a global order without a single-partition window.

Rows are cut into at most `buckets` contiguous ranges of the order column
(boundaries from approximate quantiles: at most `buckets` - 1 values).  Each range's
maximum is combined with those of earlier ranges over at most `buckets`
rows, and a window partitioned by range finishes the running value inside
each range.  The result is exact; only the range boundaries are approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(df: DataFrame, order: str, value: str, out: str, buckets: int = 256) -> DataFrame:
    """Add `out`: the largest `value` among rows with a smaller `order` (NULL if none).

    `order` must be unique.
    """
    qs = [i / buckets for i in range(1, buckets)]
    # At most buckets - 1 boundary values: small, fixed-size metadata.
    bounds = df.agg(F.percentile_approx(order, qs, 10000)).collect()[0][0] or []
    edges = F.array(*[F.lit(x) for x in sorted(set(bounds))]) if bounds else F.array().cast(
        f"array<{df.schema[order].dataType.simpleString()}>")
    b = df.withColumn("_rb", F.size(F.filter(edges, lambda x: x < F.col(order))))
    per = b.groupBy("_rb").agg(F.max(value).alias("_rm"))
    prefix = per.select("_rb", F.max("_rm").over(
        Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)).alias("_rp"))
    inside = F.max(value).over(Window.partitionBy("_rb").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1))
    return b.join(F.broadcast(prefix), "_rb").withColumn(out, F.greatest(inside, F.col("_rp"))).drop(
        "_rb", "_rp")
