"""Whether programme members get placed more often than comparable students."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.sources.tables import Tables

PEERS = ["passout_year", "college", "branch", "grade"]


def programme_effect(t: Tables) -> DataFrame:
    """Per programme and graduating year, members placed against members expected to be.

    A member's peers are the non-members of the same year, college, branch
    and whole grade; a missing grade is a grade of its own.  Each member is
    expected to be placed as often as its peers are, so counts per group of
    peers are enough and members are never paired with peers.  Members
    without a peer are not compared.
    """
    marked = t.students.select("roll_no", *PEERS[:3], F.col("grad_cgpa").cast("int").alias("grade"))
    for name, table in (("placed", t.placements), ("fmml", t.fmml), ("khub", t.khub)):
        marked = marked.join(table.select("roll_no", F.lit(1).alias(name)).distinct(), "roll_no", "left")

    def effect(programme: str, flag: str) -> DataFrame:
        member, placed = F.col(flag).isNotNull(), F.col("placed").isNotNull()
        groups = marked.groupBy(*PEERS).agg(
            F.count_if(member).alias("members"), F.count_if(member & placed).alias("placed"),
            F.count_if(~member).alias("peers"), F.count_if(~member & placed).alias("peers_placed"))
        compared = F.col("peers") > 0
        share = F.when(compared, F.col("members") * F.col("peers_placed") / F.col("peers"))
        return groups.filter("members > 0").groupBy("passout_year").agg(
            F.sum("members").alias("members"), F.sum(F.when(compared, F.col("members")).otherwise(0)).alias("compared"),
            F.sum(F.when(compared, F.col("placed")).otherwise(0)).alias("placed"),
            F.coalesce(F.sum(share), F.lit(0.0)).alias("expected"),
        ).select(F.lit(programme).alias("programme"), "passout_year", "members", "compared", "placed", "expected",
                 F.when(F.col("expected") > 0, F.col("placed") / F.col("expected")).alias("ratio"))

    return reduce(DataFrame.unionByName, [effect("FMML", "fmml"), effect("KHUB", "khub")]).orderBy("programme", "passout_year")
