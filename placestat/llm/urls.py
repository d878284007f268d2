"""URL verdicts: rules first, then trust and distrust spread over links between hosts.

Hosts with pages that a rule allows are trusted seeds, hosts with pages that
a rule blocks distrusted ones.  Trust follows links (who is linked from a
trusted host), distrust goes against them (who links to a blocked one), both
by personalised PageRank.  A host whose distrust outweighs its trust by a
margin is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestat.llm.columns import materialize

LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/"'?#\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """A host with its subdomains, the beginning of a path there, and whether such pages are allowed."""

    host: str
    path: str
    allow: bool


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no `://`."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def best_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits columns host and path, as a struct of size, rule and allow; else null."""
    fits = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.allow).alias("allow"))) for r in rules]
    none = F.lit(None).cast("struct<size:int,rule:string,allow:boolean>")
    return F.greatest(none, none, *fits)


def spread(edges: DataFrame, seeds: DataFrame, follow: float, tolerance: float) -> DataFrame:
    """(host, trust, distrust) after spreading the seeds' values over edges (src, dst, n).

    Each step passes the share `follow` of a host's value on.  Steps end when
    the values change by less than `tolerance` of the seeds in all.
    """
    out, into = edges.groupBy("src").agg(F.sum("n").alias("total")), edges.groupBy("dst").agg(F.sum("n").alias("total"))
    flows = materialize(
        edges.join(out, "src").select(F.col("src").alias("giver"), F.col("dst").alias("host"), (F.col("n") / F.col("total")).alias("trusts"), F.lit(0.0).alias("distrusts"))
        .unionByName(edges.join(into, "dst").select(F.col("dst").alias("giver"), F.col("src").alias("host"), F.lit(0.0).alias("trusts"), (F.col("n") / F.col("total")).alias("distrusts"))),
        "host-links")
    values = seeds
    while True:
        given = flows.join(values.withColumnRenamed("host", "giver"), "giver").groupBy("host").agg(
            F.sum(F.col("trusts") * F.col("trust")).alias("more_trust"),
            F.sum(F.col("distrusts") * F.col("distrust")).alias("more_distrust"))
        start = seeds.select("host", F.col("trust").alias("t"), F.col("distrust").alias("d"))
        after = materialize(start.join(given, "host", "full").select(
            "host", *[(F.coalesce(a, F.lit(0.0)) + follow * F.coalesce(b, F.lit(0.0))).alias(c)
                      for a, b, c in (("t", "more_trust", "trust"), ("d", "more_distrust", "distrust"))]), "host-values")
        old = values.select("host", F.col("trust").alias("t"), F.col("distrust").alias("d"))
        change, total = after.join(old, "host", "left").agg(
            F.sum(F.abs(F.col("trust") - F.coalesce("t", F.lit(0.0))) + F.abs(F.col("distrust") - F.coalesce("d", F.lit(0.0)))),
            F.sum(F.coalesce("t", F.lit(0.0)) + F.coalesce("d", F.lit(0.0)))).first()
        values = after
        if (change or 0) <= tolerance * (total or 0):
            return values


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url", html: str = "html",
               follow: float = 0.85, margin: float = 0.1, tolerance: float = 1e-4) -> DataFrame:
    """(key, host, path, rule, verdict) of every page.

    The longest fitting rule decides; `rule` is null where none fits.  Other
    pages are blocked if their host's distrust exceeds its trust by over
    `margin`, where 1 is a host whose pages are all blocked by rules and that
    has no links.  Hosts of which nothing is known are allowed.
    """
    host, path = host_and_path(F.col(url))
    parts = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    judged = parts.withColumn("best", best_rule(rules))
    allowed = F.col("best.allow")
    seeds = materialize(judged.filter("host != ''").groupBy("host").agg(
        F.avg(F.coalesce(allowed.cast("double"), F.lit(0.0))).alias("trust"),
        F.avg(F.coalesce((~allowed).cast("double"), F.lit(0.0))).alias("distrust")), "host-seeds")
    links = pages.select(host.alias("src"), F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all(F.col(html), F.lit(LINKED_HOST), F.lit(1)),
        lambda x: F.translate(x, ascii_uppercase, ascii_lowercase)))).alias("dst"))
    edges = links.filter("src != '' and src != dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    values = spread(edges, seeds, follow, tolerance).select("host", (F.col("distrust") - F.col("trust") > margin).alias("bad"))
    allow = F.coalesce(allowed, ~F.col("bad"), F.lit(True))
    return judged.join(values, "host", "left").select(
        F.col("key").alias(key), "host", "path", F.col("best.rule").alias("rule"),
        F.when(allow, "allow").otherwise("block").alias("verdict"))
