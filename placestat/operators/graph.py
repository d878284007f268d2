"""Connected components of an undirected graph held as an edge DataFrame.

Alternating star contraction (Kiveris et al., "Connected Components in
MapReduce and Beyond").  A large-star step links every larger neighbour of a
node to the smallest node it sees; a small-star step does the same for the
smaller neighbours.  Distances shrink by a constant factor each time, so a
chain of any length converges in few rounds, and edges never outnumber those
at the start.  The steps repeat until they change nothing; there is no limit
on rounds.

Groups are linked through hub nodes (a shared phone number, a name key)
rather than by emitting every pair inside a group, so a group with a third
of all rows costs edges linear in its size.  A hub's smallest neighbour is
found by a pre-aggregated group-by.  It is handed back to the hub's edges where
they lie, so no task gets all edges of one hub; only nodes with few edges are
shuffled together with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# A node with more than 1 / HUBS of all edges is a hub.  An edge has two ends, so there are at most 2 * HUBS hubs.
HUBS = 500


def _with_least(edges: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """Edges with `low` of their `src`; `least` has src, low and the number of edges `n` of every node.

    Hubs, at most 2 * HUBS rows however large the graph, are broadcast to
    their edges; the other edges meet their nodes in a shuffle.
    """
    hub = F.col("n") * HUBS > total
    hubs = F.broadcast(least.filter(hub).select("src", "low"))
    others = edges.join(hubs, "src", "left_anti").join(least.filter(~hub).select("src", "low"), "src")
    return edges.join(hubs, "src").unionByName(others)


def _large_star(edges: DataFrame, total: int) -> DataFrame:
    """Link each neighbour that is larger than the node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("low"), F.count(F.lit(1)).alias("n")).withColumn(
        "low", F.least("src", "low"))
    return _with_least(both.filter("dst > src"), least, total).select(F.col("dst").alias("src"), F.col("low").alias("dst"))


def _small_star(edges: DataFrame, total: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("low"), F.count(F.lit(1)).alias("n"))
    passed = _with_least(edges, least, total).filter("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return passed.unionByName(least.select("src", F.col("low").alias("dst"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Number of edges and an order-free digest of them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")),
                           F.sum(F.xxhash64("dst", "src").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node of the node's component.

    `edges` has columns src and dst of one orderable type.  A node that only
    links to itself is its own component; edges with a null end are ignored.
    """
    given = edges.select("src", "dst").filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    given = given.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    stars = given.filter("src != dst")
    before = None
    while (state := _state(stars)) != before:
        before = state
        linked = _large_star(stars, state[0]).checkpoint()  # as many edges as before
        stars = _small_star(linked, state[0]).checkpoint()
    roots = stars.select(F.col("dst").alias("node")).distinct()
    alone = given.filter("src = dst").select(F.col("src").alias("node"))
    own = roots.unionByName(alone.join(stars, alone.node == stars.src, "left_anti")).distinct()
    return stars.select(F.col("src").alias("node"), F.col("dst").alias("label")).unionByName(
        own.select("node", F.col("node").alias("label")))
