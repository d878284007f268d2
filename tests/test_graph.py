"""Connected components against union-find."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from placestat.operators.graph import connected_components


def components(edges):
    label = {}
    for a, b in edges:
        label.setdefault(a, a)
        label.setdefault(b, b)

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        label[high] = low
    return {x: root(x) for x in label}


def found(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return {r.node: r.label for r in connected_components(df).collect()}


def test_long_shuffled_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(5).shuffle(order)
    edges = list(zip(order, order[1:]))
    assert found(spark, edges) == dict.fromkeys(range(1000), 0)


def test_hub_self_links_and_no_edges(spark):
    edges = [(900, i) for i in range(1, 300)] + [(7, 7), (1000, 1000), (1001, 1002), (1002, 1001)]
    assert found(spark, edges) == components(edges)
    assert found(spark, []) == {}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=50))
def test_any_graph(spark, edges):
    assert found(spark, edges) == components(edges)
