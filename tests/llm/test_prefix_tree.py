"""The tree of conversation beginnings against brute force, on turns made up here."""

import hashlib
import random
from collections import defaultdict

import pytest

from placestat.llm import prefix_tree as module
from placestat.llm.prefix_tree import Node, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int"  # the last clashes with a result


def brute_force(convs):
    """convs: id -> list of (role, text)."""
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below, rows = defaultdict(list), {}
    for start in sorted(members, key=len, reverse=True):
        ids, parts = members[start], below[start]
        leaves = sum(rows[p][5] for p in parts) or 1
        saved = sum(rows[p][6] for p in parts) + ((len(ids) - 1) * len(start[-1][1].split()) if start else 0)
        ends = ",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(start))
        above = min(members[start[:-1]]) if start else None
        rows[start] = (min(ids), len(start), above, len(ids), len(parts), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
        if start:
            below[start[:-1]].append(start)
    return sorted(rows.values(), key=str)


def tree_of(spark, convs, silent=()):
    rows = [(c, i, role, text, 1) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    members = spark.createDataFrame([(c,) for c in silent], "conv_id long") if silent else None
    return sorted((tuple(r) for r in prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(4), members).collect()), key=str)


@pytest.mark.parametrize("rows_per_range", [50_000, 7])
def test_tree_equals_brute_force(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(module, "ROWS_PER_RANGE", rows_per_range)
    draw = random.Random(8)
    said = [("user", "a"), ("user", "hello there"), ("assistant", "a"), ("", ""), ("user", "x y z")]
    convs = {c: [draw.choice(said) for _ in range(draw.randint(1, 6))] for c in range(0, 4000, 13)}
    convs |= {c: said * 20 for c in range(5000, 5030)} | {9000: said * 20 + said[:1], 9001: [], 9002: []}
    assert tree_of(spark, convs, silent=[9001, 9002]) == brute_force(convs)


def test_order_and_odd_rows(spark):
    rows = [(1, 2, "u", "b", 0), (1, None, "u", "a", 0), (2, 1, "u", "a", 0), (2, 7, "u", "b", 0), (None, 1, "u", "c", 0),
            (3, 1, None, None, 0), (4, 1, "", "", 0), (5, 1, "u", "a", 0), (5, 1, "u", "a", 0)]
    got = {(r.conv_id, r.depth): r for r in prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: r.n_convs for k, r in got.items()} == {(1, 0): 5, (1, 1): 3, (1, 2): 2, (5, 2): 1, (3, 1): 2}
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nodes_grow_and_find_all_children():
    draw = random.Random(9)
    keys = {bytes(draw.choices(range(256), k=draw.choice((0, 1, 2, 3)))) for _ in range(3000)}
    tree = Node(b"")
    for i, key in enumerate(draw.sample(sorted(keys), len(keys))):
        tree.insert(key, (i, key))

    def walk(node, before):
        run = before + node.run
        if node.value:
            yield run, node.value[1]
        for byte, child in node.items():
            assert node.find(byte) is child
            yield from walk(child, run + bytes([byte]))

    assert list(walk(tree, b"")) == [(k, k) for k in sorted(keys)]
