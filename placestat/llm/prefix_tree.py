"""The tree of conversations that begin alike, built from adaptive radix trees.

A turn becomes an id of fixed width, a conversation the string of its turns'
ids.  Equal strings are counted first; the rest is dealt by ranges, and each
task puts its range into an adaptive radix tree: nodes grow from 4 to 16, 48
and 256 children, and bytes without a fork are kept together.  Tree nodes are
reported only where a turn's id ends.

A range's first and last string may share beginnings with other ranges.  Only
the nodes on those two paths are put together afterwards; all others are
complete within their task, however many conversations begin with one turn.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestat.llm.columns import materialize

DIGEST = 16  # bytes of a turn's hash
WIDTH = DIGEST + 4  # and of its number of words
ROWS_PER_RANGE = 50_000
IDS_PER_BLOCK = 1024
WORD = r"[^\x20\x09-\x0D]+"
NODE = ("path binary, parent_path binary, edge boolean, depth long, conv_id long, parent_conv_id long, "
        "n_convs long, n_children long, n_leaves long, saved_tokens long, words long")
NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def turn_id(role: str, text: str) -> Column:
    """Big-endian id in hexadecimal digits: a hash of role and text, then the text's number of words."""
    said, by = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    whole = F.concat(F.length(by).cast("string"), F.lit(":"), by, said)
    return F.concat(F.substring(F.sha2(whole.cast("binary"), 256), 1, 2 * DIGEST),
                    F.lpad(F.hex(F.regexp_count(said, F.lit(WORD)).cast("long")), 8, "0"))


class Node:
    """A fork or an end, after the bytes that lead to it without one.

    Up to 16 children stand beside their sorted bytes, up to 48 behind an
    index of all bytes, more in a slot for each byte.
    """

    __slots__ = ("run", "keys", "children", "value")

    def __init__(self, run: bytes, value: tuple | None = None):
        self.run, self.value = run, value
        self.keys: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def find(self, byte: int) -> Node | None:
        if self.keys is None:
            return self.children[byte]
        if len(self.keys) == 256:
            return self.children[self.keys[byte] - 1] if self.keys[byte] else None
        at = self.keys.find(byte)
        return self.children[at] if at >= 0 else None

    def add(self, byte: int, child: Node) -> None:
        if self.keys is not None and len(self.keys) == 16:  # from sorted bytes to an index
            index = bytearray(256)
            for i, key in enumerate(self.keys):
                index[key] = i + 1
            self.keys = index
        if self.keys is not None and len(self.keys) == 256 and len(self.children) == 48:  # to a slot for each byte
            self.children = [self.children[i - 1] if i else None for i in self.keys]
            self.keys = None
        if self.keys is None:
            self.children[byte] = child
        elif len(self.keys) == 256:
            self.children.append(child)
            self.keys[byte] = len(self.children)
        else:
            at = bisect_left(self.keys, byte)
            self.keys.insert(at, byte)
            self.children.insert(at, child)

    def items(self) -> list[tuple[int, Node]]:
        """Bytes and children in the order of the bytes."""
        if self.keys is None:
            return [(b, c) for b, c in enumerate(self.children) if c is not None]
        if len(self.keys) == 256:
            return [(b, self.children[i - 1]) for b, i in enumerate(self.keys) if i]
        return list(zip(self.keys, self.children, strict=True))

    def split(self, at: int) -> None:
        """End this node's run after `at` bytes; the rest goes to a child."""
        rest = Node(self.run[at + 1:], self.value)
        rest.keys, rest.children = self.keys, self.children
        byte, self.run, self.value = self.run[at], self.run[:at], None
        self.keys, self.children = bytearray(), []
        self.add(byte, rest)

    def insert(self, key: bytes, value: tuple) -> None:
        node, at = self, 0
        while True:
            if not key.startswith(node.run, at):
                shared = next(i for i, b in enumerate(node.run) if at + i == len(key) or key[at + i] != b)
                node.split(shared)
            at += len(node.run)
            if at == len(key):
                node.value = value
                return
            child = node.find(key[at])
            if child is None:
                node.add(key[at], Node(key[at + 1:], value))
                return
            node, at = child, at + 1


def turn_nodes(tree: Node) -> Iterator[tuple[int, int, bytes, int, tuple | None]]:
    """(parent's number, depth, path, words, value) at each depth where a turn ends, in the order of the keys.

    The root is number 0; parents come before their children.
    """
    count = 1
    yield -1, 0, hashlib.sha256().digest(), 0, tree.value if not tree.run else None
    stack = [(tree, b"", 0, 0, hashlib.sha256())]
    while stack:
        node, before, parent, depth, path = stack.pop()
        run = before + node.run
        whole = len(run) // WIDTH
        for i in range(whole):
            turn = run[i * WIDTH:(i + 1) * WIDTH]
            path = path.copy()
            path.update(turn)
            depth += 1
            ends = node.value if (i + 1) * WIDTH == len(run) else None
            yield parent, depth, path.digest(), int.from_bytes(turn[DIGEST:], "big"), ends
            parent, count = count, count + 1
        rest = run[whole * WIDTH:]
        stack.extend((child, rest + bytes([byte]), parent, depth, path) for byte, child in reversed(node.items()))


def summarised(tree: Node) -> pa.RecordBatch:
    """Every node of one range with what is below it; those on its first and last path only in part."""
    parent, depth, path, words, value = map(list, zip(*turn_nodes(tree), strict=True))
    size = len(parent)
    n = [v[0] if v else 0 for v in value]
    least = [v[1] if v else None for v in value]
    edge = [False] * size
    for i in (next(i for i, v in enumerate(value) if v), size - 1):
        while i >= 0:
            edge[i], i = True, parent[i]
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for i in range(size - 1, 0, -1):
        p = parent[i]
        n[p] += n[i]
        least[p] = least[i] if least[p] is None else min(least[p], least[i])
        if not edge[i]:
            leaves[i] = leaves[i] or 1
            saved[i] += (n[i] - 1) * words[i]
            children[p], leaves[p], saved[p] = children[p] + 1, leaves[p] + leaves[i], saved[p] + saved[i]
    known = [p >= 0 and not edge[p] for p in parent]
    return pa.RecordBatch.from_pydict({
        "path": path, "parent_path": [None if k or p < 0 else path[p] for k, p in zip(known, parent, strict=True)],
        "edge": edge, "depth": depth, "conv_id": least,
        "parent_conv_id": [least[p] if k else None for k, p in zip(known, parent, strict=True)],
        "n_convs": n, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "words": words,
    }, schema=pa.schema([("path", pa.binary()), ("parent_path", pa.binary()), ("edge", pa.bool_()), *(
        (c, pa.int64()) for c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words"))]))


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree, filled = Node(b""), False
    for batch in batches:
        for key, n, least in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            tree.insert(key, (n, least))
            filled = True
    if filled:
        nodes = summarised(tree)
        for start in range(0, len(nodes), 10_000):
            yield nodes.slice(start, 10_000)


def _joined_edges(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Complete nodes from those that ranges share: at most two paths for each range."""
    rows = [r for part in parts for r in part.to_dict("records")]
    nodes = {r["path"]: r for r in sorted(rows, key=lambda r: -r["depth"])}
    for node in nodes.values():  # the deepest first
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        above = nodes.get(node["parent_path"])
        node["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    if nodes:
        out = pd.DataFrame(list(nodes.values()))
        out["parent_conv_id"] = out["parent_conv_id"].astype("Int64")
        yield out


def _member_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each path from its blocks of ids, which come in order; only one digest is held at a time."""
    rows = ((p, ids) for batch in batches for p, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
    for path, blocks in groupby(rows, lambda r: r[0]):
        digest = hashlib.sha256(next(blocks)[1].encode())
        for _, ids in blocks:
            digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pydict({"path": pa.array([path], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def prefix_tree(turns: DataFrame, members: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct beginning of a conversation: its first d turns, from none on.

    Returns conv_id (smallest member), depth (d), parent_conv_id (of the
    beginning one turn shorter; null for the root), n_convs (conversations
    that begin so), n_children, n_leaves (beginnings at or below it that
    nothing continues), saved_tokens (words that need no second reading if
    each beginning is read once) and ends_sha256 (digest of the ids of
    conversations that end here, ascending, joined by commas).

    Turns go by `turn`, null first, equal ones in a fixed order; repeated
    rows are turns of their own.  Null roles and texts count as empty.  Turns
    without a conversation id are left out.  `members` may name conversations
    that have no turns; they belong to the root.  Without any conversation
    there are no rows.  Ids are whole numbers.
    """
    said = turns.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv_id"), F.struct(F.col(turn).alias("at"), turn_id(role, text).alias("id")).alias("turn"))
    if members is not None:
        silent = members.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("conv_id"), F.lit(None).cast(said.schema["turn"].dataType).alias("turn"))
        said = said.unionByName(silent)
    ids = F.transform(F.sort_array(F.collect_list("turn")), lambda x: x["id"])
    convs = materialize(said.groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("key")), "conversation-keys")
    distinct = materialize(convs.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least")), "distinct-keys")
    ranges = max(1, distinct.count() // ROWS_PER_RANGE, min(turns.sparkSession.sparkContext.defaultParallelism, distinct.count() // 1000))
    nodes = materialize(distinct.repartitionByRange(ranges, "key").mapInArrow(_range_nodes, NODE), "range-nodes")

    shared = nodes.filter("edge").groupBy("path").agg(
        F.first("parent_path").alias("parent_path"), F.lit(True).alias("edge"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.first("words").alias("words"))
    shared = materialize(shared.coalesce(1).mapInPandas(_joined_edges, shared.schema), "shared-nodes")
    inner = nodes.filter("not edge")
    above = shared.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    below = inner.filter("parent_path is not null").drop("parent_conv_id").join(above, "parent_path")
    every = inner.filter("parent_path is null").unionByName(below).unionByName(shared)

    block = F.floor(F.col("conv_id") / IDS_PER_BLOCK)
    blocks = convs.groupBy(F.unhex(F.sha2("key", 256)).alias("path"), block.alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = (blocks.repartition("path").sortWithinPartitions("path", "block").select("path", "ids")
            .mapInArrow(_member_digests, "path binary, ends_sha256 string"))
    return every.join(ends, "path", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"))
