"""Near-duplicate texts by SimHash fingerprints and pigeonhole blocks.

A fingerprint holds, bit by bit, the majority of the 64-bit hashes of a text's
word shingles.  The 64 bits are split into blocks, two more than the bits that
may differ; at least two blocks of a close pair are then equal, so pairs share
the key of some two blocks.  Fingerprints of one key are compared by Hamming
distance.  Equal fingerprints are compared once, and a key that very many
fingerprints share is dealt out in tiles, each pair of parts one tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from placestat.llm.columns import materialize
from placestat.operators.graph import connected_components

SEED = 42
STEP = 1 << 15  # shingles counted at once


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z count as lower case, white space of ASCII parts words, and a text of
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist()[shingle - 1:], len(joined)]
    ones, n = np.zeros(64, np.int64), len(ends)
    for at in range(0, n, STEP):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[at:at + STEP], ends[at:at + STEP])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """(key, bits): the fingerprint of every whole text, as a signed 64-bit number."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["key", "bits"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, bits bigint").withColumnRenamed("key", key))


def block_masks(distance: int) -> list[int]:
    """Masks of every two of distance + 2 blocks of 64 bits, as signed numbers."""
    cuts = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [signed(a | b) for a, b in combinations(blocks, 2)]


class Forest:
    """Joins links of numbered rows and keeps those that connect something new."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        root = self.root
        new = root[left] != root[right]
        if not new.any():
            return
        for a, b in zip(left[new].tolist(), right[new].tolist()):
            x, y = a, b
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                self.links.append((a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def close_links(tile: np.ndarray, bits: np.ndarray, distance: int) -> np.ndarray:
    """Row pairs, enough to connect what is close within each tile; rows are sorted by tile."""
    forest = Forest(len(tile))
    left = np.arange(len(tile) - 1)
    step = 1
    while len(left):
        left = left[left + step < len(tile)]
        left = left[tile[left] == tile[left + step]]
        near = left[np.bitwise_count(bits[left] ^ bits[left + step]) <= distance]
        forest.join(near, near + step)
        step += 1
    return np.array(forest.links, np.int64).reshape(-1, 2)


def link_fingerprints(prints: DataFrame, distance: int = 4, part: int = 1024) -> DataFrame:
    """(src, dst): links that connect all distinct `bits` within `distance` of each other, transitively.

    A key with over `part` fingerprints is split into parts of about that
    size, and every pair of parts is compared in a task of its own.
    """
    masks = F.array(*[F.lit(m) for m in block_masks(distance)])
    keyed = prints.select("bits", F.posexplode(masks).alias("blocks", "mask")).select(
        "bits", F.xxhash64("blocks", F.col("bits").bitwiseAND(F.col("mask"))).alias("shared"))
    large = keyed.groupBy("shared").count().filter(F.col("count") > part).select(
        "shared", F.ceil(F.col("count") / part).cast("int").alias("parts"))
    split = keyed.join(large, "shared", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("bits", F.lit("part")), F.col("parts")).cast("int")
    dealt = split.select("bits", "shared", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    tiles = dealt.select("bits", F.xxhash64("shared", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"bits": pa.array([], pa.int64()), "tile": pa.array([], pa.int64())})
        for batch, last in _with_last(batches):
            held = pa.concat_tables([held, pa.table(batch.columns, names=["bits", "tile"])])
            tile = held["tile"].to_numpy()
            whole = len(tile) if last else int(np.searchsorted(tile, tile[-1])) if len(tile) else 0
            bits = held["bits"].to_numpy()[:whole]
            links = close_links(tile[:whole], bits.view(np.uint64), distance)
            held = held.slice(whole)
            yield pa.RecordBatch.from_arrays([pa.array(bits[links[:, 0]]), pa.array(bits[links[:, 1]])],
                                             names=["src", "dst"])

    return (tiles.repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(compare, "src bigint, dst bigint").distinct())


def _with_last(items: Iterator) -> Iterator[tuple]:
    """Each item with whether it is the last."""
    items = iter(items)
    for item in items:
        for after in items:
            yield item, False
            item = after
        yield item, True


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """(key, bits, component): component is the smallest key reachable over close fingerprints.

    Every row of `docs` is returned, texts that are null or have no words
    with fingerprint 0.
    """
    prints = materialize(fingerprints(docs, key, text, shingle), "fingerprints")
    classes = materialize(prints.groupBy("bits").agg(F.min(key).alias("least")), "fingerprint-classes")
    labels = connected_components(link_fingerprints(classes, distance))
    of = classes.join(labels, classes.bits == labels.node, "left").select(
        "bits", "least", F.coalesce("label", "bits").alias("label"))
    components = of.groupBy("label").agg(F.min("least").alias("component"))
    return prints.join(of.join(components, "label").select("bits", "component"), "bits").select(key, "bits", "component")
