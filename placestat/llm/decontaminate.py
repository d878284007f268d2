"""Texts that hold benchmark items, in whole or rearranged, by greedy string tiling.

Runs of a few words shared by a text and an item are the seeds that join
them.  For each joined pair, running Karp-Rabin tiling marks the longest
common run of words, then the longest among what is unmarked, and so on.  The
share of the item's words under tiles is its coverage, whatever their order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.llm.columns import BASE
from placestat.llm.licences import TO_WORDS

BLOCK_BYTES = 16 << 20  # benchmark text that tasks hold at once
PRIME = (1 << 61) - 1
RADIX = 1_000_003


def rolling(tokens: Sequence[int], marked: bytearray, size: int) -> Iterator[tuple[int, int]]:
    """(place, Karp-Rabin hash) of every run of `size` unmarked tokens."""
    drop = pow(RADIX, size, PRIME)
    value = held = 0
    for i, token in enumerate(tokens):
        if marked[i]:
            value = held = 0
            continue
        value = (value * RADIX + token + 1) % PRIME
        held += 1
        if held > size:
            value = (value - (tokens[i - size] + 1) * drop) % PRIME
        if held >= size:
            yield i - size + 1, value


def greedy_tiles(item: Sequence[int], text: Sequence[int], least: int) -> list[tuple[int, int, int]]:
    """(place in item, place in text, length) of non-overlapping common runs, longest first."""
    used, taken = bytearray(len(item)), bytearray(len(text))
    tiles, size = [], max(least, min(len(item), len(text)) // 2)
    while True:
        places = defaultdict(list)
        for i, value in rolling(item, used, size):
            places[value].append(i)
        found, longest = defaultdict(list), 0
        for j, value in rolling(text, taken, size):
            for i in places.get(value, ()):
                if i and j and item[i - 1] == text[j - 1] and not used[i - 1] and not taken[j - 1]:
                    continue  # inside a longer match
                n = 0
                while (i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n]
                       and not used[i + n] and not taken[j + n]):
                    n += 1
                if n >= size:
                    found[n].append((i, j))
                    longest = max(longest, n)
        if not found and size == least:
            return tiles
        again = bool(found)  # what a longer match leaves of another is found from its new start
        while found:
            n = max(found)
            for i, j in found.pop(n):
                free = next((k for k in range(n) if used[i + k] or taken[j + k]), n)
                if free == n:
                    used[i:i + n] = taken[j:j + n] = b"\1" * n
                    tiles.append((i, j, n))
                elif free >= size:
                    found[free].append((i, j))
        if not again:
            size = max(least, size // 2)


def run_hashes(tokens: np.ndarray, size: int) -> np.ndarray:
    """Hash of the run of `size` tokens that starts at each token."""
    n = len(tokens) - size + 1
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total = (total + tokens[j:j + n].astype(np.uint64)) * np.uint64(BASE)
        total ^= total >> np.uint64(29)
    return total


class Items:
    """A block of benchmark items, indexed by their runs of `least` words; shorter items by all their words."""

    def __init__(self, ids: list, texts: list[str | None], least: int):
        self.ids, self.number = ids, {}
        self.tokens = [[self.number.setdefault(w, len(self.number) + 1)
                        for w in (t or "").encode().translate(TO_WORDS).split()] for t in texts]
        self.index = {}  # run length -> hashes of runs, in order, and the items that hold them
        for size in sorted({min(least, len(t)) for t in self.tokens if t}):
            owners = [i for i, t in enumerate(self.tokens) if min(least, len(t)) == size]
            seeds = [run_hashes(np.array(self.tokens[i]), size) for i in owners]
            keys, owner = np.concatenate(seeds), np.repeat(owners, [len(s) for s in seeds])
            order = np.argsort(keys, kind="stable")
            self.index[size] = keys[order], owner[order]

    def covered(self, text: str | None, coverage: float) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Items of which at least `coverage` stands in the text, with their tiles."""
        words = (text or "").encode().translate(TO_WORDS).split()
        tokens = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
        known = np.append(0, np.cumsum(tokens > 0))
        for size, (seeds, owners) in self.index.items():
            at = np.flatnonzero(known[size:] - known[:-size] == size)
            if not len(at):
                continue
            keys = run_hashes(tokens, size)[at]
            low = np.searchsorted(seeds, keys)
            high = np.searchsorted(seeds, keys, "right")
            hits = defaultdict(list)
            for place, a, b in zip(at.tolist(), low.tolist(), high.tolist()):
                for owner in set(owners[a:b].tolist()):
                    hits[owner].append(place)
            for owner, places in hits.items():
                tiles = self.tiles(owner, tokens, places, size, coverage)
                if sum(n for *_, n in tiles) >= coverage * len(self.tokens[owner]):
                    yield owner, tiles

    def tiles(self, owner: int, tokens: np.ndarray, places: list[int], size: int, coverage: float) -> list[tuple[int, int, int]]:
        """Tiles of an item in the text's words under its seeds; none if those are too few."""
        item = self.tokens[owner]
        near, where = [], []  # words of the text under seeds of this item; -1 parts what isn't adjacent
        for place in places:
            start = max(place, where[-1] + 1) if where else place
            if where and start > where[-1] + 1:
                near.append(-1)
                where.append(start - 1)
            near.extend(tokens[start:place + size].tolist())
            where.extend(range(start, place + size))
        if len(near) < coverage * len(item):
            return []
        return [(i, where[j], n) for i, j, n in greedy_tiles(item, near, size)]


def find_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                   item_text: str = "text", least: int = 5, coverage: float = 0.8) -> DataFrame:
    """(key, item, coverage, n_words, tiles) for every text holding `coverage` of an item's words.

    Words are runs of letters and digits in any case; a tile has at least
    `least` words.  A tile has its first word in the item, its first word in
    the text, and its length.  Of an item with fewer words than `least`, all
    must stand together.  Items and texts without a word match nothing.  The
    benchmark is compared in blocks of about 16 MB, each against all texts.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).filter(
        F.col("text").isNotNull()).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    kind, item_kind = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType
    place = pa.struct([("item_word", pa.int32()), ("text_word", pa.int32()), ("n_words", pa.int32())])
    schema = (f"key {kind}, item {item_kind.simpleString()}, coverage double, n_words int, "
              "tiles array<struct<item_word int, text_word int, n_words int>>")
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = []
    for b in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).toArrow()
        index = spark.sparkContext.broadcast(Items(part["item"].to_pylist(), part["text"].to_pylist(), least))
        item_type = part["item"].type

        def search(batches: Iterator[pa.RecordBatch], index=index, item_type=item_type) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(i, owner, tiles) for i, t in enumerate(batch.column(1))
                        for owner, tiles in index.value.covered(t.as_py(), coverage)]
                n = [sum(length for *_, length in tiles) for *_, tiles in rows]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([i for i, *_ in rows], pa.int64())),
                    pa.array([index.value.ids[owner] for _, owner, _ in rows], item_type),
                    pa.array([x / len(index.value.tokens[owner]) for x, (_, owner, _) in zip(n, rows)], pa.float64()),
                    pa.array(n, pa.int32()),
                    pa.array([[dict(zip(("item_word", "text_word", "n_words"), t)) for t in tiles] for *_, tiles in rows],
                             pa.list_(place))], names=["key", "item", "coverage", "n_words", "tiles"])

        found.append(source.mapInArrow(search, schema))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.withColumnsRenamed({"key": key, "item": item})
