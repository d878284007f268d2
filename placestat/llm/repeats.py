"""Removal of passages that repeat across documents, by a suffix sort of what may repeat.

A byte goes if it lies in a string of `size` bytes that also starts in a text
with a smaller key.  Most strings occur once, so the work is narrowed first:

1. Each string is known by the smallest hash among its short grams.  Strings
   that follow one another mostly share it, so a text has few such marks.
   Marks that occur in one text only are dropped.
2. The stretches under the other marks go to the task that owns the mark.
   Strings under a mark of very many texts go by their own hash instead, so
   the surroundings of a common passage spread over all tasks.
3. Equal stretches are settled at once: all but the first text's go.  In the
   rest, strings whose hash occurs twice are suffix-sorted.  Two suffixes are
   compared by their longest common extension, found by binary search over
   prefix polynomial hashes, so a comparison takes logarithmic time in the
   merge sort.  Neighbours that agree in `size` bytes, checked byte by byte,
   are the same string.
4. The spans found return to their texts.

Texts travel in groups of bounded size and marks in packed arrays.  A mark or
a stretch leaves a group once, however many texts of it hold it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.llm.columns import PIECE, materialize, mixed, prefix_sums, range_hash, text_bytes

GRAM = 20  # shorter grams give longer runs, which overlap less when they travel
GROUP_BYTES = 4 << 20
COMMON = 4096  # texts that may share a mark before its strings are dealt out one by one


def marks(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(row, start, count, mark) of runs of strings with the same smallest gram hash.

    A run has `count` strings of `size` bytes, starting at successive bytes
    from `start`; none crosses two texts.
    """
    found = []
    gram = min(GRAM, size)
    for low in range(0, max(0, len(data) - size + 1), PIECE):
        part = data[low:low + PIECE + size - 1]
        sums = prefix_sums(part)
        at = np.arange(len(part) - gram + 1)
        least = mixed(range_hash(sums, at, at + gram))
        have, want = 1, size - gram + 1
        while have < want:  # smallest of `have` successive grams, doubled until it spans a string
            step = min(have, want - have)
            least = np.minimum(least[:len(least) - step], least[step:])
            have += step
        starts = np.arange(low, low + len(least))
        row = np.searchsorted(offsets, starts, "right") - 1
        inside = starts + size <= offsets[row + 1]
        change = np.ones(len(starts), bool)
        change[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(change)
        count = np.diff(np.append(first, len(starts)))
        kept = inside[first]
        found.append((row[first][kept], starts[first][kept], count[kept], least[first][kept]))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none, np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def spread_out(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every range, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Whether n bytes from a equal those from b, for each row; n is positive."""
    out = np.ones(len(a), bool)
    for low in range(0, len(a), 1 << 14):
        rows = slice(low, low + (1 << 14))
        equal = data[spread_out(a[rows], n[rows])] == data[spread_out(b[rows], n[rows])]
        out[rows] = np.logical_and.reduceat(equal, np.append(0, np.cumsum(n[rows])[:-1]))
    return out


def common_extension(sums: np.ndarray, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Length of the longest common prefix of the suffixes at a and b, up to `size`."""
    out = np.full(len(a), size, np.int64)
    differ = np.flatnonzero(range_hash(sums, a, a + size) != range_hash(sums, b, b + size))
    a, b = a[differ], b[differ]
    low, step = np.zeros(len(a), np.int64), 1 << (size.bit_length() - 1)
    while step:
        longer = low + step
        fits = longer < size
        longer = np.where(fits, longer, low)
        equal = fits & (range_hash(sums, a + low, a + longer) == range_hash(sums, b + low, b + longer))
        low = np.where(equal, longer, low)
        step >>= 1
    out[differ] = low
    return out


def leading_bytes(data: np.ndarray, starts: np.ndarray, low: int, high: int) -> np.ndarray:
    """Bytes low..high (eight at most) after each start, as a number that sorts like them."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(low, high):
        out = out << np.uint64(8) | data[starts + i]
    return out


def suffix_sort(data: np.ndarray, sums: np.ndarray, starts: np.ndarray, mark: np.ndarray, size: int) -> np.ndarray:
    """Positions in `starts`, by mark and then by the first `size` bytes of their suffixes.

    Suffixes are dealt by mark and their first 16 bytes, those with the same
    hash side by side; a bottom-up merge sort orders those that agree so far,
    leaving out runs that follow each other in order.  An element's place in a
    merged run is its own place plus its rank in the other run, found by
    binary search for all at once.
    """
    def after(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether the suffix at a comes after the one at b, and whether they are equal."""
        same = common_extension(sums, a, b, size)
        at = np.minimum(same, size - 1)
        return data[a + at] > data[b + at], same >= size

    n = len(starts)
    heads = [leading_bytes(data, starts, low, min(low + 8, size)) for low in range(0, min(size, 16), 8)]
    order = np.lexsort((range_hash(sums, starts, starts + size), *heads[::-1], mark))
    new = np.ones(n, bool)
    new[1:] = np.any([x[order[1:]] != x[order[:-1]] for x in (mark, *heads)], axis=0)
    edges = np.append(np.flatnonzero(new), n)
    begin, end = np.repeat(edges[:-1], np.diff(edges)), np.repeat(edges[1:], np.diff(edges))
    inner = np.flatnonzero(~new)
    falls = np.zeros(n, bool)
    falls[begin[inner[after(starts[order[inner - 1]], starts[order[inner]])[0]]]] = True
    place, width = np.flatnonzero(falls[begin]), 1
    begin, end = begin[place], end[place]
    while True:
        kept = end - begin > width
        place, begin, end = place[kept], begin[kept], end[kept]
        if not len(place):
            return order
        base = begin + (place - begin) // (2 * width) * 2 * width
        seam = place[place == base + width]
        falls[:] = False
        falls[seam[after(starts[order[seam - 1]], starts[order[seam]])[0]] - width] = True
        moving = falls[base]
        at, base, stop = place[moving], base[moving], end[moving]
        left = at - base < width
        low = np.where(left, np.minimum(base + width, stop), base)
        high = np.where(left, np.minimum(base + 2 * width, stop), base + width)
        first = low.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            later, equal = after(starts[order[at[open_]]], starts[order[middle]])
            # Equal strings keep their order: those of the left run come first.
            before = np.where(equal, ~left[open_], later)
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        merged = order.copy()
        merged[np.where(left, at, at - width) + low - first] = order[at]
        order, width = merged, 2 * width


def by_string(data: np.ndarray, row: np.ndarray, start: np.ndarray, count: np.ndarray, mark: np.ndarray,
              common: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(row, start, count, mark) with the runs chosen by `common` as single strings, each marked by its own hash."""
    single = spread_out(start[common], count[common])
    own = mixed(range_hash(prefix_sums(data), single, single + size))
    return (np.append(row[~common], np.repeat(row[common], count[common])), np.append(start[~common], single),
            np.append(count[~common], np.ones(len(single), count.dtype)), np.append(mark[~common], own))


def settle(data: np.ndarray, start: np.ndarray, count: np.ndarray, mark: np.ndarray, key: np.ndarray,
           size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, again): stretches to look at further, and those that repeat one of a smaller key.

    Stretches are ordered by mark, then content hash, then key; equal ones
    are checked byte by byte.
    """
    sums = prefix_sums(data)
    length = count + size - 1
    content = mixed(range_hash(sums, start, start + length) + length.astype(np.uint64))
    order = np.lexsort((key, content, mark))
    new = np.ones(len(order), bool)
    new[1:] = (content[order[1:]] != content[order[:-1]]) | (mark[order[1:]] != mark[order[:-1]])
    lead = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.flatnonzero((key[order] != key[lead]))
    a, b = order[later], lead[later]
    equal = (length[a] == length[b])
    equal[equal] = same_bytes(data, start[a[equal]], start[b[equal]], length[a[equal]])
    again = later[equal]
    return np.delete(order, again), order[again]


def repeated_strings(data: np.ndarray, start: np.ndarray, count: np.ndarray, mark: np.ndarray, key: np.ndarray,
                     size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stretch, first, last) of runs of strings in a stretch that also start under a smaller key."""
    shared = np.zeros(len(start), bool)
    order = np.lexsort((key, mark))
    same = (mark[order[1:]] == mark[order[:-1]])
    # Marks of a single text have nothing to compare.
    group = np.append(0, np.cumsum(~same)) if len(order) else np.zeros(0, int)
    if len(order):
        edges = np.flatnonzero(np.append(True, ~same))
        mixed_keys = np.minimum.reduceat(key[order], edges) != np.maximum.reduceat(key[order], edges)
        shared[order] = mixed_keys[group]
    used = np.flatnonzero(shared)
    if not len(used):
        return used, used, used
    places = spread_out(start[used], count[used])
    owner = np.repeat(used, count[used])
    sums = prefix_sums(data)
    # A string whose hash no other has is unique; only the others need sorting.
    whole = range_hash(sums, places, places + size)
    alike = np.argsort(whole)
    twin = whole[alike[1:]] == whole[alike[:-1]]
    kept = np.sort(alike[np.append(twin, False) | np.append(False, twin)])
    places, owner = places[kept], owner[kept]
    if not len(places):
        return places, places, places
    order = suffix_sort(data, sums, places, mark[owner], size)
    ranked, owner_of = places[order], owner[order]
    equal = common_extension(sums, ranked[1:], ranked[:-1], size) >= size
    equal[equal] = same_bytes(data, ranked[1:][equal], ranked[:-1][equal], np.full(equal.sum(), size))
    edges = np.flatnonzero(np.append(True, ~equal))
    least = np.repeat(np.minimum.reduceat(key[owner_of], edges), np.diff(np.append(edges, len(ranked))))
    gone = key[owner_of] > least
    at, by = ranked[gone], owner_of[gone]
    order = np.argsort(at)
    at, by = at[order], by[order]
    cut = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(by) != 0))) if len(at) else np.zeros(0, int)
    return by[cut], at[cut], at[np.append(cut[1:], len(at)) - 1] if len(at) else at


def split_by(part: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The arrays' rows for each value of `part`."""
    order = np.argsort(part, kind="stable")
    values, first = np.unique(part[order], return_index=True)
    for value, rows in zip(values.tolist(), np.split(order, first[1:])):
        yield value, [a[rows] for a in arrays]


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All arrays packed in a binary column, one after another."""
    return np.frombuffer(b"".join(x.as_py() for x in column), kind)


def repeated_spans(docs: DataFrame, size: int, repeated_keys: bool) -> tuple[DataFrame, DataFrame]:
    """Texts with their group, and the spans to remove, packed by group."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(1 + total // GROUP_BYTES)
    grouped = docs.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(groups)))
    if repeated_keys:  # different texts under one key go to groups of their own, so that key and group tell them apart
        digest = F.xxhash64("key", "text")
        several = docs.groupBy("key").agg(F.min(digest).alias("_a"), F.max(digest).alias("_b")).filter("_a <> _b").select(
            "key", F.lit(groups).alias("_own"))
        own = F.col("_own") + digest.bitwiseAND(F.lit((1 << 62) - 1))
        grouped = grouped.join(several, "key", "left").withColumn("part", F.coalesce(own, "part")).drop("_own")

    def mark_texts(texts: pa.Table) -> pa.Table:
        row, _, _, mark = marks(*text_bytes(texts["text"].combine_chunks()), size)
        order = np.lexsort((row, mark))
        row, mark = row[order], mark[order]
        once = np.append(True, (mark[1:] != mark[:-1]) | (row[1:] != row[:-1]))[:len(row)]
        mark, holders = np.unique(mark[once], return_counts=True)
        rows = split_by((mark % np.uint64(groups)).astype(np.int64), mark, holders.astype(np.int32))
        part = texts["part"][0].as_py()
        return pa.Table.from_pylist([{"bucket": bucket, "part": part, "marks": m.tobytes(), "holders": h.tobytes()}
                                     for bucket, (m, h) in rows], marked_as)

    def shared_marks(table: pa.Table) -> pa.Table:
        mark, holders = unpacked(table["marks"], np.uint64), unpacked(table["holders"], np.int32)
        part = np.repeat(table["part"].to_numpy(), pa.compute.binary_length(table["marks"]).to_numpy() // 8)
        _, which = np.unique(mark, return_inverse=True)
        texts = np.bincount(which, holders)[which] if len(mark) else holders
        shared = texts > 1
        rows = split_by(part[shared], mark[shared], texts[shared] > COMMON)
        return pa.Table.from_pylist([{"part": p, "marks": m.tobytes(), "common": m[c].tobytes()} for p, (m, c) in rows],
                                    pa.schema([("part", pa.int64()), ("marks", pa.binary()), ("common", pa.binary())]))

    marked_as = pa.schema([("bucket", pa.int32()), ("part", pa.int64()), ("marks", pa.binary()), ("holders", pa.binary())])
    marked = grouped.groupBy("part").applyInArrow(mark_texts, "bucket int, part bigint, marks binary, holders binary")
    shared = materialize(marked.groupBy("bucket").applyInArrow(shared_marks, "part bigint, marks binary, common binary"), "shared-marks")

    def stretches(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        rows = []
        if len(wanted) and len(texts):
            part = texts["part"][0].as_py()
            keys = texts["key"].to_numpy()
            data, offsets = text_bytes(texts["text"].combine_chunks())
            row, start, count, mark = marks(data, offsets, size)
            kept = np.isin(mark, unpacked(wanted["marks"], np.uint64))
            row, start, count, mark = row[kept], start[kept], count[kept], mark[kept]
            common = np.isin(mark, unpacked(wanted["common"], np.uint64))
            row, start, count, mark = by_string(data, row, start, count, mark, common, size)
            first, again = settle(data, start, count, mark, keys[row], size)
            at = start - offsets[row]
            if len(again):
                rows.append((part % groups, part, keys[row[again]], at[again], count[again], b"", b""))
            for bucket, (i,) in split_by((mark[first] % np.uint64(groups)).astype(np.int64), first):
                rows.append((bucket, part, keys[row[i]], at[i], count[i], mark[i].tobytes(),
                             data[spread_out(start[i], count[i] + size - 1)].tobytes()))
        return packed(rows)

    def packed(rows: list[tuple]) -> pa.Table:
        columns = list(zip(*rows)) if rows else [()] * 7
        bytes_of = lambda c, kind: pa.array([x.astype(kind).tobytes() for x in c], pa.binary())
        return pa.table({"bucket": pa.array(columns[0], pa.int32()), "part": pa.array(columns[1], pa.int64()),
                         "keys": bytes_of(columns[2], np.int64), "starts": bytes_of(columns[3], np.int32),
                         "counts": bytes_of(columns[4], np.int32), "marks": pa.array(columns[5], pa.binary()),
                         "texts": pa.array(columns[6], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        open_ = pa.compute.greater(pa.compute.binary_length(table["marks"]), 0)
        done = table.filter(pa.compute.invert(open_))
        table = table.filter(open_)
        key, at = unpacked(table["keys"], np.int64), unpacked(table["starts"], np.int32).astype(np.int64)
        count, mark = unpacked(table["counts"], np.int32).astype(np.int64), unpacked(table["marks"], np.uint64)
        data = unpacked(table["texts"], np.uint8)
        part = np.repeat(table["part"].to_numpy(), [len(x.as_py()) // 8 for x in table["keys"]])
        length = count + size - 1
        start = np.cumsum(length) - length
        first, again = settle(data, start, count, mark, key, size)
        i, low, high = repeated_strings(data, start[first], count[first], mark[first], key[first], size)
        i = first[i]
        owner = np.append(again, i)
        begin = np.append(at[again], at[i] + low - start[i])
        number = np.append(count[again], high - low + 1)
        rows = [(bucket, p, k, b, n, b"", b"") for p, (k, b, n) in split_by(part[owner], key[owner], begin, number)]
        return pa.concat_tables([done, packed(rows)]).select(["part", "keys", "starts", "counts"])

    kinds = "keys binary, starts binary, counts binary"
    sent = grouped.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(
        stretches, f"bucket int, part bigint, {kinds}, marks binary, texts binary")
    return grouped, materialize(sent.groupBy("bucket").applyInArrow(compare, f"part bigint, {kinds}"), "repeated-spans")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 50,
                   keep_text: bool = True) -> DataFrame:
    """Every text without the bytes of strings of `size` bytes that start under a smaller key too.

    Returns key, n_bytes, n_removed, n_spans (maximal removed runs), the
    SHA-256 digest of what is left, and, with `keep_text`, what is left as
    text; there, bytes of a character cut in two are dropped.  Keys are
    whole numbers.  Rows with the same key cut nothing from one another; a
    text without a key stays whole and cuts nothing.  Null and empty texts
    have no bytes; texts shorter than `size` stay whole.
    """
    source = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    missing, repeated_keys = source.groupBy("key").count().agg(
        F.bool_or(F.col("key").isNull()), F.bool_or(F.col("key").isNotNull() & (F.col("count") > 1))).first()
    grouped, spans = repeated_spans(source.filter("key is not null") if missing else source, size, bool(repeated_keys))

    def cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
        keys, one, copies = np.unique(texts["key"].to_numpy(), return_index=True, return_inverse=True)
        texts = texts.take(one)  # rows with the same key in a group are equal
        data, offsets = text_bytes(texts["text"].combine_chunks()) if len(texts) else (np.zeros(0, np.uint8), np.zeros(1, np.int64))
        row = np.searchsorted(keys, unpacked(spans["keys"], np.int64))
        begin = offsets[row] + unpacked(spans["starts"], np.int32)
        end = begin + unpacked(spans["counts"], np.int32) + size - 1
        depth = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
        gone = np.cumsum(depth)[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        opens[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
        removed, runs = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(opens))
        left = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
        out = {"key": texts["key"], "n_bytes": np.diff(offsets), "n_removed": np.diff(removed[offsets]),
               "n_spans": np.diff(runs[offsets]), "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in left], pa.string())}
        if keep_text:
            out["kept_text"] = pa.array([x.decode(errors="ignore") for x in left], pa.string())
        return pa.table(out).take(copies)

    more = ", kept_text string" if keep_text else ""
    result = grouped.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(
        cut, f"key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string{more}")
    if missing:
        none = F.lit(0).cast("long")
        result = result.unionByName(source.filter("key is null").select(
            "key", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"),
            F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"), *([F.col("text").alias("kept_text")] if keep_text else [])))
    return result.select(
        F.col("key").cast(docs.schema[key].dataType).alias(key), "n_bytes", "n_removed", "n_spans", "kept_sha256",
        *(["kept_text"] if keep_text else []))
