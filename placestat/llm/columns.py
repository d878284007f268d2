"""Arrow text columns as numpy arrays, and words and hashes of whole batches."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.plans.store import new_run_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PIECE = 1 << 20  # bytes of text that one numpy pass works on
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
MIX = np.uint64(0xD6E8FEB86659FD93)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """`df` written as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor reads the files instead of computing
    the plan again.  Shuffle files go once the table is written.  Sets a
    checkpoint folder only on a local session that has none.
    """
    spark = df.sparkSession
    if (not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir()
            and spark.sparkContext.master.split("[")[0] == "local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="placestat-"))
    path = new_run_root(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def in_part(key: str, parts: int, part: int) -> F.Column:
    """Whether crc32 of the key's text leaves remainder `part` modulo `parts`."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a whole text column and each row's offsets; null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def pieces(data: np.ndarray, offsets: np.ndarray, overlap: int = 0,
           size: int = PIECE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) of about `size` bytes that together hold all texts.

    A text longer than `size` is cut at spaces into several pieces, each
    starting up to `overlap` bytes (back to a space) before the last one's end.
    """
    n = len(offsets) - 1
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first), n)
        if last > first:
            lo = offsets[first]
            yield np.arange(first, last), data[lo:offsets[last]], offsets[first:last + 1] - lo
            first = last
            continue
        start, stop = int(offsets[first]), int(offsets[first + 1])
        while True:
            end = min(start + size, stop)
            if end < stop:
                gap = np.flatnonzero(data[start + size // 2:end] == 32)
                end = start + size // 2 + int(gap[-1]) if len(gap) else end
            yield np.array([first]), data[start:end], np.array([0, end - start])
            if end == stop:
                break
            start = end
            if overlap:
                gap = np.flatnonzero(data[end - overlap:end] == 32)
                start = end - overlap + int(gap[0]) if len(gap) else end
        first += 1


def _letters() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for lo, hi in ((48, 58), (97, 123), (128, 256)):
        table[lo:hi] = np.arange(lo, hi)
    table[65:91] = np.arange(97, 123)
    return table


FOLD = _letters()  # lower-cases A-Z and turns ASCII other than letters and digits into 0


def folded(data: np.ndarray) -> np.ndarray:
    """Bytes in lower case (A-Z and the capitals of Latin-1), separators as 0."""
    out = FOLD[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    out[capital] += 0x20
    return out


_POWERS: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and its inverse modulo 2^64 for i below n."""
    if len(_POWERS.get("up", ())) < n:
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, PIECE + 1), np.uint64(base))
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Prefix polynomial hashes: entry i covers the first i bytes."""
    up, _ = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of bytes start..end, the same wherever the bytes stand."""
    _, down = powers(len(sums))
    return (sums[end] - sums[start]) * down[start]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(32))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of folded bytes; words never cross texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = data != 0
    edges = np.unique(offsets[1:-1])
    edges = edges[(edges > 0) & (edges < len(data))]
    begins = inside[1:-1] & ~inside[:-2]
    begins[edges] = inside[edges + 1]
    ends = inside[1:-1] & ~inside[2:]
    ends[edges - 1] = inside[edges]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def per_row(reduce: np.ufunc, values: np.ndarray, bounds: np.ndarray, empty: float) -> np.ndarray:
    """`reduce` over values between successive bounds; `empty` where there are none."""
    out = np.full((len(bounds) - 1, *values.shape[1:]), empty, values.dtype)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        out[full] = reduce.reduceat(values, bounds[:-1][full], axis=0)
    return out


def labelled_sample(df: DataFrame, label: str, key: str, per_label: int, at_most: int) -> DataFrame:
    """About `per_label` rows of each label and never over `at_most` in all.

    Rows are chosen by a hash of their key, so the choice does not depend on
    partitions.  The labels counted on the driver are the `at_most` commonest.
    """
    counts = df.groupBy(label).count().orderBy(F.desc("count"), label).limit(at_most).collect()
    if not counts:
        return df.limit(0)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_label / r["count"]))])
    draw = F.xxhash64(F.col(key), F.lit("sample"))
    return (df.filter(F.pmod(draw, F.lit(1_000_003)) / 1_000_003.0 < F.element_at(share, F.col(label)))
            .orderBy(draw).limit(at_most))
