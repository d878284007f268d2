"""The distributed running maximum equals a sequential scan, ties and
NULLs included."""

from __future__ import annotations

import random

from placestat.operators.running import max_before


def test_max_before_matches_scan(spark):
    rnd = random.Random(5)
    rows = [(i * 7 + rnd.randint(0, 3) * 1000003, rnd.choice([None, rnd.randint(0, 50)])) for i in range(3000)]
    rows = list({k: v for k, v in rows}.items())
    df = spark.createDataFrame(rows, "k long, v int")
    got = {r["k"]: r["m"] for r in max_before(df, "k", "v", "m", buckets=16).collect()}
    best = None
    for k, v in sorted(rows):
        assert got[k] == best, k
        if v is not None:
            best = v if best is None else max(best, v)
