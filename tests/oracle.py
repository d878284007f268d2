"""Run DuckDB SQL over a table folder and compare rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows(seq) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in seq]


def key(r):
    return tuple((x is None, str(x)) for x in r)


def same_rows(spark_rows, duck_rows, ordered: bool = False) -> tuple[bool, str]:
    a, b = rows(spark_rows), rows(duck_rows)
    if not ordered:
        a, b = sorted(a, key=key), sorted(b, key=key)
    if a == b:
        return True, ""
    extra = [r for r in a if r not in b][:5]
    missing = [r for r in b if r not in a][:5]
    return False, f"spark={len(a)} duck={len(b)} only_spark={extra} only_duck={missing}"
