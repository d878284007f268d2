"""One name per recruiter: merged offers against a model that reads them one by one.

All students, companies and salaries are made up for the test.
"""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

from placestat.operators.clusters import company_name_clusters, unify_company_names
from placestat.schemas import SCHEMAS
from placestat.sources.tables import Tables

SPELLINGS = {"Acme Tools": "acme", "ACME TOOLS PVT LTD": "acme", "acme-tools": "acme", "Bolt": "bolt", "BOLT": "bolt", "Corvus": "corvus"}
CAMPUS = ("On-Campus", "Off-Campus", "Pool")


def offers(seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    return [(i, f"R{rnd.randint(0, 25)}", rnd.choice([*SPELLINGS, "N/A"]), rnd.choice([None, Decimal(rnd.randint(300, 900)) / 100]),
             rnd.choice([None, "IT", "Core"]), rnd.choice([None, "Dev", "QA"]), rnd.choice([None, "KHUB", *CAMPUS]),
             rnd.choice([None, date(2024, 1, rnd.randint(1, 28))])) for i in range(1, 200)]


def merged(rows: list[tuple]) -> list[tuple]:
    used = {}
    for r in rows:
        used[r[2]] = used.get(r[2], 0) + 1
    name = {s: min((t for t in SPELLINGS if SPELLINGS[t] == who and t in used), key=lambda t: (-used[t], t), default=None)
            for s, who in SPELLINGS.items()}
    out = {}
    for r in sorted(rows, key=lambda r: r[0]):
        if r[2] not in SPELLINGS:
            out[r[0]] = r
            continue
        key = (r[1], name[r[2]])
        old = out.get(key)
        if old is None:
            out[key] = (*r[:2], key[1], *r[3:])
            continue
        pay = max((x for x in (old[3], r[3]) if x is not None), default=None)
        source = old[6] if r[6] is None or (old[6] in CAMPUS and r[6] not in CAMPUS) else r[6]
        later = [new if new is not None else was for was, new in ((old[4], r[4]), (old[5], r[5]), (old[7], r[7]))]
        out[key] = (*old[:3], pay, *later[:2], source, later[2])
    return sorted(out.values())


def unified(spark, rows) -> list[tuple]:
    t = Tables(spark, {"placements": spark.createDataFrame(rows, SCHEMAS["placements"])})
    return sorted(map(tuple, unify_company_names(t, company_name_clusters(t)).collect()))


def test_offers_of_one_recruiter_merge_once(spark):
    rows = offers(7)
    once = unified(spark, rows)
    assert [r[0] for r in once] == [r[0] for r in merged(rows)]
    assert once == merged(rows)
    assert unified(spark, once) == once
    assert unified(spark, []) == []
