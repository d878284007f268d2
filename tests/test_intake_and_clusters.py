"""Intake edits against a sequential model; clusters against union-find."""

from __future__ import annotations

import re

import pytest

from placestat.operators import clusters, intake
from placestat.sources.tables import load_tables
from tests.models import UnionFind, apply_intake


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
@pytest.mark.parametrize("actions", [("upsert", "update", "delete"), ("upsert",), ("update",), ("delete",)])
def test_intake_edits_match_sequential_model(spark, request, folder, actions):
    t = load_tables(spark, request.getfixturevalue(folder))
    stored = {r["id"]: r.asDict() for r in t.intake.collect()}
    edits = [e.asDict() for e in t["intake_edits"].collect() if e["action"] in actions]
    want = apply_intake(stored, edits)
    got = intake.apply_intake_edits(t.intake, t["intake_edits"], actions=actions).collect()
    got_map = {(r["passout_year"], r["college"], r["branch"]): (r["id"], r["total_students"]) for r in got}
    assert set(got_map) == set(want)
    for k, (wid, total) in want.items():
        gid, gtotal = got_map[k]
        assert gtotal == total, k
        if wid is not None:
            assert gid == wid, k
        else:
            assert gid not in stored
    ids = [r["id"] for r in got]
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_duplicate_students_match_union_find(spark, request, folder):
    t = load_tables(spark, request.getfixturevalue(folder))
    uf = UnionFind()
    rolls = []
    for r in t.students.collect():
        rolls.append(r["roll_no"])
        uf.find(("s", r["roll_no"]))
        digits = re.sub(r"\D", "", r["phone"] or "")
        if len(digits) >= 10:
            uf.union(("s", r["roll_no"]), ("p", digits[-10:]))
        mail = (r["email"] or "").strip(" ").lower()
        if mail:
            uf.union(("s", r["roll_no"]), ("e", mail))
    groups = {}
    for roll in rolls:
        groups.setdefault(uf.find(("s", roll)), []).append(roll)
    want = {}
    for members in groups.values():
        if len(members) > 1:
            for m in members:
                want[m] = (min(members), len(members))
    got = {r["roll_no"]: (r["cluster_id"], r["cluster_size"])
           for r in clusters.duplicate_student_clusters(t).collect()}
    assert got == want


def _key(name: str) -> str:
    words = re.sub(r"[^\w]+|_", " ", name.lower()).split()
    while len(words) > 1 and words[-1] in ("pvt", "private", "ltd", "limited", "inc"):
        words.pop()
    return "".join(words)


def _one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return a == b
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_company_clusters_match_pairwise_model(spark, request, folder):
    t = load_tables(spark, request.getfixturevalue(folder))
    ph = {"NA", "N/A", "N.A", "N.A.", "NA.", "NONE", "NIL", "-", "--"}
    counts = {}
    for r in t.placements.collect():
        if r["company_name"].strip(" ").upper() not in ph:
            counts[r["company_name"]] = counts.get(r["company_name"], 0) + 1
    names = sorted(counts)
    keys = {n: _key(n) for n in names}
    uf = UnionFind()
    by_key = {}
    for n in names:
        uf.find(n)
        by_key.setdefault(keys[n], []).append(n)
    for k, ns in by_key.items():
        for n in ns[1:]:
            uf.union(ns[0], n)
    ks = sorted(by_key)
    for i, a in enumerate(ks):
        for b in ks[i + 1:]:
            if len(a) >= 8 and len(b) >= 8 and _one_edit(a, b):
                uf.union(by_key[a][0], by_key[b][0])
    comps = {}
    for n in names:
        comps.setdefault(uf.find(n), []).append(n)
    want = {n: (min(ms), len(ms), counts[n]) for ms in comps.values() for n in ms}
    got = {r["company_name"]: (r["cluster_id"], r["cluster_size"], r["offers"])
           for r in clusters.company_name_clusters(t).collect()}
    assert got == want
