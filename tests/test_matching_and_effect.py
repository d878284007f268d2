"""Names matched to students, and programme members against their peers, by plain-Python models.

All names and roll numbers in these rows are made up for the tests.
"""

import random
from collections import defaultdict
from decimal import Decimal

from placestat.operators.effect import programme_effect
from placestat.operators.matching import match_unnumbered_rows
from placestat.schemas import schema_of
from placestat.sources.tables import Tables
from tests.sheets import frames, sheet


def students_frame(spark, rows):
    """rows: (roll, name, college, branch, year, cgpa)."""
    return spark.createDataFrame([(r, n, c, b, y, None, None, None, g, None, None, None) for r, n, c, b, y, g in rows], schema_of("students"))


def test_only_a_single_agreeing_name_is_taken(spark):
    head = ["roll_no", "student_name", "company_name", "ctc_lpa"]
    names = ["  ann\t LEE ", "Bo Ray", "José", "Jose", "", "UNKNOWN", "Nobody Here"]
    raw = (sheet(1, 1, "KHUB", head, [("", n, "Acme", "5") for n in names] + [("R9", "Ann Lee", "Acme", "5")])
           + sheet(2, 1, "KHUB", head, [("", "Ann Lee", "", "")])
           + sheet(3, 1, "KHUB", ["student_name"], [("Ann Lee",)]))  # lacks columns, so the file is rejected
    rows, batches = frames(spark, raw, [(1, "a", 2024), (2, "b", 2025), (3, "c", 2024)])
    known = [("R1", "Ann  Lee", "KIET", "CSE", 2024, None), ("R2", "bo ray", "KIET", "CSE", 2024, None), ("R3", "BO RAY", "KIEW", "ECE", 2024, None),
             ("R4", "José", "KIET", "CSE", 2024, None), ("R5", "Unknown", "KIET", "CSE", 2024, None)]
    got = {(r.upload_seq, r.row_no): (r.student_name, r.candidates, r.roll_no)
           for r in match_unnumbered_rows(rows, batches, students_frame(spark, known)).collect()}
    assert got == {(1, 2): ("ann\t LEE", 1, "R1"), (1, 3): ("Bo Ray", 2, None), (1, 4): ("José", 1, "R4"), (1, 5): ("Jose", 0, None),
                   (1, 6): (None, 0, None), (1, 7): ("UNKNOWN", 0, None), (1, 8): ("Nobody Here", 0, None), (2, 2): ("Ann Lee", 0, None)}


def test_members_are_compared_with_peers(spark):
    draw = random.Random(6)
    rows = [(f"R{i}", "X", draw.choice(["KIET", "KIEW"]), draw.choice(["CSE", "Cse"]), draw.choice([2023, 2024]),
             draw.choice([None, Decimal("7.20"), Decimal("7.90"), Decimal("8.00")])) for i in range(150)]
    pick = lambda n: [f"R{draw.randint(0, 160)}" for _ in range(n)]
    placed, fmml, khub = pick(80), pick(60), pick(150)
    t = Tables(spark, {
        "students": students_frame(spark, rows),
        "placements": spark.createDataFrame([(i, r, f"C{i}", None, None, None, None, None) for i, r in enumerate(placed)], schema_of("placements")),
        "fmml_participation": spark.createDataFrame([(i, r, None, "Dropped", None, None, None, None) for i, r in enumerate(fmml)], schema_of("fmml_participation")),
        "khub_participation": spark.createDataFrame([(i, r, None, None, "Active", None, None, None) for i, r in enumerate(khub)], schema_of("khub_participation")),
    })
    want = {}
    for programme, members in (("FMML", set(fmml)), ("KHUB", set(khub))):
        peers = defaultdict(list)
        group = lambda r: (r[4], r[2], r[3], None if r[5] is None else int(r[5]))
        for r in rows:
            if r[0] not in members:
                peers[group(r)].append(r[0] in placed)
        for r in rows:
            if r[0] in members:
                w = want.setdefault((programme, r[4]), [0, 0, 0, 0.0])
                w[0] += 1
                if others := peers[group(r)]:
                    w[1:] = w[1] + 1, w[2] + (r[0] in placed), w[3] + sum(others) / len(others)
    got = {(r.programme, r.passout_year): r for r in programme_effect(t).collect()}
    assert got.keys() == want.keys()
    for key, (members, compared, hits, expected) in want.items():
        r = got[key]
        assert (r.members, r.compared, r.placed) == (members, compared, hits) and abs(r.expected - expected) < 1e-9
        assert r.ratio is None if expected == 0 else abs(r.ratio - hits / expected) < 1e-9
