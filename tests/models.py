"""Plain-Python, one-row-at-a-time models of the load and edit rules.

They apply the documented rules one row at a time, in load order, and are
only used to check the set-based Spark jobs on small inputs.
"""

from __future__ import annotations

CAMPUS = {"On-Campus", "Off-Campus", "Pool"}
RANK = {"placements": 1, "fmml": 2, "khub": 3}


def coalesce(new, old):
    return new if new is not None else old


def apply_rows(students, offers, fmml, khub, staged):
    """Mutate dicts keyed like the stored tables by applying staged rows in order."""
    rows = sorted(staged, key=lambda r: (r["upload_seq"], RANK[r["upload_type"]], r["row_no"]))
    for r in rows:
        roll, t = r["roll_no"], r["upload_type"]
        s = students.get(roll)
        if s is None:
            s = students[roll] = {"roll_no": roll, "passout_year": r["passout_year"], "gender": None,
                                  "tenth_pct": None, "twelfth_pct": None, "grad_cgpa": None,
                                  "phone": None, "email": None, "_new": True}
        s["name"], s["college"], s["branch"] = r["name"], r["college"], r["branch"]
        s["gender"] = coalesce(r["gender"], s["gender"])
        if t == "placements":
            for c in ("tenth_pct", "twelfth_pct", "grad_cgpa", "phone", "email"):
                s[c] = coalesce(r[c], s[c])
        if t == "fmml":
            k = (roll, r["fmml_batch"])
            f = fmml.setdefault(k, {"module_name": None, "score": None, "certificate_id": None,
                                    "completion_date": None, "_new": True})
            f["status"] = r["status"]
            for c in ("module_name", "score", "certificate_id", "completion_date"):
                f[c] = coalesce(r[c], f[c])
        if t == "khub" and (roll, "Placement") not in khub:
            khub[(roll, "Placement")] = {"status": r["status"], "_new": True}
        if t in ("placements", "khub") and r["company_name"] is not None:
            k = (roll, r["company_name"].lower())
            o = offers.get(k)
            src = r["source"] if t == "placements" else "KHUB"
            if o is None:
                offers[k] = {"company_name": r["company_name"], "ctc_lpa": r["ctc_lpa"],
                             "offer_type": r["offer_type"], "role": r["role"], "source": src,
                             "offer_date": r["offer_date"], "_new": True}
            else:
                vals = [v for v in (o["ctc_lpa"], r["ctc_lpa"]) if v is not None]
                o["ctc_lpa"] = max(vals) if vals else None
                o["offer_type"] = coalesce(r["offer_type"], o["offer_type"])
                o["role"] = coalesce(r["role"], o["role"])
                o["offer_date"] = coalesce(r["offer_date"], o["offer_date"])
                if t == "placements":
                    o["source"] = coalesce(src, o["source"])
                elif o["source"] not in CAMPUS:
                    o["source"] = "KHUB"


def apply_intake(intake, edits, colleges=("KIET", "KIEW", "KIEK")):
    """intake: dict id -> row dict; returns {(year, college, branch): total} after all edits."""
    rows = {i: dict(r) for i, r in intake.items()}
    by_key = {(r["passout_year"], r["college"], r["branch"]): i for i, r in rows.items()}
    next_id = -1
    for e in sorted(edits, key=lambda e: e["edit_seq"]):
        a = e["action"]
        if a == "upsert":
            y, c, b, n = e["passout_year"], e["college"], e["branch"], e["total_students"]
            if y is None or not c or not b or n is None or n == 0:
                continue
            if c not in colleges or n < 0 or len(b) > 50:
                continue
            k = (y, c, b)
            if k in by_key:
                rows[by_key[k]]["total_students"] = n
            else:
                rows[next_id] = {"passout_year": y, "college": c, "branch": b, "total_students": n}
                by_key[k] = next_id
                next_id -= 1
        elif a == "update":
            i, n = e["intake_id"], e["total_students"]
            if i in rows and i is not None and i >= 0 and n is not None and n > 0:
                rows[i]["total_students"] = n
        elif a == "delete":
            i = e["intake_id"]
            if i is not None and i >= 0 and i in rows:
                r = rows.pop(i)
                by_key.pop((r["passout_year"], r["college"], r["branch"]), None)
    return {(r["passout_year"], r["college"], r["branch"]): (i if i >= 0 else None, r["total_students"])
            for i, r in rows.items()}


class UnionFind:
    def __init__(self):
        self.p = {}

    def find(self, x):
        self.p.setdefault(x, x)
        while self.p[x] != x:
            self.p[x] = self.p[self.p[x]]
            x = self.p[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.p[max(ra, rb)] = min(ra, rb)
