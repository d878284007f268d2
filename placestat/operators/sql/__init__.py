"""DuckDB SQL that states what each report returns, as an independent check.

One file per job, named after it.  The SQL runs over views named after the
stored tables; tests compare each job's rows with it.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    out = {}
    for f in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
