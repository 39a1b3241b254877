"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

Each ``<name>.sql`` file is a brute-force statement of one job's result
over views named ``case_records``, ``case_files``, ``localities`` and ``case_people``.  The
local-recoding statements recode row by row and run every round up to the
maximum level, so they also check that the Spark plan's shorter round count
gives the same rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL text for job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
