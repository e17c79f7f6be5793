"""Reference SQL of the queries, for cross-checking with another SQL engine.

Each ``sql/<query>.sql`` file states what one query returns as plain SQL over
the crash tables registered as views under their table names
(``units_use``, ``primary_person_use`` ...). The SQL is written the obvious,
brute-force way (plain many-to-many joins, ``count(DISTINCT ...)``), so it is
an independent statement of the result rather than a copy of the Spark plan.
The dialect is DuckDB's.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files("crashlens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files("crashlens.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
