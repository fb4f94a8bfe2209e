"""Reference SQL of the queries (DuckDB dialect), for tests that compare a Spark plan with
an independent formulation over the same tables registered as views under their names.

Each ``plans/sql/<query>.sql`` or ``streaming/sql/<query>.sql`` file is the final SELECT of
one query; the shared CTEs of ``plans/sql/_*.sql`` are put in front of it. ``{as_of}`` stands
for the run time.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
SQL_DIRS = [SQL_DIR, Path(__file__).parent / "streaming" / "sql"]
_SHARED = ["_base.sql", "_odds_base.sql", "_features_base.sql"]


def reference_sql(name: str, as_of: str) -> str:
    shared = ",\n".join((SQL_DIR / f).read_text().strip() for f in _SHARED)
    body = next(d / f"{name}.sql" for d in SQL_DIRS if (d / f"{name}.sql").exists()).read_text().strip()
    return ("WITH " + shared + "\n" + body).replace("{as_of}", as_of)


def reference_names() -> list[str]:
    return sorted(p.stem for d in SQL_DIRS for p in d.glob("*.sql") if not p.name.startswith("_"))


def all_reference_sql(as_of: str) -> dict[str, str]:
    return {name: reference_sql(name, as_of) for name in reference_names()}
