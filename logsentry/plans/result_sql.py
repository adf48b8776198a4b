"""SQL statements of job results, one ``<job>.sql`` file per job in ``sql/``.

Each statement states what its job returns in plain SQL over the input tables
registered as views under their own names. They run on any engine with
standard SQL and JSON functions and serve as an independent check of the
Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(job: str) -> str:
    return (SQL_DIR / f"{job}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
