"""Plain SQL statements of what several jobs compute, one ``.sql`` file per job.

They are written for an embedded SQL engine over the same tables registered as views under
their own names (``ais_reports``, ``country_sheet``, ``prior_*``), and serve as independent
statements of the expected results when testing the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    """The SQL text computing the result of the job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    """Every available statement, by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
