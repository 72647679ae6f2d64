"""Expected SQL of the reports, kept beside the jobs as ``sql/<report>.sql``.

Each file states what a report returns as plain SQL over the tables
``article_reads``, ``click_log``, ``article_lines``, ``click_lines`` and
``profile_lines``.  The tests run it in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def expected_sql_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
