"""Query plans: warehouse models, analyses, ingestion jobs and quality checks.

``sql/`` holds, for many queries, an independent DuckDB statement of what the
query returns, over the raw tables registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str | None:
    """The DuckDB statement of query ``name``, or None when the query has none."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
