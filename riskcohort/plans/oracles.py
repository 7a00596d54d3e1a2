"""DuckDB statements that state what a query returns, as an independent check.

`sql/clean_tables.sql` holds the cleaned tables, cohorts and labels as common
table expressions over the raw extracts; each `sql/<query>.sql` is the final
SELECT of one query. Tables are expected as views named like the extracts.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "clean_tables.sql"


def oracle_query(name: str) -> str:
    """Full DuckDB statement for one query."""
    prelude = (SQL_DIR / PRELUDE).read_text().rstrip()
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    if body.upper().startswith("WITH "):
        body = body[5:]
        return f"{prelude},\n{body}"
    return f"{prelude}\n{body}"


def oracle_queries() -> dict[str, str]:
    return {p.stem: oracle_query(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.name != PRELUDE}
