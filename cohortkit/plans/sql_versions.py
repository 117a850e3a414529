"""Plain SQL versions (DuckDB dialect) of the jobs whose result SQL over the raw tables can state.

Each ``sql/<job>.sql`` file computes what the job of that name returns, with
the raw tables registered as views under their names.  The tests run them on
an independent engine and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def plain_sql() -> dict[str, str]:
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(SQL_FOLDER.glob("*.sql"))}
