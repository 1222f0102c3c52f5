"""Reference SQL (DuckDB dialect) stating the expected result of the jobs
that a single SQL query can express. Each ``sql/<job>.sql`` file reads the
input tables as views named after them; tests compare each job with it."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


ORACLE_SQL = {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
