"""Reference SQL of the jobs, as DuckDB statements over the raw tables.

Each ``sql/<name>.sql`` file states in plain SQL what job ``name`` returns;
the tests run both and compare.  The SQL is written independently of the
Spark plans (calendar self-joins instead of range frames, window ranks
instead of struct aggregates) so that the two check each other.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Map of job name to its DuckDB SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
