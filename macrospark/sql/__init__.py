"""Reference SQL (DuckDB dialect) stating what a job returns, one file per job,
named for what it computes. The tests compare each job with its SQL."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every .sql file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
