"""Expected-result SQL for the jobs whose result plain SQL can state exactly.

Each ``<job>.sql`` file beside the job modules computes, over tables
registered as views under their own names, what the job of that name
returns.  The test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
