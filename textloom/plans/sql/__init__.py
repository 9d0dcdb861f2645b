"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named after the job whose result it states, and reads the
tables as views named after them.  The tests run a job and the matching
statement over the same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The statement for job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
