"""Reference SQL for the jobs, kept beside them as ``sql/<job>.sql``.

Each file states what a job returns in plain SQL (DuckDB dialect) over the
tables registered as views under their own names.  The test suite runs both
and compares the results; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    folder = resources.files("roadlake.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
