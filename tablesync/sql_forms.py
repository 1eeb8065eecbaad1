"""Reference SQL queries that reproduce job results in DuckDB over the same tables.

A job's query is stored next to its module as ``sql/<job>.sql``. It is a deliberately naive
implementation that the tests compare against the job. A ``-- uses: a, b`` line includes the named
queries from ``plans/sql/shared`` as CTEs.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql" / "shared"


def _build_statement(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    uses_match = re.search(r"(?m)^-- uses: (.+)$", sql)
    if not uses_match:
        return sql
    ctes = [
        f"{name} AS (\n{_build_statement(_SHARED_SQL_DIR / f'{name}.sql')})"
        for name in uses_match[1].split(", ")
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})\n"


def get_job_sql(job: Callable[..., object]) -> str | None:
    """Return the job's reference SQL, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _build_statement(path) if path.exists() else None
