"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The queries favour readability over speed and share no logic with the Spark code; the tests compare the two.
Each file is named after its job. A ``$name`` placeholder references another query in this directory or ``parts``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def render_sql(name: str) -> str:
    """Return the SQL for a job or shared fragment, recursively expanding ``$name`` placeholders into subqueries."""
    path = _SQL_DIR / f"{name}.sql"
    template = (path if path.exists() else _SQL_DIR / "parts" / path.name).read_text(
        encoding="utf-8"
    )
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{render_sql(match[1])})", template)
