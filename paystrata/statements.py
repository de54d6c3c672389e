"""Reference SQL statements for cross-checking query results against a second engine.

Each statement is stored next to its query as `sql/<name>.sql`. It targets DuckDB, expects the tables of a data folder
to be registered by name, and favours clear correctness over performance. A `$other` placeholder expands to the
statement of that name as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def statement_files(*extra_roots: Path) -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {
        path.stem: path
        for root in (_PACKAGE, *extra_roots)
        for path in sorted(root.glob("*/sql/*.sql"))
    }


def load_statement(name: str, *extra_roots: Path) -> str:
    """Load a statement and expand its subqueries. `extra_roots` are additional packages with `sql` folders."""
    sql = statement_files(*extra_roots)[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{load_statement(match[1], *extra_roots)})",
        sql,
    )
