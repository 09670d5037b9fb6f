"""Independent DuckDB reference queries that define each dataset function's expected result.

Each query is stored next to the function's module as ``sql/<function name>.sql`` and reads the
dataset's tables as views. ``{{name}}`` expands to the shared fragment ``sources/sql/<name>.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_FRAGMENTS_DIR = Path(__file__).parent / "sources" / "sql"


def expected_sql(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return read_sql(path) if path.exists() else None


def read_sql(path: Path) -> str:
    """Read the SQL statement at ``path``, recursively expanding shared fragments."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: read_sql(_SQL_FRAGMENTS_DIR / f"{match[1]}.sql"),
        path.read_text(encoding="utf-8").strip(),
    )
