"""DuckDB reference queries that define the expected corpus query results without indexes, sketches or sharding."""

from __future__ import annotations

from pathlib import Path


def get_sql_statements() -> dict[str, str]:
    """Return the SQL statements keyed by their function name in ``queries``. Suitable for small tables only."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*.sql"))
    }
