"""DuckDB reference SQL that defines the expected results of the built-in queries."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def statement(name: str) -> str:
    """Load ``name.sql``, inlining the dependencies listed in its ``-- uses: other [AS alias]`` lines as CTEs."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    dependencies = [
        entry.split(" AS ")
        for line in _USES_PATTERN.findall(sql)
        for entry in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{names[-1]} AS (\n{statement(names[0])})" for names in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
