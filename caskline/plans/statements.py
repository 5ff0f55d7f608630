"""An independent reference implementation of the reports in plain DuckDB SQL over the input tables.

Each ``.sql`` file holds one query that uses the default settings and may select from any other by file
name. The ``read_*.sql`` files are instead expression macros that the queries apply to a column.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs and macros expanded."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    expanded = re.sub(
        r"\b(read_\w+)\(([\w.]+)\)",
        lambda match: _load_sql_files()[match[1]].replace("$text", match[2]),
        ctes,
    )
    return f"WITH {expanded}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return [
        cte_name for table in dependencies for cte_name in _resolve_dependencies(table)
    ] + [name]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
