"""Reference queries in plain DuckDB SQL, written independently to cross-check plan results.

Each query has its own file under `sql/`. Shared steps live in `sql/shared/` and are prepended as
CTEs to every query that references them as a table.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in Path(__file__).with_name("sql").glob("*/*.sql")
}


def exists(name: str) -> bool:
    return name in _SQL_FILES


def load(name: str) -> str:
    """Build a self-contained query over the input tables, with CTEs in dependency order."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        cte_name = pending.pop()
        tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", _text(cte_name))
        dependencies[cte_name] = [table for table in tables if exists(table)]
        pending.extend(
            table for table in dependencies[cte_name] if table not in dependencies
        )
    ctes = [
        f"{cte_name} AS (\n{_text(cte_name)})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _text(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
