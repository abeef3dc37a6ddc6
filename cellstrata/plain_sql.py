"""Reference implementations of the named queries in plain DuckDB SQL.

These statements favour obvious correctness over speed, and the tests compare the Spark jobs
against them. Each package keeps its own in ``sql/``, one ``SELECT`` per file. A statement may reference
the source tables, and any other statement by its file name.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def build_plain_sql(name: str) -> str:
    """Build the SQL for the statement ``name``, with its dependencies as common table expressions."""
    statements = _load_statements()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", statements[current])
        dependencies[current] = [table for table in tables if table in statements]
        pending += [
            table for table in dependencies[current] if table not in dependencies
        ]
    definitions = [
        f"{cte} AS (\n{statements[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(definitions) + f"\nSELECT * FROM {name}"


def has_plain_sql(name: str) -> bool:
    return name in _load_statements()


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
