"""DuckDB SQL reference implementations of the predefined queries, used to validate Spark's results.

Each package stores them in its `sql` directory, in files named after the queries. They favour readability over
scalability. Each file is a single SELECT that can read input tables and reference other files as tables.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_reference_sql(name: str) -> bool:
    return name in _load_statements()


def build_reference_sql(name: str, **overrides: str) -> str:
    """Build the named query with its dependencies as CTEs. `overrides` adds statements or replaces tables."""
    statements = _load_statements() | overrides
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in _TABLE_NAME.findall(statements[cte_name]):
            if (
                dependency in statements
                and dependency != cte_name
                and dependency not in ctes
            ):
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{statements[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
