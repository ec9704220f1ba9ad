"""DuckDB SQL reference implementations of the queries, used as a readable specification and a cross-check.

Each file is named after the result it computes from the input tables. A ``-- uses: a, b`` line declares
dependencies on other files, which are included as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files


def list_sql_names() -> list[str]:
    """List the names of all SQL files, covering both queries and shared intermediate results."""
    return sorted(
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    )


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
