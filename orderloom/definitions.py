"""Independent DuckDB SQL definitions of each query's expected result over the input tables.

The statements are stored in the ``sql`` directory next to each job. A file may start with ``-- uses: a, b``
to declare dependencies on other files and reference their results as CTEs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the named definition, inlining its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
            first_line = sql.partition("\n")[0]
            if first_line.startswith(_USES_DIRECTIVE):
                for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
            ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH RECURSIVE " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def list_definition_names() -> list[str]:
    return sorted(_find_sql_files())


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
