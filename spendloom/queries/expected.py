"""Reference implementations of the queries in plain DuckDB SQL.

Each file in `sql` contains one SELECT. It can reference the input tables and other SQL files as
relations; its `-- uses:` directive lists the files it depends on. The statements favour clarity
over performance and are intended for testing on small datasets.
"""

from __future__ import annotations

from importlib import resources

_USES_DIRECTIVE = "-- uses:"


def _read_sql(name: str) -> str:
    return (
        resources.files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")
    )


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        statement = _read_sql(name)
        for line in statement.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split():
                    _resolve_dependencies(dependency, resolved)
        resolved[name] = statement
    return resolved


def build_expected_sql(name: str) -> str:
    """Build self-contained SQL for the named query, inlining its dependencies as CTEs."""
    statements = _resolve_dependencies(name, {})
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
