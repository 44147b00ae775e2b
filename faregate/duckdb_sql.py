"""DuckDB SQL reference implementations of the queries, used by tests to verify Spark results.

Each package stores these statements in its `sql` directory, one file per result. They favour
clarity over speed and never run on Spark. A file may declare dependencies on other files with
`-- uses: a, b` on its first line.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_DEPENDENCY_PREFIX = "-- uses: "


def has_statement(name: str) -> bool:
    """Return whether the query `name` has a reference SQL file."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained statement for the query `name`, inlining its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_SQL_FILES[cte].read_text()})"
        for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _SQL_FILES[name].read_text().partition("\n")[0]
    deps = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split(", ")
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [*(cte for dep in deps for cte in _resolve_dependencies(dep)), name]
        )
    )
