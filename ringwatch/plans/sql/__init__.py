"""Reference implementations of the queries, written in DuckDB SQL over the input tables.

Each file is named after the result it computes and favours clarity over performance: it enumerates pairs, traverses
trees and sorts entire tables. The tests compare the Spark queries against these results. A file declares its
dependencies on other files in a line that starts with ``-- uses:``.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all results that have a SQL file."""
    return {
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    }


def resolve_sql_steps(name: str) -> dict[str, str]:
    """Return the SQL for ``name`` and its transitive dependencies, in topological order."""
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    upstream_steps: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            upstream_steps |= resolve_sql_steps(dependency)
    return upstream_steps | {name: sql}


def statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with each step as a common table expression."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})"
        for step, sql in resolve_sql_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
