"""Load the reference SQL files, written in DuckDB's dialect, that define each query's expected output.

A file declares its dependencies in a line such as `-- uses: elo_ratings, late_form`.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def read_definition(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return path.read_text(encoding="utf-8")


def resolve_dependencies(sql: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    deps = [name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")]
    return list(
        dict.fromkeys(
            name
            for dep in deps
            for name in (*resolve_dependencies(read_definition(dep)), dep)
        )
    )


def build_standalone_sql(sql: str) -> str:
    """Prepend a statement's dependencies as CTEs so that it requires only the input tables."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{read_definition(name)})"
        for name in resolve_dependencies(sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql
