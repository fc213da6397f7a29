"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores its definitions in its ``sql`` directory. They read from views named after the input
tables, and the tests compare every query against its definition. A file can declare dependencies on
other definitions in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(
            f"expected one SQL definition named {name!r}, found {len(paths)}"
        )
    sql = paths[0].read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(","):
            _collect_dependencies(dependency.strip(), ctes)
    ctes[name] = sql
