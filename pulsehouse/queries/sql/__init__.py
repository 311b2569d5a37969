"""DuckDB reference implementations of the queries, written independently of the Spark code.

The statements read each input as a view of the same name, and the tests compare each query with its reference.
Each file is named after its query function. Its `-- uses:` line lists the relations it depends on, which
are other queries or files in `shared`.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def exists(query_name: str) -> bool:
    """Return whether a query has a reference SQL file."""
    return (_SQL_FOLDER / f"{query_name}.sql").exists()


def build_statement(name: str) -> str:
    """Build a self-contained SELECT for a query or shared relation, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{sql})"
        for relation, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = (
        (_SQL_FOLDER if exists(name) else _SQL_FOLDER / "shared") / f"{name}.sql"
    ).read_text(encoding="utf-8")
    sql_by_relation = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            sql_by_relation |= _resolve_dependencies(dependency)
    return sql_by_relation | {name: sql}
