"""Reference implementations of the queries in DuckDB SQL, not optimized for scale.

The statements in ``sql/`` define each query's expected result, and the tests compare the Spark
queries against them. They reference the input tables by name and the CTEs in ``sql/shared/``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_sql(name: str) -> str:
    """Load ``sql/<name>.sql`` and prepend the shared CTEs it depends on."""
    ctes: dict[str, str] = {}

    def collect_ctes(statement: str) -> None:
        for table_name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement):
            cte_path = _SQL_DIR / "shared" / f"{table_name}.sql"
            if table_name not in ctes and cte_path.is_file():
                collect_ctes(cte_path.read_text())
                ctes[table_name] = f"{table_name} AS (\n{cte_path.read_text()})"

    statement = (_SQL_DIR / f"{name}.sql").read_text()
    collect_ctes(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
