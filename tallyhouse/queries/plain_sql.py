"""DuckDB SQL reference implementations, over the raw extracts, of the queries with exactly defined results.

The statements in ``sql/`` are written for clarity and share no code with the Spark plans, which
makes them an independent check. A statement can reference another as a table by its file name.
``WHITE_SPACE`` is a placeholder for the characters to trim.
"""

import re
from pathlib import Path

from tallyhouse.functions.text import WHITE_SPACE_CODE_POINTS

_SQL_DIR = Path(__file__).with_name("sql")
_WHITE_SPACE_SQL = " || ".join(
    f"chr({code_point})" for code_point in WHITE_SPACE_CODE_POINTS
)


def statement_names() -> list[str]:
    """List the queries that have a SQL statement, excluding the intermediate steps in ``sql/steps/``."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Build a self-contained SELECT with the named statement and all its dependencies as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.rglob("*.sql")
    }
    cte_order: list[str] = []

    def add_with_dependencies(table: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[table]):
            if dependency in sql_by_name and dependency not in cte_order:
                add_with_dependencies(dependency)
        cte_order.append(table)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql_by_name[table]})" for table in cte_order
    )
    return f"WITH {ctes}\nSELECT * FROM {name}".replace("WHITE_SPACE", _WHITE_SPACE_SQL)
