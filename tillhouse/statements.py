"""Reference SQL defining the expected query results, run by DuckDB on the raw exports.

Each package has one ``sql/NAME.sql`` file per result. A statement can reference any other by
name, as if it were a view. The tests compare the Spark jobs' output against these statements.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_SOURCE_TABLES_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+(?:, \w+)*)")


def statement(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs.

    ``overrides`` maps names to SQL, to add statements or substitute for tables.
    """
    statements = {**_load_statements(), **(overrides or {})}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = statements[cte_name]
        for source in ", ".join(_SOURCE_TABLES_PATTERN.findall(sql)).split(", "):
            if source in statements and source not in ctes:
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def get_statement_names() -> set[str]:
    """Return the names of all reference SQL statements."""
    return set(_load_statements())


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
