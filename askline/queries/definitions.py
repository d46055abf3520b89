"""DuckDB reference SQL used to test the query results.

Each file in ``sql/`` defines one table, favouring clarity over performance,
and may read the input tables and tables defined by other files. If a file starts with
``-- In place of raw_listings: <table>``, it and its dependencies read that table instead.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def available() -> dict[str, str]:
    """Return all SQL definitions, keyed by table name."""
    sql_dir = files("askline.queries") / "sql"
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8")
        for path in sql_dir.iterdir()
        if path.name.endswith(".sql")
    }


def build_sql_statement(name: str) -> str:
    """Build a self-contained SQL statement for a table, with its dependencies as CTEs."""
    scrape_variant = _parse_scrape_variant(name)
    ctes = (
        {"raw_listings": build_sql_statement(scrape_variant)} if scrape_variant else {}
    )
    ctes |= _collect_ctes(name)
    clauses = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql}\n)" for table, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _parse_scrape_variant(name: str) -> str | None:
    match = re.match(r"-- In place of raw_listings: (\w+)", available()[name])
    return match and match[1]


def _collect_ctes(name: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", available()[name]):
        if table in available() and table not in ctes:
            ctes |= (
                {table: build_sql_statement(table)}
                if _parse_scrape_variant(table)
                else _collect_ctes(table)
            )
    return ctes | {name: available()[name]}
