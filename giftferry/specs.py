"""Reference SQL for each job's output, used to verify results on an engine other than Spark.

Each ``sql/<name>.sql`` next to a job's module is one DuckDB query. It may reference ``trimmed_<table>`` (an input
table with its string columns trimmed) and any other spec by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from giftferry.sources.schemas import LEGACY_TABLES, TABLES, get_string_columns


def _trimmed(name: str) -> str:
    schema = TABLES[name].schema
    string_columns = get_string_columns(schema)
    columns = (
        f"trim({column}, ' ') AS {column}" if column in string_columns else column
        for column in schema.names
    )
    return f"SELECT {', '.join(columns)} FROM {name}"


def _cells(name: str) -> str:
    """Build SQL that unpivots a table to one row per cell, with the trimmed ``value`` cast to a string."""
    schema = TABLES[name].schema
    source_table_expr = (
        "source_table" if "source_table" in schema.names else "NULL::VARCHAR"
    )
    return (
        f"SELECT '{name}' AS table_name, {source_table_expr} AS source_table, unnest({schema.names}) AS column_name,"
        f" unnest([{', '.join(f'{column}::VARCHAR' for column in schema.names)}]) AS value FROM trimmed_{name}"
    )


def _rows(name: str) -> str:
    """Build SQL that returns each distinct row as two lists: column ``names`` and trimmed string ``cells``."""
    names = TABLES[name].schema.names
    cells = ", ".join(f"{column}::VARCHAR" for column in names)
    return f"SELECT DISTINCT '{name}' AS table_name, {names} AS names, [{cells}] AS cells FROM trimmed_{name}"


@cache
def _get_statements() -> dict[str, str]:
    column_metadata = ", ".join(
        f"('{name}', '{column.name}', '{column.dataType.simpleString()}', {name in LEGACY_TABLES})"
        for name, table in TABLES.items()
        for column in table.schema
    )
    return {
        **{f"trimmed_{name}": _trimmed(name) for name in TABLES},
        "all_cells": " UNION ALL ".join(map(_cells, TABLES)),
        "all_rows": " UNION ALL ".join(map(_rows, TABLES)),
        "all_columns": f"SELECT * FROM (VALUES {column_metadata}) AS c (table_name, column_name, data_type, is_legacy)",
        **{
            path.stem: path.read_text(encoding="utf-8")
            for path in Path(__file__).parent.glob("**/sql/*.sql")
        },
    }


def has_spec(name: str) -> bool:
    return name in _get_statements()


def build_spec_sql(name: str) -> str:
    """Build a self-contained query over the input tables for the spec ``name``."""
    return prepend_spec_ctes(_get_statements()[name])


def prepend_spec_ctes(query: str) -> str:
    """Return ``query`` with its transitive spec dependencies prepended as CTEs."""
    statements, ctes = _get_statements(), {}

    def add_cte(name: str, sql: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency, statements[dependency])
        ctes[name] = sql

    add_cte("result", query)
    return (
        "WITH "
        + ",\n".join(f"{n} AS (\n{sql.strip()}\n)" for n, sql in ctes.items())
        + "\nSELECT * FROM result"
    )
