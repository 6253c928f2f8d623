"""Helpers for column naming, projection and conditional expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnLike = Column | str
ColumnNames = str | Sequence[str]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_column(column: ColumnLike) -> Column:
    return F.expr(quoted(column)) if isinstance(column, str) else column


def as_name_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def project(df: DataFrame, /, *columns: str, **derived: ColumnLike) -> DataFrame:
    """Select ``columns``, followed by the ``alias=column or expression`` pairs, in the order given."""
    exprs = [quoted(name) for name in columns]
    for name, source in derived.items():
        exprs.append(
            f"{quoted(source)} AS {quoted(name)}"
            if isinstance(source, str)
            else source.alias(name)
        )
    if all(isinstance(expr, str) for expr in exprs):
        return df.selectExpr(*exprs)
    return df.select(
        [F.expr(expr) if isinstance(expr, str) else expr for expr in exprs]
    )


def same(*names: str) -> dict[str, str]:
    """Map each column name to itself, for pass-through columns in the keyword arguments of ``project``."""
    return {name: name for name in names}


def listed(spark: SparkSession, name: str, values: Iterable[str]) -> DataFrame:
    """Create a single-column DataFrame from a small collection of strings."""
    return spark.sql(
        f"SELECT explode(array({', '.join(map(sql_text, values))})) AS {quoted(name)}"
    )


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame with a DDL ``schema``. Unlike ``createDataFrame``, this needs no Python worker."""
    names = StructType.fromDDL(schema).names
    rows_json = json.dumps(
        [dict(zip(names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill_missing`` is set, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def flag(condition: Column) -> Column:
    """Convert a condition to a non-null boolean, treating null as false."""
    return condition.eqNullSafe(True)


def is_in_codes(column: ColumnLike, *codes: str) -> Column:
    """Return whether the column value is one of ``codes``; false for null."""
    column = as_column(column)
    return column.eqNullSafe(codes[0]) if len(codes) == 1 else flag(column.isin(*codes))


def case_when(rules: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule. Values may be columns or literals."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    if case_expr is None:
        return F.lit(default)
    return case_expr if default is None else case_expr.otherwise(default)


def map_values(
    column: str, mapping: Mapping[str, str], default: object = None
) -> Column:
    """Map column values using a small ``mapping``, falling back to ``default`` (a column or a literal)."""
    cases = " ".join(
        f"WHEN {sql_text(old)} THEN {sql_text(new)}" for old, new in mapping.items()
    )
    mapped = F.expr(f"CASE {quoted(column)} {cases} END")
    return mapped if default is None else fill_null(mapped, default)


def match_patterns(column: str, patterns: Mapping[str, str]) -> Column:
    """Return the value for the first LIKE pattern that matches the column, or null if none match."""
    cases = " ".join(
        f"WHEN {quoted(column)} LIKE {sql_text(p)} THEN {sql_text(v)}"
        for p, v in patterns.items()
    )
    return F.expr(f"CASE {cases} END")


def fill_null(column: ColumnLike, default: object) -> Column:
    """Replace nulls with ``default`` (a column or a literal)."""
    return F.ifnull(as_column(column), F.lit(default))
