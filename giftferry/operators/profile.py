"""Schema-agnostic data profiling. Each metric scans a table once, regardless of its number of columns and codes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField

from giftferry.functions.columns import fill_null, project, quoted, sql_text, union_all
from giftferry.operators.reshape import melt_text

Tables = Mapping[str, DataFrame]

# 2^14 HyperLogLog registers estimate distinct counts with a standard error below one percent.
SKETCH_BITS = 14


def _is_text(column: StructField) -> bool:
    return isinstance(column.dataType, StringType)


def _aggregate_columns(
    tables: Tables,
    build_metrics: Callable[[StructField], str],
    include: Callable[[StructField], bool] = lambda column: True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per table, group and included column, with the named SQL aggregates from ``build_metrics``."""
    reports = []
    for name, df in tables.items():
        structs = [
            f"struct({sql_text(c.name)} AS column_name, {build_metrics(c)})"
            for c in df.schema
            if include(c)
        ]
        if structs:
            aggregated = df.groupBy(*by).agg(
                F.expr(f"array({', '.join(structs)}) AS _columns")
            )
            reports.append(
                aggregated.selectExpr(
                    f"{sql_text(name)} AS table_name", *by, "inline(_columns)"
                )
            )
    return union_all(reports)


def _data_type(column: StructField) -> str:
    return f"{sql_text(column.dataType.simpleString())} AS data_type"


def column_usage(tables: Tables) -> DataFrame:
    """Return a catalog of ``tables`` with each column's ``data_type`` and ``usage_count`` (non-null count)."""
    return _aggregate_columns(
        tables,
        lambda column: f"{_data_type(column)}, count({quoted(column.name)}) AS usage_count",
    )


def field_usage(tables: Tables, by: Sequence[str] = ()) -> DataFrame:
    """Return each column's ``data_type``, ``row_count`` and ``used_count`` per group. False counts as unused."""

    def build_metrics(column: StructField) -> str:
        count_fn = "count_if" if isinstance(column.dataType, BooleanType) else "count"
        return f"{_data_type(column)}, count(*) AS row_count, {count_fn}({quoted(column.name)}) AS used_count"

    return _aggregate_columns(tables, build_metrics, by=by)


def text_widths(tables: Tables, width: int) -> DataFrame:
    """Return each string column's ``max_length`` and ``over_<width>``, the count of values longer than ``width``."""

    def build_metrics(column: StructField) -> str:
        length = f"length({quoted(column.name)})"
        return (
            f"max({length}) AS max_length, count_if({length} > {width}) AS over_{width}"
        )

    return _aggregate_columns(tables, build_metrics, _is_text)


def text_cardinality(tables: Tables) -> DataFrame:
    """Return each string column's ``filled_count`` and fixed-memory ``distinct_estimate``.

    Nulls and empty strings are excluded.
    """

    def hash_string_columns(df: DataFrame) -> DataFrame:
        # Sketches run outside whole-stage codegen, where numbers cost half as much to process as strings.
        string_cols = [quoted(column.name) for column in df.schema if _is_text(column)]
        return df.selectExpr(
            *(f"if({col} <> '', xxhash64({col}), NULL) AS {col}" for col in string_cols)
        )

    def build_metrics(column: StructField) -> str:
        value = quoted(column.name)
        estimate = f"hll_sketch_estimate(hll_sketch_agg({value}, {SKETCH_BITS}))"
        return f"count({value}) AS filled_count, least({estimate}, count({value})) AS distinct_estimate"

    return _aggregate_columns(
        {name: hash_string_columns(df) for name, df in tables.items()}, build_metrics
    )


def value_counts(tables: Tables, columns: Mapping[str, Sequence[str]]) -> DataFrame:
    """Return the ``row_count`` of each non-null ``value`` (as a string) in the ``columns`` listed for each table."""
    unpivoted = [
        melt_text(tables[name], names, "column_name", "value").withColumn(
            "table_name", F.lit(name)
        )
        for name, names in columns.items()
        if names
    ]
    if not unpivoted:
        spark = next(iter(tables.values())).sparkSession
        unpivoted = [
            spark.range(0).selectExpr(
                "'' AS table_name", "'' AS column_name", "'' AS value"
            )
        ]
    return (
        union_all(unpivoted)
        .groupBy("table_name", "column_name", "value")
        .agg(F.expr("count(*) AS row_count"))
    )


def lookup_domains(coded_columns: DataFrame, codes: DataFrame) -> DataFrame:
    """Return every allowed code for each column, with the code's ``ordinal`` in its list.

    ``coded_columns`` has ``table_name``, ``column_name`` and ``lookup_list``; ``codes`` has ``lookup_list``,
    ``code`` and ``label``.
    """
    ordinal = F.row_number().over(Window.partitionBy("lookup_list").orderBy("code"))
    return coded_columns.join(codes.withColumn("ordinal", ordinal), "lookup_list")


def code_usage(domains: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``usage_count`` from ``value_counts`` to ``lookup_domains``, defaulting to 0 for unused codes."""
    usage = counts.withColumnsRenamed({"value": "code", "row_count": "usage_count"})
    joined = domains.join(usage, ["table_name", "column_name", "code"], "left")
    return project(joined, *domains.columns, usage_count=fill_null("usage_count", 0))
