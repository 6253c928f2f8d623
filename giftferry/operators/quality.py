"""Data quality checks for load tables, and tracking of rejected rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftferry.functions.columns import (
    ColumnNames,
    as_name_list,
    case_when,
    project,
    quoted,
    sql_text,
)
from giftferry.functions.money import GRAND_TOTAL_TYPE
from giftferry.operators.lookups import lookup
from giftferry.operators.reshape import melt_text

# Maximum number of invalid rows shown in an error message.
SAMPLE_SIZE = 5


class DataQualityError(ValueError):
    """Raised when a table violates a constraint that a load relies on."""


def add_reject_reason(df: DataFrame, **reject_rules: Column) -> DataFrame:
    """Add ``reason``: the name of the first matching reject rule, or null. An existing reason is preserved."""
    reason = case_when((condition, name) for name, condition in reject_rules.items())
    return df.withColumn(
        "reason", F.coalesce("reason", reason) if "reason" in df.columns else reason
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows without a reject ``reason``. This is the complement of ``rejected``."""
    return df.filter("reason IS NULL").drop("reason")


def rejected(df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns and the ``reason`` for each rejected row."""
    return project(df.filter("reason IS NOT NULL"), *columns, "reason")


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with sample rows if ``violations`` is not empty."""
    sample = violations.take(SAMPLE_SIZE)
    if sample:
        raise DataQualityError(
            f"{message}, for example {[row.asDict() for row in sample]}"
        )


def _key_counts(df: DataFrame, key: ColumnNames) -> DataFrame:
    return df.groupBy(*as_name_list(key)).agg(F.expr("count(*) AS row_count"))


def duplicate_keys(df: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return _key_counts(df, key).filter("row_count > 1")


def find_duplicate_rows(df: DataFrame, match_cols: ColumnNames, key: str) -> DataFrame:
    """Return rows that duplicate one with a lower ``key`` on ``match_cols``, adding ``first_<key>`` and ``copies``."""
    first_key = f"first_{key}"
    groups = df.groupBy(*as_name_list(match_cols)).agg(
        F.min(key).alias(first_key), F.count("*").alias("copies")
    )
    return lookup(df, groups.filter("copies > 1"), match_cols, "inner").filter(
        F.col(key) != F.col(first_key)
    )


def key_violations(df: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the keys that are duplicated or contain a null, with their ``row_count``."""
    has_null = " OR ".join(f"{quoted(name)} IS NULL" for name in as_name_list(key))
    return _key_counts(df, key).filter(f"row_count > 1 OR {has_null}")


def require_primary_key(df: DataFrame, key: ColumnNames) -> None:
    """Raise ``DataQualityError`` with sample violations if any key is null or duplicated."""
    require_empty(
        key_violations(df, key), f"{', '.join(as_name_list(key))} is null or repeated"
    )


def count_keys(df: DataFrame, key: ColumnNames) -> int:
    """Return the row count while enforcing ``require_primary_key``. A valid table is scanned only once."""
    row_count, key_count = df.agg(
        F.count("*"), F.count_distinct(*as_name_list(key))
    ).first()
    if row_count != key_count:
        require_primary_key(df, key)
    return row_count


def find_multiple_primaries(
    df: DataFrame, parent_key: ColumnNames, condition: str = "is_primary"
) -> DataFrame:
    """Return the parent keys with more than one row that satisfies ``condition``."""
    return duplicate_keys(df.filter(condition), parent_key)


def picklist_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value in ``columns``, returning ``field_name``, ``field_value`` and ``row_count``."""
    return _key_counts(
        melt_text(df, columns, "field_name", "field_value"),
        ["field_name", "field_value"],
    )


def max_lengths(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the maximum string length in each of ``columns``, as ``field_name`` and ``max_length``."""
    structs = (
        f"struct({sql_text(c)} AS field_name, max(length({quoted(c)})) AS max_length)"
        for c in columns
    )
    return df.selectExpr(f"inline(array({', '.join(structs)}))")


def reconcile_totals(
    lines: DataFrame, key: str, line_key: str, amount: str, total: str, **flags: Column
) -> DataFrame:
    """Reconcile each ``total`` reported on a ``key``'s lines against the sum of all that key's line amounts.

    Returns one row per key and distinct ``total``, with ``first_<line_key>`` (the lowest line that reports it),
    ``line_count``, ``line_sum``, ``difference`` and, for each of ``flags``, whether it is true for any line of the key.
    """
    first_line_key = f"first_{line_key}"
    reported_totals = lines.groupBy(key, total).agg(
        F.min(line_key).alias(first_line_key)
    )
    line_sums = lines.groupBy(key).agg(
        F.count("*").alias("line_count"),
        F.sum(amount).alias("line_sum"),
        *(F.bool_or(condition).alias(name) for name, condition in flags.items()),
    )
    return project(
        lookup(reported_totals, line_sums, key, "inner"),
        first_line_key,
        key,
        total,
        "line_count",
        line_sum=F.col("line_sum").cast(GRAND_TOTAL_TYPE),
        difference=(F.col(total) - F.col("line_sum")).cast(GRAND_TOTAL_TYPE),
        **{name: name for name in flags},
    )


def triage_errors(
    errors: DataFrame, error: str, key: str, fields: Sequence[str]
) -> DataFrame:
    """Count the values of ``fields`` per error class: the error message up to and including its first colon.

    Returns ``error_class``, ``field_name``, ``field_value``, ``attempt_count`` and ``key_count`` (distinct keys).
    """
    classified = errors.selectExpr(
        "*", f"left({quoted(error)}, instr({quoted(error)}, ':')) AS error_class"
    )
    unpivoted = melt_text(
        classified, fields, "field_name", "field_value", keep=["error_class", key]
    )
    return unpivoted.groupBy("error_class", "field_name", "field_value").agg(
        F.count("*").alias("attempt_count"), F.count_distinct(key).alias("key_count")
    )


def unloaded_rows(load_df: DataFrame) -> DataFrame:
    """Return the load table rows that were not assigned an id by the target, ordered by error."""
    return load_df.filter("id IS NULL").orderBy("error", "external_id")
