"""Update and merge operators. Each returns new DataFrames without modifying its inputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from giftferry.functions.columns import (
    ColumnNames,
    as_column,
    as_name_list,
    case_when,
    fill_null,
    project,
)
from giftferry.operators.lookups import JoinKeys, lookup, possibly_matching
from giftferry.sources.storage import materialize

Merge = Callable[[Column, Column], Column]

CHANGES = ("insert", "update", "delete")
UNCHANGED = "unchanged"


def conform_to_schema(
    df: DataFrame,
    types: Mapping[str, str],
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Cast columns to ``types``, add any that are missing, and fill nulls from ``defaults``."""
    columns = {}
    for name, data_type in types.items():
        value = (F.col(name) if name in df.columns else F.lit(None)).cast(data_type)
        columns[name] = (
            fill_null(value, F.lit(defaults[name]).cast(data_type))
            if name in (defaults or {})
            else value
        )
    return df.withColumns(columns)


def update_where(df: DataFrame, condition: Column, **assignments: object) -> DataFrame:
    """Set columns to expressions or literals where ``condition`` is true. All assignments read the original row."""
    return df.withColumns(
        {
            name: F.when(condition, new).otherwise(F.col(name))
            for name, new in assignments.items()
        }
    )


def update_from(
    df: DataFrame, source: DataFrame, on: JoinKeys, only_null: bool = False
) -> DataFrame:
    """Overwrite same-named columns from the matching row of ``source``, which must be unique on the join key.

    With ``only_null``, existing non-null values are preserved.
    """
    source_keys = list(on.values()) if isinstance(on, Mapping) else as_name_list(on)
    update_cols = [name for name in source.columns if name not in source_keys]
    incoming = project(source, *source_keys, _new=F.struct(*update_cols))
    merged = {}
    for name in update_cols:
        old, new = F.col(name), F.col("_new")[name]
        merged[name] = (
            F.coalesce(old, new)
            if only_null
            else F.when(F.col("_new").isNull(), old).otherwise(new)
        )
    return lookup(df, incoming, on).withColumns(merged).drop("_new")


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: ColumnNames,
    on_match: Mapping[str, Merge],
) -> DataFrame:
    """Upsert ``source`` into ``target``. Both must be unique on ``key``.

    ``on_match`` maps a column to a function of its old and new values; other columns of a matched row are unchanged.
    Inserted rows take the source's values, with null for any missing columns. The result has the target's columns,
    ``action`` (insert, update, unchanged, or keep for rows absent from the source) and ``before``, a struct
    of the old values.
    """
    keys = as_name_list(key)
    value_cols = [name for name in target.columns if name not in keys]
    source_cols = [name for name in value_cols if name in source.columns]
    joined = project(target, *keys, before=F.struct(*value_cols)).join(
        project(source, *keys, _new=F.struct(*source_cols)), keys, "full_outer"
    )

    old, new = F.col("before"), F.col("_new")
    merged = {name: old[name] for name in value_cols}
    for name in source_cols:
        matched = (
            on_match[name](old[name], new[name]) if name in on_match else old[name]
        )
        merged[name] = (
            F.when(old.isNull(), new[name])
            .when(new.isNull(), old[name])
            .otherwise(matched)
        )
    unchanged = old.eqNullSafe(
        F.struct(*(value.alias(name) for name, value in merged.items()))
    )
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "keep")
        .when(unchanged, "unchanged")
        .otherwise("update")
    )
    return project(joined, *keys, **merged, action=action, before="before")


def prefilter_changed_rows(
    before: DataFrame, after: DataFrame, key: ColumnNames
) -> tuple[DataFrame, DataFrame]:
    """Drop most unchanged rows from two materialized tables to reduce the input to ``diff_rows``.

    Only hashes are shuffled. A key is dropped from both tables only if its two rows have the same 64-bit hash. Tables
    with nested columns are returned unfiltered, because the hash ignores the position of nulls in nested values.
    """
    if not all(isinstance(column.dataType, AtomicType) for column in after.schema):
        return before, after
    # Hashing skips nulls, so without the null flags a value that moved to the next column would look unchanged.
    hash_inputs = [
        expr
        for name in after.columns
        for expr in (as_column(name).isNull(), as_column(name))
    ]
    old, new = (
        df.withColumn("_key_hash", F.hash(*map(as_column, as_name_list(key))))
        for df in (before, after)
    )
    versions = old.withColumn("_side", F.lit(-1)).unionByName(
        new.withColumn("_side", F.lit(1))
    )
    net_counts = versions.groupBy("_key_hash", F.xxhash64(*hash_inputs)).agg(
        F.sum("_side").alias("_balance")
    )
    changed = materialize(net_counts.filter("_balance <> 0").select("_key_hash"))
    return tuple(
        possibly_matching(df, "_key_hash", changed, "_key_hash").drop("_key_hash")
        for df in (old, new)
    )


def diff_rows(before: DataFrame, after: DataFrame, key: ColumnNames) -> DataFrame:
    """Compute the row-level diff from ``before`` to ``after``, which must share columns and be unique on ``key``.

    Returns one row per key with the ``action``, the sorted, comma-separated ``changed_columns`` of an update, and the
    full new row as the struct ``after``. Comparisons are null-safe, and null differs from an empty string.
    """
    keys = as_name_list(key)
    old = F.col("before")
    new = F.col("after")
    joined = project(before, *keys, before=F.struct("*")).join(
        project(after, *keys, after=F.struct("*")), keys, "full"
    )
    names = F.concat_ws(
        ",",
        *(
            F.when(~old[name].eqNullSafe(new[name]), name)
            for name in sorted(after.columns)
        ),
    )
    changed = F.col("changed_columns")
    action = case_when(
        [(old.isNull(), "insert"), (new.isNull(), "delete"), (changed != "", "update")],
        UNCHANGED,
    )
    diff = joined.withColumn("changed_columns", names).withColumn("action", action)
    return project(
        diff,
        *keys,
        "action",
        changed_columns=F.when(F.col("action") == "update", changed),
        after="after",
    )
