"""Skew-resistant operators for selecting, flagging and numbering rows within groups.

Every ``order`` must end in a unique key, or the result would depend on the physical layout of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftferry.functions.columns import (
    ColumnLike,
    ColumnNames,
    as_name_list,
    fill_null,
    project,
)
from giftferry.operators.lookups import lookup, split_duplicate_candidates
from giftferry.sources.storage import materialize

# Groups with at most this many rows are never worth splitting across tasks.
HOT_GROUP_ROWS = 100_000


def first_per_group(
    df: DataFrame, by: ColumnNames, order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row of each group according to ``order``.

    Spark plans a rank that is immediately filtered to 1 as a group limit *before* the shuffle, so each task emits
    one row per group regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*as_name_list(by)).orderBy(*order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def deduplicate_by_key(df: DataFrame, key: ColumnNames) -> DataFrame:
    """Return one row per key, assuming rows with the same key are identical.

    Unlike ``distinct``, this compares only the key, so unused columns can still be pruned. Only a hash is shuffled
    for rows without duplicates, at the cost of scanning ``df`` three times.
    """
    duplicate_candidates, unique_rows = split_duplicate_candidates(df, key)
    return unique_rows.unionByName(
        first_per_group(duplicate_candidates, key, as_name_list(key))
    )


def flag_primary(
    df: DataFrame,
    key: str,
    by: ColumnNames,
    order: Sequence[ColumnLike],
    among: DataFrame | None = None,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Add ``is_primary``, true for the first row of each group. If ``among`` is given, only its rows are eligible.

    Primary rows are looked up by the unique row ``key``, so no group has to be shuffled to a single partition.

    If ``groups`` is given, it must be unique on ``by`` and is inner-joined to ``df``, adding its other columns. The
    same join carries the keys of the primary rows, so ``df`` is shuffled only once.
    """
    primary_rows = first_per_group(df if among is None else among, by, order)
    if groups is None:
        return df.withColumn("is_primary", F.col(key).isin(primary_rows.select(key)))
    groups_with_primary = groups.join(
        project(primary_rows, *as_name_list(by), _winner=key), as_name_list(by), "left"
    )
    is_primary = F.when(F.col(key).isNotNull(), F.col(key).eqNullSafe(F.col("_winner")))
    return (
        lookup(df, groups_with_primary, by, "inner")
        .withColumn("is_primary", is_primary)
        .drop("_winner")
    )


def canonical_codes(
    df: DataFrame, label_col: str, code_col: str, into: str
) -> DataFrame:
    """Add column ``into`` with the lowest code that shares the row's label. Rows with a null label are dropped."""
    return df.join(df.groupBy(label_col).agg(F.min(code_col).alias(into)), label_col)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def has_hot_group(df: DataFrame, by: ColumnNames, skew_threshold: int) -> bool:
    """Return whether any group's row count exceeds both ``skew_threshold`` and the average per shuffle partition."""
    group_sizes = df.groupBy(*as_name_list(by)).agg(F.expr("count(*) AS _rows"))
    max_rows, total_rows = group_sizes.selectExpr(
        "coalesce(max(_rows), 0)", "coalesce(sum(_rows), 0)"
    ).first()
    return max_rows > max(skew_threshold, total_rows / shuffle_partitions(df))


def assign_range_slices(
    df: DataFrame, by: ColumnNames, order: Sequence[ColumnLike]
) -> DataFrame:
    """Range-partition ``df`` by group and ``order`` into similarly sized slices, adding ``_group`` and ``_slice``.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    group_cols = as_name_list(by)
    partitioned = df.repartitionByRange(*group_cols, *order)
    return materialize(
        partitioned.withColumns(
            {"_group": F.struct(*group_cols), "_slice": F.spark_partition_id()}
        )
    )


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice ID for a window. Hash partitioning would assign several slices to the same task."""
    return sliced.repartitionById(shuffle_partitions(sliced), "_slice")


def add_group_row_number(
    df: DataFrame,
    by: ColumnNames,
    order: Sequence[ColumnLike],
    into: str,
    skew_threshold: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add column ``into`` with the 1-based row number within each group. Scans ``df`` twice, so materialize it first.

    If the data is skewed, rows are numbered per slice and offset by the group's row count in preceding slices.
    """
    if not has_hot_group(df, by, skew_threshold):
        return df.withColumn(
            into,
            F.row_number()
            .over(Window.partitionBy(*as_name_list(by)).orderBy(*order))
            .cast("long"),
        )

    sliced = assign_range_slices(df, by, order)
    preceding = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_sizes = sliced.groupBy("_group", "_slice").agg(F.expr("count(*) AS _rows"))
    # Only the first group in a slice can have preceding slices, so there is at most one offset per shuffle partition.
    offsets = project(
        slice_sizes, "_group", "_slice", _shift=F.sum("_rows").over(preceding)
    ).filter("_shift IS NOT NULL")
    slice_row_number = F.row_number().over(
        Window.partitionBy("_group", "_slice").orderBy(*order)
    )
    with_offsets = repartition_by_slice(sliced).join(
        F.broadcast(offsets), ["_group", "_slice"], "left"
    )
    return project(
        with_offsets, *df.columns, **{into: slice_row_number + fill_null("_shift", 0)}
    )


def assign_ordinals(df: DataFrame, order: Sequence[ColumnLike], into: str) -> DataFrame:
    """Add column ``into`` with the 1-based global row number, using a single range shuffle.

    Rows are numbered within each partition; only one summary row per partition is collected to compute the offsets.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    with_ids = materialize(partitioned.withColumns(id_columns))
    partition_stats = (
        with_ids.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    )

    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    rows_before = 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = rows_before + 1 - first_id
        rows_before += row_count
    row_number = F.expr(
        f"_id + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return project(with_ids, *df.columns, **{into: row_number})
