"""Inclusion dependency discovery: infer foreign keys from column values alone.

Testing every column pair would take one join per pair. Instead, all columns go into one inverted index from value to
column, and a single self-join finds every pair that shares a value. Values are pre-aggregated before the shuffle, so a
frequent value costs one row per column and table chunk, and the join's work per value is bounded by the number of
columns rather than rows. Task count grows with table size, while task size stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftferry.functions.columns import quoted, sql_text, union_all
from giftferry.operators.profile import Tables
from giftferry.operators.ranking import shuffle_partitions

COLUMN = ["table_name", "column_name"]
KEY_TYPES = ("string", "bigint")
# Longer values, which are mostly comments, are indexed by their SHA-256 digest.
MAX_UNHASHED_LENGTH = 64
# Approximate amount of input that a task buffers and aggregates at a time.
CHUNK_BYTES = 16 << 20
# Target task sizes: table cells when building the index, and index entries when processing it.
CELLS_PER_TASK = 4_000_000
ENTRIES_PER_TASK = 1_000_000


def index_value_sql(text: str) -> str:
    """Return SQL for the indexed form of ``text``. Digests are longer than any unhashed value, to avoid collisions."""
    return (
        f"if(length({text}) > {MAX_UNHASHED_LENGTH}, '#' || sha2({text}, 256), {text})"
    )


def _repartition_by_keys(
    df: DataFrame, keys: Sequence[str], min_partitions: int
) -> DataFrame:
    """Repartition by ``keys`` into at least ``min_partitions``. The explicit count stops Spark from coalescing them."""
    parallelism = min(
        shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(max(min_partitions, parallelism), *keys)


def _count_values_per_chunk(
    df: DataFrame, columns: Mapping[int, str], split_by: str | None
) -> DataFrame:
    """Return the ``row_count`` of each ``text`` per ``row_kind`` and column ``number``, for each chunk of ``df``.

    Spark's built-in partial aggregation would hold every distinct cell of a task's entire input at once.
    """
    chunk_bytes = CHUNK_BYTES

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer, size = [first_batch], first_batch.nbytes
            while size < chunk_bytes and (batch := next(batches, None)) is not None:
                buffer.append(batch)
                size += batch.nbytes
            row_kinds, *value_arrays = pa.Table.from_batches(buffer).columns
            for col_id, values in zip(columns, value_arrays):
                cells = pa.table({"row_kind": row_kinds, "text": values})
                grouped = cells.group_by(
                    cells.column_names, use_threads=False
                ).aggregate([([], "count_all")])
                counts = grouped.select(cells.column_names).append_column(
                    "row_count", grouped["count_all"]
                )
                yield from counts.append_column(
                    "number", pa.repeat(col_id, len(grouped))
                ).to_batches()

    kind = f"string({quoted(split_by) if split_by else 'NULL'}) AS row_kind"
    string_df = df.selectExpr(
        kind,
        *(
            f"string({quoted(name)}) AS text_{col_id}"
            for col_id, name in columns.items()
        ),
    )
    return string_df.mapInArrow(
        count_values, "row_kind string, text string, row_count long, number long"
    )


def value_index(
    tables: Tables,
    types: Sequence[str] = KEY_TYPES,
    split_by: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build an index with the ``row_count`` of each non-null, non-empty ``value`` per column of the given ``types``.

    ``split_by`` maps a table to a discriminator column. If given, counts are also grouped by ``row_kind``: the value
    of that column, or null for tables that are not listed.
    """
    catalog = [
        (name, column, dtype)
        for name, df in tables.items()
        for column, dtype in df.dtypes
        if dtype in types
    ]
    counts, sizes = [], []
    for name, df in tables.items():
        if columns := {
            col_id: column
            for col_id, (table, column, _) in enumerate(catalog)
            if table == name
        }:
            counts.append(
                _count_values_per_chunk(df, columns, (split_by or {}).get(name))
            )
            sizes.append(df.selectExpr(f"count(*) * {len(columns)} AS cells"))
    num_tasks = (
        sum(size.cells for size in union_all(sizes).collect()) // CELLS_PER_TASK + 1
    )
    non_empty = (
        union_all(counts)
        .filter("text <> ''")
        .withColumn("value", F.expr(index_value_sql("text")))
    )
    split_cols = ["row_kind"] if split_by else []
    keys = ["number", *split_cols, "value"]
    totals = (
        _repartition_by_keys(non_empty, keys, num_tasks)
        .groupBy(*keys)
        .agg(F.sum("row_count").alias("row_count"))
    )
    table_expr, *column_exprs = (
        f"array({', '.join(map(sql_text, labels))})[int(number)] AS {name}"
        for name, labels in zip([*COLUMN, "data_type"], zip(*catalog))
    )
    return totals.selectExpr(
        table_expr, *split_cols, *column_exprs, "value", "row_count"
    )


def merge_split_index(split_index: DataFrame) -> DataFrame:
    """Roll up a materialized ``value_index`` that is split by ``row_kind`` into whole-column counts."""
    keys = [*COLUMN, "data_type", "value"]
    num_tasks = split_index.count() // ENTRIES_PER_TASK + 1
    return (
        _repartition_by_keys(split_index, keys, num_tasks)
        .groupBy(*keys)
        .agg(F.sum("row_count").alias("row_count"))
    )


def inclusion_coverage(
    children: DataFrame,
    parents: DataFrame,
    declared: DataFrame | None = None,
    min_percent: int = 90,
) -> DataFrame:
    """Measure each column's coverage by every parent that it shares a value with or is ``declared`` to reference.

    Args:
        children: A subset of a materialized ``value_index``. If it is split, each ``row_kind`` is scored separately.
        parents: One row per parent, ``data_type`` and ``value``, with any columns that identify the parent.
        declared: Declared foreign keys, as the columns that identify the child and those that identify the parent.
        min_percent: A parent ``is_candidate`` if it covers this percentage of the column's rows or distinct values.
            Either is enough, since one frequent sentinel lowers row coverage and many rare typos lower value coverage.

    Returns the column's ``row_count`` and ``value_count``, the exact ``matched_rows`` and ``matched_values``,
    ``is_candidate``, ``is_best`` for the candidates that match the most rows, and ``is_declared``.
    """
    child_key = [
        name
        for name in children.columns
        if name not in ("data_type", "value", "row_count")
    ]
    pair_key = [
        *child_key,
        *(name for name in parents.columns if name not in ("data_type", "value")),
    ]
    keys = ["data_type", "value"]
    num_tasks = (children.count() + parents.count()) // ENTRIES_PER_TASK + 1
    joined = _repartition_by_keys(children, keys, num_tasks).join(
        _repartition_by_keys(parents, keys, num_tasks).hint("shuffle_hash"), keys
    )
    pair_dfs = [
        joined.select(*pair_key, "row_count", F.lit(False).alias("is_declared"))
    ]
    if declared is not None:
        pair_dfs.append(declared.select(*pair_key, F.lit(True).alias("is_declared")))
    matches = (
        union_all(pair_dfs, fill_missing=True)
        .groupBy(*pair_key)
        .agg(
            F.sum("row_count").alias("matched_rows"),
            F.count("row_count").alias("matched_values"),
            F.bool_or("is_declared").alias("is_declared"),
        )
    )
    totals = children.groupBy(*child_key).agg(
        F.sum("row_count").alias("row_count"), F.count("*").alias("value_count")
    )
    counts = ["row_count", "value_count", "matched_rows", "matched_values"]
    is_candidate = F.expr(
        f"matched_rows > 0 AND (100 * matched_rows >= {min_percent} * row_count"
        f" OR 100 * matched_values >= {min_percent} * value_count)"
    )
    max_matched = F.max(F.when(is_candidate, F.col("matched_rows"))).over(
        Window.partitionBy(*child_key)
    )
    flags = is_candidate.alias("is_candidate"), (
        is_candidate & (F.col("matched_rows") == max_matched)
    ).alias("is_best")
    return (
        matches.join(totals, child_key, "left")
        .fillna(0, counts)
        .select(*pair_key, *counts, *flags, "is_declared")
    )
