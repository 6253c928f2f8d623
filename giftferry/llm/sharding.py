"""Range-partition records into shards of nearly equal byte size, using splitters from size-weighted key samples.

A key is a hash of the text followed by a hash of the id. This randomizes the record order, keeps records with
identical text (a *group*) adjacent, and still allows an oversized group to be split across shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftferry.functions.columns import as_column
from giftferry.llm.ragged import lengths_to_offsets
from giftferry.llm.tasks import stage, text_or_empty, unique_column_name
from giftferry.operators.ranking import shuffle_partitions

ID_BITS = 24
RANGES_PER_SHARD = 8
# Each range is sorted by a single task, so use enough ranges to limit each to about this size.
RANGE_BYTES = 256 << 20
# Minimum number of subranges when splitting an oversized range, and the number of keys sampled per subrange.
MIN_PIECES = 32
KEYS_PER_PIECE = 16


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings. A record's size is the UTF-8 length of its text (0 if null) plus ``record_overhead``.

    Shard sizes stay within a relative ``tolerance`` of the mean, unless a single record, or a group of up to
    ``max_group_share`` of a shard, spans a shard boundary: those are never split.
    """

    shards: int
    record_overhead: int = 8
    tolerance: float = 0.01
    max_group_share: float = 0.1
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if min(self.shards, self.record_overhead) < 1 or self.tolerance <= 0:
            raise ValueError(
                f"{self} needs a positive number of shards, overhead and tolerance"
            )

    @property
    def size(self) -> Column:
        return (
            F.octet_length(text_or_empty(self.text_column)).cast("long")
            + self.record_overhead
        )

    @property
    def key(self) -> Column:
        group_prefix = F.shiftleft(F.xxhash64(text_or_empty(self.text_column)), ID_BITS)
        return group_prefix.bitwiseOR(
            F.shiftrightunsigned(F.xxhash64(as_column(self.id_column)), 64 - ID_BITS)
        )


@dataclass(frozen=True)
class _KeyRangeStats:
    """Exact key bounds, byte sizes and row counts of the non-empty key ranges, in key order."""

    lowest: np.ndarray
    highest: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray

    @classmethod
    def measure(cls, records: DataFrame, splitters: np.ndarray) -> _KeyRangeStats:
        ranges = records.groupBy(
            _lookup_by_range(
                splitters, np.arange(len(splitters) + 1), F.col("key")
            ).alias("range")
        )
        stats = (
            ranges.agg(F.min("key"), F.max("key"), F.sum("size"), F.count("*"))
            .toArrow()
            .sort_by("range")
        )
        return cls(*(column.to_numpy() for column in stats.columns[1:]))

    def overfull(self, config: ShardingConfig, n_tasks: int) -> np.ndarray:
        """Flag splittable ranges that are too large for one task, or span a shard boundary and exceed the tolerance."""
        bounds = lengths_to_offsets(self.sizes) * (
            config.shards / max(self.sizes.sum(), 1)
        )
        shares = np.diff(bounds)
        overflows = (
            np.floor(bounds[:-1]) + 1 < np.minimum(bounds[1:], config.shards)
        ) & (shares > config.tolerance)
        groups, group_idx = np.unique(self.lowest >> ID_BITS, return_inverse=True)
        in_large_group = (
            np.bincount(group_idx, shares)[group_idx] > config.max_group_share
        )
        splittable = (groups[group_idx] < self.highest >> ID_BITS) | in_large_group & (
            self.lowest < self.highest
        )
        return splittable & (overflows | (shares > 2 * config.shards / n_tasks))


def _lookup_by_range(splitters: np.ndarray, values: np.ndarray, key: Column) -> Column:
    """Return ``values[r]`` for a key in range ``r``. Each splitter is the inclusive lower bound of a range."""

    @F.arrow_udf("long")
    def look_up(keys: pa.Array) -> pa.Array:
        return pa.array(
            values[splitters.searchsorted(keys.to_numpy(), "right")], pa.int64()
        )

    return look_up(key)


def _sample_splitters(
    records: DataFrame, ranges: _KeyRangeStats, n_splits: np.ndarray, seed: int
) -> np.ndarray:
    """Sample keys that split each range into about ``n_splits`` equal-sized subranges, skipping ranges where it is 0.

    Records are sampled with probability proportional to size, so the sample size scales with the number of subranges
    rather than the number of records.
    """
    strides = np.where(
        n_splits > 0,
        np.maximum(ranges.sizes // np.maximum(n_splits * KEYS_PER_PIECE, 1), 1),
        0,
    )
    with_stride = records.withColumn(
        "stride", _lookup_by_range(ranges.lowest[1:], strides, F.col("key"))
    )
    sampled_df = with_stride.filter(
        f"stride > 0 AND pmod(xxhash64(key, {seed}), greatest(stride, 1)) < size"
    )
    sample = (
        sampled_df.groupBy("key")
        .agg(F.sum(F.greatest("size", "stride")))
        .toArrow()
        .sort_by("key")
    )
    keys = sample[0].to_numpy()
    cum_weights = lengths_to_offsets(sample[1].to_numpy())

    splitters = [np.zeros(0, np.int64)]
    for low, high, count in zip(
        ranges.lowest[n_splits > 0],
        ranges.highest[n_splits > 0],
        n_splits[n_splits > 0],
    ):
        start = keys.searchsorted(low)
        stop = keys.searchsorted(high, "right")
        if start < stop:
            quantiles = np.linspace(
                cum_weights[start], cum_weights[stop], count, endpoint=False
            )[1:]
            # Split on both sides to isolate a skewed group. Only single-group ranges are split by id.
            shift = 0 if low >> ID_BITS == high >> ID_BITS else ID_BITS
            prefixes = keys[cum_weights.searchsorted(quantiles, "right") - 1] >> shift
            splitters += [prefixes << shift, (prefixes + 1) << shift]
    return np.concatenate(splitters)


def _plan_ranges(docs: DataFrame, config: ShardingConfig) -> _KeyRangeStats:
    """Start with one range and subdivide until none is oversized. Only keys and sizes are scanned more than once."""
    records = stage(docs.select(config.key.alias("key"), config.size.alias("size")))
    ranges = _KeyRangeStats.measure(records, np.zeros(0, np.int64))
    iteration = 0
    n_tasks = max(
        config.shards * RANGES_PER_SHARD,
        shuffle_partitions(docs),
        ranges.sizes.sum() // RANGE_BYTES,
    )
    while (oversized := ranges.overfull(config, n_tasks)).any():
        n_splits = (
            np.maximum(ranges.sizes / ranges.sizes.sum() * n_tasks, MIN_PIECES).astype(
                np.int64
            )
            * oversized
        )
        splitters = np.union1d(
            ranges.lowest[1:],
            _sample_splitters(records, ranges, n_splits, seed=iteration),
        )
        ranges = _KeyRangeStats.measure(records, splitters)
        iteration = iteration + 1
    return ranges


def assign_shards(docs: DataFrame, config: ShardingConfig) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (the record's zero-based position in its shard) using one shuffle.

    ``group_is_cut`` flags the records of an oversized group that was split across shards.
    Null and empty texts form one group. Rows with the same text and id share a key, so they go to the same shard
    with distinct slots. Records are never split, so very few or very large records can leave some shards empty.
    Empty input produces an empty result.
    """
    ranges = _plan_ranges(docs, config)
    midpoints = lengths_to_offsets(ranges.sizes)[:-1] + ranges.sizes / 2
    shard_ids = (midpoints * config.shards / max(ranges.sizes.sum(), 1)).astype(
        np.int64
    )
    row_offsets = lengths_to_offsets(ranges.rows)[:-1]
    slot_offsets = row_offsets - row_offsets[shard_ids.searchsorted(shard_ids)]
    next_groups = ranges.lowest[1:] >> ID_BITS
    split_groups = np.unique(
        next_groups[
            (next_groups == ranges.highest[:-1] >> ID_BITS) & (np.diff(shard_ids) > 0)
        ]
    )

    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "range")
    lookups = {
        range_col: np.arange(len(shard_ids)),
        "shard": shard_ids,
        "slot": slot_offsets,
    }
    keyed = docs.withColumns({key_col: config.key, "size": config.size})
    assigned = keyed.withColumns(
        {
            c: _lookup_by_range(ranges.lowest[1:], lookups[c], F.col(key_col))
            for c in lookups
        }
    )
    row_index = F.row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    is_split = F.shiftright(key_col, ID_BITS).isin(split_groups.tolist())
    output_cols = {
        "shard": F.col("shard").cast("int"),
        "slot": F.col("slot") + row_index,
        "group_is_cut": is_split,
    }
    return assigned.withColumns(output_cols).drop(key_col, range_col)


def write_shards(docs: DataFrame, config: ShardingConfig, path: str) -> None:
    """Write the records to a new Parquet table partitioned by ``shard``, with each file sorted by ``slot``."""
    assign_shards(docs, config).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
