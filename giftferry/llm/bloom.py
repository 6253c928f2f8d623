"""A blocked Bloom filter over 64-bit hashes (Putze, Sanders and Singler, 2007).

Each key sets one bit in each of the eight words of a single 64-byte block, so a probe reads one cache line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftferry.llm.tasks import Batches, broadcast_value
from giftferry.llm.words import hash_sequence

BLOCK_WORDS = 8
BLOCK_BYTES = BLOCK_WORDS * 8


def _places(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and per-word bit masks for each hash."""
    bits = hash_sequence(hashes >> 32, hashes, bits=6 * BLOCK_WORDS)[:, None]
    shifts = np.arange(0, 6 * BLOCK_WORDS, 6, dtype=np.uint64)
    return hashes % n_blocks, (np.uint64(1) << (bits >> shifts & np.uint64(63))).view(
        np.int64
    )


@dataclass(frozen=True)
class BloomFilter:
    blocks: np.ndarray

    @classmethod
    def build(cls, hashes: DataFrame, bits_per_key: int, max_bytes: int) -> BloomFilter:
        """Build a filter from a materialized single-column DataFrame of hashes.

        Bit masks are aggregated in Spark, and only the blocks are collected to the driver. The size is capped at
        ``max_bytes``: beyond that, more keys raise the false positive rate but never cause false negatives.
        """
        n_blocks = max(
            min(hashes.count() * bits_per_key // 8, max_bytes) // BLOCK_BYTES, 1
        )
        word_columns = [f"word{i}" for i in range(BLOCK_WORDS)]

        def compute_masks(batches: Batches) -> Batches:
            for batch in batches:
                block_indices, masks = _places(batch[0].to_numpy(), n_blocks)
                yield pa.record_batch(
                    [block_indices, *masks.T], ["block", *word_columns]
                )

        masks_df = hashes.mapInArrow(
            compute_masks,
            ", ".join(f"{name} long" for name in ("block", *word_columns)),
        )
        blocks = np.zeros((n_blocks, BLOCK_WORDS), np.int64)
        for batch in (
            masks_df.groupBy("block")
            .agg(*map(F.bit_or, word_columns))
            .toArrow()
            .to_batches()
        ):
            blocks[batch[0].to_numpy()] = np.column_stack(batch.columns[1:])
        return cls(blocks)

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        block_indices, masks = _places(hashes, len(self.blocks))
        return (self.blocks[block_indices] & masks).all(axis=1)

    def filter(self, df: DataFrame, hashes: Column) -> DataFrame:
        """Return the rows of ``df`` whose hash might be in the filter."""
        filter_bc = broadcast_value(df.sparkSession, self)

        @F.arrow_udf("boolean")
        def might_contain_udf(batch: pa.Array) -> pa.Array:
            return pa.array(filter_bc.value.might_contain(batch.to_numpy()))

        return df.filter(might_contain_udf(hashes))
