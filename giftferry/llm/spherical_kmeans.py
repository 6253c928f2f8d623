"""Distributed spherical k-means, which clusters vectors into cells by cosine similarity.

The functions take a staged table with a ``vector`` column and a ``draw`` column, uniform between 0 and 1, for sampling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftferry.llm.tasks import Batches, broadcast_value, stage, sum_over_partitions

# Maximum number of matrix product entries that a task holds in memory at once.
MAX_CHUNK_ENTRIES = 1 << 21
# Maximum number of values across all centroids, since they are broadcast to every task.
MAX_CENTROID_VALUES = 1 << 23


def read_vectors(
    column: pa.Array | pa.ChunkedArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of the valid vectors in a list column, and a validity mask over the column's rows.

    A vector is invalid if it is null, is zero, or contains a null or non-finite value. Short vectors are zero-padded.
    Each is scaled by a power of two, which adds no rounding error, so that squaring neither overflows nor underflows.
    """
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    matrix = np.zeros((len(column), dim))
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(column).to_numpy(
        zero_copy_only=False
    )
    max_abs = np.abs(matrix).max(axis=1, initial=0)
    is_valid = np.isfinite(max_abs) & (max_abs > 0)
    return (
        np.ldexp(matrix[is_valid], -np.frexp(max_abs[is_valid])[1][:, None]),
        is_valid,
    )


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Return row slices that split an ``n_rows`` by ``n_columns`` matrix product into chunks of bounded size."""
    chunk_rows = max(1, MAX_CHUNK_ENTRIES // max(n_columns, 1))
    return (slice(start, start + chunk_rows) for start in range(0, n_rows, chunk_rows))


def nearest_cells(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    cell_ids = np.zeros(len(unit_vectors), np.int64)
    for rows in row_chunks(len(unit_vectors), len(centroids)):
        cell_ids[rows] = (unit_vectors[rows] @ centroids.T).argmax(axis=1)
    return cell_ids


def sample_unit_vectors(
    vectors: DataFrame, n_vectors: int, dim: int, size: int
) -> np.ndarray:
    """Sample at most ``size`` vectors and L2-normalize them. The sample is independent of partitioning."""
    sample = (
        vectors.filter(F.col("draw") < (2 * size + 16) / max(n_vectors, 1))
        .orderBy("draw")
        .limit(size)
    )
    return l2_normalize(
        read_vectors(sample.toArrow().sort_by("draw")["vector"], dim)[0]
    )


def _deduplicate_centroids(centroids: np.ndarray, max_cosine: float) -> np.ndarray:
    is_dup = np.zeros(len(centroids), bool)
    for rows in row_chunks(len(centroids), len(centroids)):
        is_dup[rows] = np.tril(
            centroids[rows] @ centroids[: rows.stop].T >= max_cosine, rows.start - 1
        ).any(axis=1)
    return centroids[~is_dup]


def _cell_sums(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    centroids_bc = broadcast_value(sample.sparkSession, centroids)

    def sum_partition(batches: Batches) -> np.ndarray:
        sums = np.zeros(centroids_bc.value.shape)
        for batch in batches:
            unit_vectors = l2_normalize(read_vectors(batch["vector"], sums.shape[1])[0])
            np.add.at(
                sums, nearest_cells(unit_vectors, centroids_bc.value), unit_vectors
            )
        return sums

    total = sum_over_partitions(sample, sum_partition, centroids.shape)
    centroids_bc.unpersist()
    return total


def fit_centroids(
    vectors: DataFrame,
    n_vectors: int,
    dim: int,
    n_cells: int,
    max_cosine: float,
    per_cell: int,
    rounds: int,
) -> np.ndarray:
    """Fit between 1 and ``n_cells`` unit-length centroids on a sample of about ``per_cell`` vectors per cell.

    Centroids with a cosine similarity of at least ``max_cosine`` are deduplicated. Otherwise a large group of near
    duplicates would attract many centroids and straddle their cell boundaries. The result holds at most
    ``MAX_CENTROID_VALUES`` values.
    """
    n_cells = max(1, min(n_cells, MAX_CENTROID_VALUES // dim))
    sample = stage(
        vectors.filter(F.col("draw") < n_cells * per_cell / max(n_vectors, 1)).select(
            "draw", "vector"
        )
    )
    centroids = _deduplicate_centroids(
        sample_unit_vectors(sample, n_vectors, dim, n_cells), max_cosine
    )
    for _ in range(rounds):
        if len(centroids):
            sums = _cell_sums(sample, centroids)
            centroids = _deduplicate_centroids(
                l2_normalize(sums[np.linalg.norm(sums, axis=1) > 0]), max_cosine
            )
    return centroids if len(centroids) else np.eye(1, dim)
