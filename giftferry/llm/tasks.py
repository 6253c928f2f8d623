"""Spark utilities shared by the operators: staging tables, broadcasts and distributed sums of large vectors."""

from __future__ import annotations

import functools
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import as_column
from giftferry.sources.storage import new_scratch_path

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# By default, Parquet first checks a row group's size after 100 rows, which is too late for multi-megabyte rows.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
_VECTOR_CHUNK = 1 << 16


def text_or_empty(column: str) -> Column:
    """Cast the column to string and alias it as ``text``, replacing nulls with the empty string."""
    return F.coalesce(as_column(column).cast("string"), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(
        as_column(id_column).cast("long").alias("id"), text_or_empty(text_column)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as an action finishes, instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, "false")


def stage(
    df: DataFrame, path: str | None = None, large_rows: bool = False
) -> DataFrame:
    """Materialize ``df`` as a new Parquet table, by default in the shared scratch directory, and read it back.

    The result has no lineage and survives executor loss, so upstream shuffle files are deleted immediately.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    # Arrow's memory pool retains freed memory from collected tables, which accumulates over a long session.
    pa.default_memory_pool().release_unused()
    with _eager_shuffle_cleanup(spark):
        df.write.options(
            compression="zstd", **(_LARGE_ROW_PARQUET_OPTIONS if large_rows else {})
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class _PickleByValue:
    """Pickles a value together with its class definitions, which a plain broadcast would try to import."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        # Serialize array buffers out of band to avoid a second copy on the driver and the workers.
        buffers = []
        payload = cloudpickle.dumps(self._value, buffer_callback=buffers.append)
        return functools.partial(pickle.loads, buffers=buffers), (payload,)


def broadcast_value(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size, sending it to each Python worker once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def sum_over_partitions(
    df: DataFrame, map_fn: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``map_fn`` to each partition and sum the resulting arrays of the given ``shape``.

    Tasks emit their non-zero entries in chunks, which are reduced in parallel, so the driver collects only one
    array's worth of data regardless of the number of tasks.
    """
    schema = "chunk long, places binary, values binary"

    def to_sparse_batch(chunk_id: int, vector: np.ndarray) -> pa.RecordBatch:
        indices = np.flatnonzero(vector).astype(np.uint16)
        values = vector[indices].astype(np.float64)
        return pa.record_batch(
            {
                "chunk": [chunk_id],
                "places": [indices.tobytes()],
                "values": [values.tobytes()],
            }
        )

    def sum_by_chunk(batches: Batches) -> dict[int, np.ndarray]:
        sums = defaultdict(lambda: np.zeros(_VECTOR_CHUNK))
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["chunk"]][
                    np.frombuffer(row["places"], np.uint16)
                ] += np.frombuffer(row["values"])
        return sums

    def emit_chunks(batches: Batches) -> Batches:
        vector = map_fn(batches).ravel()
        chunks = enumerate(
            np.split(vector, range(_VECTOR_CHUNK, len(vector), _VECTOR_CHUNK))
        )
        return (
            to_sparse_batch(chunk_id, chunk)
            for chunk_id, chunk in chunks
            if chunk.any()
        )

    def reduce_chunks(batches: Batches) -> Batches:
        return (
            to_sparse_batch(chunk_id, vector)
            for chunk_id, vector in sum_by_chunk(batches).items()
        )

    chunk_sums = stage(
        df.mapInArrow(emit_chunks, schema)
        .repartition("chunk")
        .mapInArrow(reduce_chunks, schema)
    )
    total = np.zeros(shape)
    for chunk_id, vector in sum_by_chunk(chunk_sums.toArrow().to_batches()).items():
        chunk = total.reshape(-1)[
            chunk_id * _VECTOR_CHUNK : (chunk_id + 1) * _VECTOR_CHUNK
        ]
        chunk[:] = vector[: len(chunk)]
    return total
