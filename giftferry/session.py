"""SparkSession setup for the CLI and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when no build-side partition exceeds this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # The jobs build thousands of column expressions; recording a call site for each one slows planning down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs also generate many classes. A shared class loader and a larger codegen cache avoid recompiling them.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Cluster size and shuffle partitions are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("giftferry").config(
        map={**SESSION_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


class Background:
    """Runs independent Spark actions concurrently in a thread pool.

    Exiting the ``with`` block waits for all actions and raises the first failure.
    """

    def __init__(self, spark: SparkSession, width: int = 8):
        self._spark = spark
        self._pool = ThreadPoolExecutor(width)
        self._started: list[Future] = []

    def submit(self, action: Callable[..., T], *args) -> Future[T]:
        """Submit ``action`` to the thread pool, inheriting the caller's job group and scheduler pool."""
        future = self._pool.submit(
            inheritable_thread_target(self._spark)(action), *args
        )
        self._started.append(future)
        return future

    def __enter__(self) -> Background:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._pool.shutdown(wait=True, cancel_futures=error is not None)
        if error is None:
            for future in self._started:
                future.result()
