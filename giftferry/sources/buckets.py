"""Parquet tables bucketed and sorted by a join key to avoid shuffles.

Spark stores bucketing metadata in the catalog, not in the data files. ``BucketSpec`` holds the metadata needed to
re-register the files as an external table in any session.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from giftferry.functions.columns import quoted, sql_text
from giftferry.sources import storage

BUCKET_BYTES = 128 << 20
# Spark's upper limit on the number of buckets.
MAX_BUCKETS = 100_000

_catalog_lock = threading.Lock()


def bucket_count(spark: SparkSession, table_bytes: int | None) -> int:
    """Return a bucket count that gives task-sized buckets and uses all cores.

    Falls back to the number of shuffle partitions if the table size is unknown.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_buckets = (
        shuffle_partitions if table_bytes is None else -(-table_bytes // BUCKET_BYTES)
    )
    return min(
        max(
            required_buckets,
            min(shuffle_partitions, spark.sparkContext.defaultParallelism),
        ),
        MAX_BUCKETS,
    )


@cache
def _register_table(spark: SparkSession, name: str, definition: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {definition}")
    spark.catalog.recoverPartitions(name)


@dataclass(frozen=True)
class BucketSpec:
    """Layout of a table with ``count`` buckets on ``key`` per ``partition``. ``token`` uniquely identifies a write."""

    key: str
    count: int
    partition: str
    token: str = field(default_factory=lambda: uuid.uuid4().hex)

    def _name(self, location: str) -> str:
        return f"giftferry_buckets_{hashlib.sha256(f'{self.token} {location}'.encode()).hexdigest()[:32]}"

    def write(self, df: DataFrame, path: str) -> None:
        """Write a new table at ``path``. Each bucket is written by one task, as one file per partition directory."""
        location = storage.qualify_path(df.sparkSession, path)
        writer = (
            df.repartition(self.count, self.key)
            .write.bucketBy(self.count, self.key)
            .sortBy(self.key)
        )
        writer = writer.option("compression", storage.COMPRESSION)
        writer.saveAsTable(
            self._name(location), "parquet", partitionBy=self.partition, path=location
        )

    def read(self, spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
        """Register and read the bucketed table at ``path`` using the given DDL schema."""
        location = storage.qualify_path(spark, path)
        key = quoted(self.key)
        definition = (
            f"({schema_ddl}) USING parquet PARTITIONED BY ({quoted(self.partition)})"
            f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.count} BUCKETS LOCATION {sql_text(location)}"
        )
        with _catalog_lock:
            _register_table(spark, self._name(location), definition)
        return spark.table(self._name(location))
