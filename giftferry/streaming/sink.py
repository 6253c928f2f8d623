"""Exactly-once Parquet sinks and helpers for running a job's streaming queries."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from giftferry.functions.columns import ColumnNames, as_name_list
from giftferry.operators.ranking import first_per_group
from giftferry.plans.job import Job
from giftferry.sources import storage

# Number of batch directories merged in each compaction.
FAN_IN = 32

_MARKER_DIR = "_complete"

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# This format stores join state in one RocksDB instance per partition instead of four.
JOIN_STATE_FORMAT_CONFIG = {"spark.sql.streaming.join.stateFormatVersion": "3"}

# How often a downstream query polls for output while the upstream query processes its backlog.
TRIGGER_INTERVAL = "250 milliseconds"

_query_start_lock = threading.Lock()


class BatchLog:
    """An append-only table with one directory per micro-batch.

    Each batch attempt writes its own directory, then a commit marker in ``_complete``. Readers use one committed
    directory per batch, so interruptions lose no rows and replays add no duplicates. Every ``fan_in`` directories are
    compacted into one, recursively, so the number of directories read is logarithmic in the number of batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, fan_in: int = FAN_IN
    ):
        self._spark = spark
        self._folder = folder
        self._markers = storage.join_path(folder, _MARKER_DIR)
        self._schema = StructType([*schema, StructField("batch", LongType())])
        self._fan_in = fan_in

    def _spans(self) -> list[tuple[int, int, str]]:
        """Return sorted (first batch ID, last batch ID, name) tuples for the committed directories."""
        names = storage.list_names(self._spark, self._markers)
        return sorted((*map(int, name.split("-")[:2]), name) for name in names)

    def _store(
        self, df: DataFrame, first_batch_id: int, last_batch_id: int
    ) -> DataFrame:
        name = f"{first_batch_id}-{last_batch_id}-{uuid.uuid4().hex}"
        written_df = storage.write_table(df, storage.join_path(self._folder, name))
        storage.write_text(self._spark, storage.join_path(self._markers, name), "")
        return written_df

    def _combine(self, df: DataFrame) -> DataFrame:
        """Merge rows read from multiple directories. The default keeps every row."""
        return df

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch, run compaction if due, and return the batch's written rows."""
        written_df = self._store(
            df.withColumn("batch", F.lit(batch_id).cast("long")), batch_id, batch_id
        )
        span = 1
        while (batch_id + 1) % (span * self._fan_in) == 0:
            span *= self._fan_in
        if span > 1:
            self._store(
                self.read(batch_id + 1 - span, batch_id), batch_id + 1 - span, batch_id
            )
        return written_df.drop("batch")

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return max((last_batch_id for _, last_batch_id, _ in self._spans()), default=-1)

    def read(self, first_batch_id: int, last_batch_id: int) -> DataFrame:
        """Read an inclusive range of batches, with each row's batch ID in the ``batch`` column."""
        widest_spans = {
            start: (end, name)
            for start, end, name in self._spans()
            if end <= last_batch_id
        }
        paths = []
        while first_batch_id in widest_spans:
            end, name = widest_spans[first_batch_id]
            paths.append(storage.join_path(self._folder, name))
            first_batch_id = end + 1
        if not paths:
            return self._spark.range(0).select(
                [F.lit(None).cast(f.dataType).alias(f.name) for f in self._schema]
            )
        df = self._spark.read.schema(self._schema).parquet(*paths)
        return df if len(paths) == 1 else self._combine(df)


class KeyedTable(BatchLog):
    """A merge-on-read upsert table. Each batch stores only changed rows, and reads keep the latest row per key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: ColumnNames,
        fan_in: int = FAN_IN,
    ):
        super().__init__(spark, folder, schema, fan_in)
        self._key = as_name_list(key)

    def _combine(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self._key, [F.desc("batch")])

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write a batch's new and updated rows, tagging the key columns in the metadata for ``read_live_table``."""
        for key_column in self._key:
            updates_df = updates_df.withMetadata(key_column, {"is_key": True})
        self.write(updates_df, batch_id)

    def current(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.read(0, self.last_batch()).drop("batch")


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Default queries started in this block to the RocksDB state store, without overriding session settings.

    Each partition opens its own state stores, so local mode uses one shuffle partition per core instead of Spark's 200.
    """
    with _query_start_lock:
        defaults = (
            {}
            if spark.conf.get(STATE_STORE_PROVIDER_KEY, None)
            else {
                STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER,
                **JOIN_STATE_FORMAT_CONFIG,
            }
        )
        if spark.sparkContext.master.partition("[")[0] == "local":
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def get_stream_path(job: Job, *names: str) -> str:
    """Return a path in the job's stream directory, which is shared across runs so that each resumes from the last."""
    return storage.join_path(job.home, "stream", *names)


def read_live_table(
    spark: SparkSession, output_dir: str, job_name: str
) -> DataFrame | None:
    """Read a streaming job's result as of its last committed batch, even while the job is running.

    Returns None if no batch has been committed yet.
    """
    folder = storage.join_path(output_dir, job_name, "stream", "table")
    committed_dirs = storage.list_names(spark, storage.join_path(folder, _MARKER_DIR))
    if not committed_dirs:
        return None
    schema = (
        spark.read.parquet(storage.join_path(folder, committed_dirs[0]))
        .drop("batch")
        .schema
    )
    key = [column.name for column in schema if "is_key" in column.metadata]
    return KeyedTable(spark, folder, schema, key).current()


@contextmanager
def _run_query(
    job: Job, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> Iterator[StreamingQuery]:
    """Run a query from its checkpoint. Without an ``interval``, it processes the available data and terminates."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_state_store_defaults(job.spark):
        query = writer.trigger(**trigger).start(
            checkpointLocation=get_stream_path(job, checkpoint)
        )
    try:
        yield query
    finally:
        query.stop()


def _build_upsert_writer(
    job: Job, aggregated_df: DataFrame, key: ColumnNames
) -> tuple[DataStreamWriter, KeyedTable]:
    table = KeyedTable(
        job.spark, get_stream_path(job, "table"), aggregated_df.schema, key
    )
    return (
        aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        table,
    )


def run_streaming_aggregation(
    job: Job, aggregated_df: DataFrame, key: ColumnNames
) -> DataFrame:
    """Upsert a streaming aggregation into the sink table and return the final table as the job's result."""
    writer, table = _build_upsert_writer(job, aggregated_df, key)
    with _run_query(job, writer, "checkpoint", job.options.poll_interval) as query:
        query.awaitTermination()
    return job.result(table.current())


def run_streaming_aggregation_via_log(
    job: Job,
    events: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    key: ColumnNames,
) -> tuple[DataFrame, DataFrame]:
    """Aggregate joined ``events`` into the sink table with ``aggregate_fn``. Return the full event log and the table.

    Stream-stream joins only support append mode, so one query logs the events exactly once and a second aggregates
    the log.
    """
    log_path = get_stream_path(job, "events")
    interval = job.options.poll_interval
    with ExitStack() as stack:
        log_writer = events.writeStream.format("parquet").option("path", log_path)
        log_query = stack.enter_context(
            _run_query(job, log_writer, "events_checkpoint", interval)
        )
        writer, table = _build_upsert_writer(
            job,
            aggregate_fn(job.spark.readStream.schema(events.schema).parquet(log_path)),
            key,
        )
        aggregation_query = stack.enter_context(
            _run_query(job, writer, "checkpoint", interval or TRIGGER_INTERVAL)
        )
        while aggregation_query.isActive and not log_query.awaitTermination(1):
            pass
        aggregation_query.processAllAvailable()
    return job.spark.read.schema(events.schema).parquet(log_path), table.current()
