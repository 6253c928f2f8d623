"""Staging of a cleaned and validated copy of the snapshot."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from giftferry.functions.columns import quoted, union_all
from giftferry.operators.ranking import deduplicate_by_key
from giftferry.plans.giving.lines import pointer_targets
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources import storage
from giftferry.sources.buckets import BucketSpec, bucket_count
from giftferry.sources.folders import PART, StagedFolder
from giftferry.sources.schemas import TABLES, Table, get_string_columns
from giftferry.sources.snapshot import Snapshot, part_of

COUNT_COLUMNS = (
    "rows_read",
    "rows_trimmed",
    "rows_staged",
    "blank_values",
    "null_values",
)


def staged(db: Snapshot, table: Table) -> DataFrame:
    """Return the table trimmed and deduplicated. Only tables that can contain duplicates are shuffled."""
    return (
        deduplicate_by_key(db.table(table.name), table.key)
        if table.has_copies
        else db.table(table.name)
    )


def _count(table: Table, rows: DataFrame, **counts: str) -> DataFrame:
    return rows.selectExpr(
        f"'{table.name}' AS table_name",
        *(f"{counts.get(name, '0L')} AS {name}" for name in COUNT_COLUMNS),
    )


def staging_counts(table: Table, raw_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return one row of counts for the raw input and one for the staged output. They sum to the table's summary row."""
    string_columns = [quoted(name) for name in get_string_columns(table.schema)]
    is_padded = " OR ".join(
        ["false", *(f"{column} <> trim({column})" for column in string_columns)]
    )
    blank_count = " + ".join(
        ["0", *(f"int({column} <=> '')" for column in string_columns)]
    )
    null_count = " + ".join(
        f"int({quoted(name)} IS NULL)" for name in table.schema.names
    )
    raw_counts_df = _count(
        table, raw_df, rows_read="count(*)", rows_trimmed=f"count_if({is_padded})"
    )
    count_exprs = {
        "blank_values": f"coalesce(sum({blank_count}), 0)",
        "null_values": f"coalesce(sum({null_count}), 0)",
    }
    return raw_counts_df.union(
        _count(table, staged_df, rows_staged="count(*)", **count_exprs)
    )


def _write_copy(db: Snapshot, table: Table, folder: str) -> BucketSpec | None:
    df = staged(db, table)
    path = storage.join_path(folder, f"{table.name}.parquet")
    if table.split_by:
        df = df.selectExpr("*", f"{part_of(table.split_by)} AS {PART}")
    if not table.bucket_by:
        storage.write_table(df, path, [PART] if table.split_by else None)
        return None
    bucket_spec = BucketSpec(
        table.bucket_by, bucket_count(db.spark, db.source.size(table.name)), PART
    )
    bucket_spec.write(df, path)
    return bucket_spec


def write_staged_copy(job: Job, table_names: Iterable[str] = TABLES) -> str:
    """Validate the given input tables, write their staged copy to the job's folder, and return its path."""
    job.validate_inputs(table_names)
    folder = job.path("snapshot")
    futures = {
        name: job.in_background(_write_copy, job.db, TABLES[name], folder)
        for name in table_names
    }
    StagedFolder.mark(
        job.spark,
        folder,
        {name: future.result() for name, future in futures.items() if future.result()},
    )
    return folder


def legacy_snapshot_staging(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Validate every input against its declared schema, and write a trimmed, deduplicated copy.

    The copies are written to ``snapshot``, which any job can use as its source. That job then skips trimming and reads
    only the partitions for the ledger types, name types, relation roles and unioned source tables it needs. The ledger
    is bucketed and sorted by ``giftkey`` to avoid reshuffling it when joining a line to its parent or header.
    """
    with Job("legacy_snapshot_staging", spark, source_dir, options) as job:
        staged_db = Snapshot(spark, write_staged_copy(job))
        counts_df = union_all(
            staging_counts(table, job.db.raw(name), staged_db.raw(name))
            for name, table in TABLES.items()
        )
        return job.result(
            counts_df.groupBy("table_name")
            .sum(*COUNT_COLUMNS)
            .toDF("table_name", *COUNT_COLUMNS)
        )


def ledger_pointer_audit(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Count the referenced line types and dangling references for each foreign key into the ledger.

    This reveals payments on non-pledge lines and splits with mixed types before they are loaded incorrectly. Unless the
    source is already staged, the ledger is bucketed first, and that copy is kept in ``snapshot`` for inspection.
    """
    with Job("ledger_pointer_audit", spark, source_dir, options) as job:
        db = (
            job.db
            if job.db.is_staged
            else Snapshot(spark, write_staged_copy(job, ("gifts", "payments")))
        )
        return job.result(pointer_targets(db))
