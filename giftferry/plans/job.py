"""Shared job infrastructure: input access, run directories and output writing."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import Future
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import quoted
from giftferry.operators.changes import conform_to_schema
from giftferry.operators.quality import (
    duplicate_keys,
    require_empty,
    require_primary_key,
)
from giftferry.operators.totals import ControlTotals
from giftferry.plans.manifest import Manifest
from giftferry.session import Background
from giftferry.settings import RunOptions
from giftferry.sources import storage
from giftferry.sources.load_files import RESULT_COLUMNS, export_load
from giftferry.sources.schemas import TABLES, SchemaError
from giftferry.sources.snapshot import Plan, Snapshot

log = logging.getLogger(__name__)

T = TypeVar("T")


def with_result_columns(load: DataFrame) -> DataFrame:
    """Add empty ``id`` and ``error`` columns for the load results returned by the target."""
    return conform_to_schema(load, dict.fromkeys(RESULT_COLUMNS, "string"))


def current_table(spark: SparkSession, output_dir: str, job_name: str) -> DataFrame:
    """Read the main table from the latest completed run of ``job_name`` in ``output_dir``."""
    run_dir = Manifest(spark, output_dir).current(job_name)
    if run_dir is None or not storage.exists(
        spark, storage.join_path(run_dir, "table")
    ):
        raise SchemaError(f"{output_dir} holds no table of {job_name}")
    return spark.read.parquet(storage.join_path(run_dir, "table"))


class Job:
    """Context manager for a single job run. Each run writes a new directory under ``<output_dir>/<name>``::

        table/            the result, in Parquet
        csv/              the load file for the target
        rejects/          rejected rows, each with its reason
        reports/<name>/   data quality checks and review reports
        staging/<plan>/   intermediate tables shared by multiple outputs

    Load files, rejects and reports are written concurrently. The ``with`` block waits for all writes on exit, and
    only then does the run supersede the job's previous run (see ``Manifest``).
    """

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        source_dir: str | Mapping[str, str],
        options: RunOptions,
    ):
        self.name = name
        self.spark = spark
        self.options = options
        self.db = Snapshot(spark, source_dir, options)
        self._background = Background(spark)
        self._manifest = (
            Manifest(spark, options.output_dir) if options.output_dir else None
        )

    @cached_property
    def home(self) -> str:
        """The base directory for all runs of this job."""
        return storage.join_path(
            self.options.output_dir or storage.new_scratch_path(self.spark), self.name
        )

    @cached_property
    def folder(self) -> str:
        """The output directory for this run."""
        return self._manifest.start(self.name) if self._manifest else self.home

    def path(self, *parts: str) -> str:
        return storage.join_path(self.folder, *parts)

    def __enter__(self) -> Job:
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._background.__exit__(error_type, error, traceback)
        if self._manifest and error is None:
            self._manifest.complete(self.folder)

    def earlier_table(self) -> DataFrame | None:
        """Read the main table of the previous completed run, or return None if there is no such run."""
        run_dir = self._manifest and self._manifest.current(self.name)
        return (
            self.spark.read.parquet(storage.join_path(run_dir, "table"))
            if run_dir
            else None
        )

    def validate_inputs(self, table_names: Iterable[str] = TABLES) -> None:
        """Validate the given input tables against their declared schemas, raising on a mismatch."""
        for future in [
            self.in_background(self.db.validate, name) for name in table_names
        ]:
            future.result()

    def stage(
        self,
        *plans: Plan,
        totals: Mapping[Plan, ControlTotals] | None = None,
        unread: Collection[str] = (),
    ) -> None:
        """Materialize mutually independent shared plans, so that downstream plans read the staged tables.

        A plan's control ``totals`` are collected during the write. ``unread`` lists columns that no job output
        depends on. They are written as nulls, so that Spark can prune them as it would without staging.
        """
        futures = {}
        for plan in plans:
            if plan.__name__ not in self.options.prepared:
                df = (
                    totals[plan].watch(plan(self.db))
                    if plan in (totals or {})
                    else plan(self.db)
                )
                null_columns = {
                    name: F.lit(None).cast(data_type)
                    for name, data_type in df.dtypes
                    if name in unread
                }
                futures[plan.__name__] = self.write(
                    f"staging/{plan.__name__}", df.withColumns(null_columns)
                )
        self.db.plans.update(
            {name: future.result() for name, future in futures.items()}
        )

    def in_background(self, action: Callable[..., T], *args) -> Future[T]:
        """Submit a background action that must complete before the job exits."""
        return self._background.submit(action, *args)

    def write(self, subdir: str, df: DataFrame) -> Future[DataFrame]:
        """Write a table asynchronously to ``subdir`` in the run directory."""
        return self.in_background(storage.write_table, df, self.path(subdir))

    def write_table(self, df: DataFrame) -> DataFrame:
        """Write the job's main table and return the materialized DataFrame."""
        return storage.write_table(df, self.path("table"))

    def result(self, df: DataFrame) -> DataFrame:
        """Return the result of a job with no load file: materialized if ``output_dir`` is set, otherwise lazy."""
        return self.write_table(df) if self.options.output_dir else df

    def findings(self, df: DataFrame) -> DataFrame:
        """Return an audit result. In strict mode, raise with sample rows if it is not empty."""
        findings_df = self.result(df)
        if self.options.strict:
            require_empty(findings_df, f"{self.name} has findings")
        return findings_df

    def export(
        self, df: DataFrame, subdir: str = "csv", load: str | None = None
    ) -> Future[None]:
        """Write a load file asynchronously, adding the target's required fields for ``load`` (default: this job)."""
        settings = self.options.settings
        required_fields = settings.required_fields.get(load or self.name, {})
        export_df = df.selectExpr(
            "*",
            *(f"{value} AS {quoted(name)}" for name, value in required_fields.items()),
        )
        return self.in_background(
            export_load, export_df, self.path(subdir), settings.target_columns
        )

    def publish(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Write the load table, export it unless ``check`` raises, and return the materialized DataFrame."""
        table = self.write_table(df)
        if check:
            check(table)
        self.export(table)
        return table

    def publish_tracked(self, df: DataFrame) -> DataFrame:
        """Publish a load with result columns for write-back, requiring ``external_id`` to be a valid primary key."""
        table = self.publish(
            with_result_columns(df),
            check=lambda load: require_primary_key(load, "external_id"),
        )
        return table.drop(*RESULT_COLUMNS)

    def report(self, name: str, df: DataFrame) -> Future[DataFrame]:
        """Write a report asynchronously."""
        return self.write(f"reports/{name}", df)

    def reject(self, df: DataFrame) -> Future[DataFrame]:
        """Write the job's rejected rows asynchronously."""
        return self.write("rejects", df)

    def warn(self, name: str, findings: DataFrame) -> None:
        """Write a data quality report asynchronously. If it is not empty, log a warning, or fail in strict mode."""
        self.in_background(
            self._write_findings, name, findings, self.path("reports", name)
        )

    def warn_of_repeated_ids(self, table: DataFrame) -> None:
        """Report duplicate external ids, whose rows the target would treat as a single record."""
        self.warn("repeated_ids", duplicate_keys(table, "external_id"))

    def _write_findings(self, name: str, findings: DataFrame, path: str) -> None:
        written_df = storage.write_table(findings, path)
        if self.options.strict:
            require_empty(written_df, f"{self.name} has findings in {name}")
        elif not written_df.isEmpty():
            log.warning("%s has findings in %s", self.name, path)
