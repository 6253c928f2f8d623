"""Ingestion of a site's source tables into the snapshot folder that downstream jobs read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import literal_table
from giftferry.operators.totals import ControlTotals
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources import storage
from giftferry.sources.schemas import TABLES, SchemaError
from giftferry.sources.site import Site

SUMMARY_SCHEMA = (
    "site_table string, table_name string, row_count bigint, filled_values bigint"
)


def _import_table(site: Site, name: str, folder: str) -> list[tuple]:
    """Write one snapshot table, collecting row and non-null value counts per site table during the write."""
    parts, count_exprs = site.parts(name), {}
    for i, part in enumerate(parts):
        source_filter = f"source_table = '{part.source}'" if part.source else "true"
        columns = part.table.schema.names + ["source_table"] * bool(part.source)
        non_null_count = " + ".join(f"int({column} IS NOT NULL)" for column in columns)
        count_exprs[f"rows_{i}"] = F.expr(f"count(if({source_filter}, 1, NULL))")
        count_exprs[f"filled_{i}"] = F.expr(
            f"coalesce(sum(if({source_filter}, {non_null_count}, 0)), 0)"
        )
    totals = ControlTotals(**count_exprs)
    metrics = totals.of(
        storage.write_table(
            totals.watch(site.read(name)), storage.join_path(folder, f"{name}.parquet")
        )
    )
    return [
        (part.location.short_name, name, metrics[f"rows_{i}"], metrics[f"filled_{i}"])
        for i, part in enumerate(parts)
    ]


def site_table_intake(
    spark: SparkSession,
    source_dir: str | Mapping[str, str],
    options: RunOptions = DEFAULTS,
) -> DataFrame:
    """Build ``snapshot`` from the site's source tables, and return each one's row and non-null value counts.

    The source is a mapping of table locations, or a JSON file containing one (see ``Site``). Values and duplicate
    rows are preserved. All tables are validated before any is copied, and a failure leaves the previous snapshot current.
    """
    with Job("site_table_intake", spark, source_dir, options) as job:
        if not isinstance(job.db.source, Site):
            raise SchemaError(f"{source_dir} is not a map of the site's tables")
        job.validate_inputs()
        futures = [
            job.in_background(_import_table, job.db.source, name, job.path("snapshot"))
            for name in TABLES
        ]
        return job.result(
            literal_table(
                spark,
                SUMMARY_SCHEMA,
                [row for future in futures for row in future.result()],
            )
        )
