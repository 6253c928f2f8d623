"""Streaming aggregates: load status, research presence and ledger control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import fill_null, project, same
from giftferry.functions.dates import as_date, format_date
from giftferry.functions.money import grand_total
from giftferry.plans.delivery.results import load_outcomes
from giftferry.plans.job import Job
from giftferry.plans.research.profiles import RESEARCH_SOURCES, aggregate_presence
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.streaming.sink import run_streaming_aggregation

# A line entered more than this many days after its effective date is late.
LATE_AFTER_DAYS = 30


def monthly_control_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line counts, amounts and late entries by effective month and gift type."""
    is_late = F.datediff(as_date("giftcrdate"), as_date("gifteffdat")) > LATE_AFTER_DAYS
    period = fill_null(format_date("gifteffdat", "yyyy-MM"), "unknown")
    return lines.groupBy(
        period.alias("period"), fill_null("gifttype", "").alias("gifttype")
    ).agg(
        F.count("*").alias("line_count"),
        grand_total("giftamount").alias("amount"),
        F.count_if(is_late).alias("late_lines"),
        F.max("giftcrdate").alias("last_entered_at"),
    )


def researched_entities(research: DataFrame) -> DataFrame:
    """Return each researched entity with its source names. State is nine flags per entity, regardless of row count."""
    source_name_exprs = ", ".join(
        f"if(in_{source}, '{source}', NULL)" for source in sorted(RESEARCH_SOURCES)
    )
    return project(
        aggregate_presence(research, F.count("*").alias("row_count")),
        "entity_id",
        sources=F.expr(f"concat_ws(',', {source_name_exprs})"),
        **same("row_count", "date_added", "date_modified"),
    )


def stream_load_status(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Stream the target's result files and update the load status of every submitted key."""
    with Job("stream_load_status", spark, source_dir, options) as job:
        results = job.db.stream("target_extract", options.files_per_batch).filter(
            "source_table = 'load_results'"
        )
        return run_streaming_aggregation(
            job, load_outcomes(results), ["object_type", "external_id"]
        )


def stream_research_presence(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Update the table of researched entities as research rows arrive."""
    with Job("stream_research_presence", spark, source_dir, options) as job:
        return run_streaming_aggregation(
            job,
            researched_entities(job.db.stream("research", options.files_per_batch)),
            "entity_id",
        )


def stream_ledger_control_totals(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Update the ledger's monthly control totals as lines arrive, including backdated ones."""
    with Job("stream_ledger_control_totals", spark, source_dir, options) as job:
        lines = job.db.stream("gifts", options.files_per_batch)
        return run_streaming_aggregation(
            job, monthly_control_totals(lines), ["period", "gifttype"]
        )
