"""Load file exports, and writeback of the ids and errors that the target returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import is_in_codes, fill_null, project, union_all
from giftferry.functions.text import format_template
from giftferry.operators.quality import triage_errors, unloaded_rows
from giftferry.plans.contact.addresses import postal_addresses
from giftferry.plans.job import Job, with_result_columns
from giftferry.plans.research.dossier import rating_assessments, wealth_occurrences
from giftferry.plans.research.profiles import profile_owners
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.load_files import read_extract
from giftferry.sources.snapshot import Plan, Snapshot

# The job and plan of each load whose results are written back, keyed by target object type.
TRACKED_LOADS = {
    "Occurrence": ("wealth_occurrence_load", wealth_occurrences),
    "Assessment": ("rating_assessment_load", rating_assessments),
}

# Fields that the target returns for a rejected address.
ADDRESS_ERROR_FIELDS = ("address_type", "state_name", "country_name", "error_text")


def load_outcomes(results_df: DataFrame) -> DataFrame:
    """Aggregate all attempts into one outcome per ``object_type`` and ``external_id``. ``results_df`` may be streaming.

    The latest target id is kept even if later attempts failed. If there is no id, the latest error is kept.
    """
    attempts_df = results_df.filter(
        "object_type IS NOT NULL AND external_id IS NOT NULL"
    ).selectExpr(
        "rowno", "object_type", "external_id", "target_id", "error_text", "loaded_at"
    )
    deduplicated_df = (
        attempts_df.dropDuplicates(["rowno"])
        if attempts_df.isStreaming
        else attempts_df.distinct()
    )
    latest_id = (
        "max_by(target_id, if(target_id IS NULL, NULL, struct(loaded_at, rowno)))"
    )
    return deduplicated_df.groupBy("object_type", "external_id").agg(
        F.expr("count(*) AS attempts"),
        F.expr(f"{latest_id} AS target_id"),
        F.expr(f"if({latest_id} IS NULL, 'failed', 'loaded') AS status"),
        F.expr(
            f"if({latest_id} IS NULL, max_by(error_text, struct(loaded_at, rowno)), NULL) AS error_text"
        ),
        F.expr("min(loaded_at) AS first_attempt_at"),
        F.expr("max(loaded_at) AS last_attempt_at"),
    )


def apply_outcomes(load_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Populate a load table's ``id``, ``error`` and ``attempts``. Safe to rerun, as an existing id is never cleared."""
    updates_df = project(
        outcomes_df,
        "external_id",
        _id="target_id",
        _error="error_text",
        _attempts="attempts",
    )
    merged_columns = {
        "id": F.coalesce("_id", "id"),
        "error": F.expr("if(coalesce(_id, id) IS NULL, coalesce(_error, error), NULL)"),
        "attempts": fill_null(
            "_attempts", F.col("attempts") if "attempts" in load_df.columns else 0
        ),
    }
    joined_df = with_result_columns(load_df).join(updates_df, "external_id", "left")
    return joined_df.withColumns(merged_columns).drop("_id", "_error", "_attempts")


def build_load_with_outcomes(db: Snapshot, object_type: str, plan: Plan) -> DataFrame:
    results_df = db.table("target_extract", "load_results").filter(
        F.col("object_type") == object_type
    )
    return apply_outcomes(plan(db), load_outcomes(results_df))


def _statuses(object_type: str, load_df: DataFrame) -> DataFrame:
    return load_df.selectExpr(
        f"'{object_type}' AS object_type",
        "external_id",
        "attempts",
        "id AS target_id",
        "error AS error_text",
        "CASE WHEN id IS NOT NULL THEN 'loaded' WHEN attempts = 0 THEN 'not_sent' ELSE 'failed' END AS status",
    )


def load_result_writeback(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Write the target's ids and errors back to the wealth and rating loads, and identify the rows to retry.

    Each object type gets a folder with its ``table``, the ``unloaded`` rows by error, and a ``retry`` load file.
    """
    with Job("load_result_writeback", spark, source_dir, options) as job:
        job.stage(profile_owners)
        futures = {
            object_type: job.write(
                f"{object_type}/table",
                build_load_with_outcomes(job.db, object_type, plan),
            )
            for object_type, (_, plan) in TRACKED_LOADS.items()
        }
        tables = {
            object_type: future.result() for object_type, future in futures.items()
        }
        for object_type, (load, _) in TRACKED_LOADS.items():
            job.write(f"{object_type}/unloaded", unloaded_rows(tables[object_type]))
            job.export(
                tables[object_type].filter("id IS NULL").drop("attempts"),
                f"{object_type}/retry",
                load,
            )
        return job.result(
            union_all(
                _statuses(object_type, load_df)
                for object_type, load_df in tables.items()
            )
        )


def address_error_triage(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Group the addresses that the target rejected by error class, with the field values seen in each class."""
    with Job("address_error_triage", spark, source_dir, options) as job:
        results_df = job.db.table("target_extract", "load_results")
        rejected_df = results_df.filter(
            "object_type = 'Address' AND error_text IS NOT NULL"
        )
        attempts_df = project(
            rejected_df, "rowno", "external_id", *ADDRESS_ERROR_FIELDS
        ).distinct()
        error_classes_df = triage_errors(
            attempts_df, "error_text", "external_id", ADDRESS_ERROR_FIELDS
        )
        return job.result(
            error_classes_df.withColumnRenamed("key_count", "address_count")
        )


def address_retry_file(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Re-export rejected and unsent addresses with the latest fixes applied, and return them."""
    with Job("address_retry_file", spark, source_dir, options) as job:
        retry_df = job.write_table(
            build_load_with_outcomes(job.db, "Address", postal_addresses).filter(
                "id IS NULL"
            )
        )
        job.export(retry_df.drop("attempts"), load="address_load")
        return project(
            retry_df,
            "external_id",
            "parent_id",
            "state",
            "country",
            "attempts",
            error_text="error",
        )


def load_file_round_trip(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Export the untrimmed ledger as load files and read it back, to show that the file format is lossless."""
    with Job("load_file_round_trip", spark, source_dir, options) as job:
        ledger_df = project(
            job.db.raw("gifts"),
            external_id=format_template("{giftkey}"),
            donor_id="giftid",
            amount="giftamount",
            effective_at="gifteffdat",
            modified_at="giftdate",
            anonymous=~is_in_codes("giftanon", "N"),
            check_number="giftchckno",
            comments="giftcomm",
        )
        job.export(with_result_columns(ledger_df)).result()
        return read_extract(
            spark, job.path("csv"), ledger_df.schema, options.settings.target_columns
        )
