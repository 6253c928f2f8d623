"""Migration plans for employment records with a linked employer entity or a free-text employer name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import (
    ColumnLike,
    case_when,
    is_in_codes,
    fill_null,
    project,
)
from giftferry.functions.dates import timestamp_ntz_literal
from giftferry.functions.text import blank_to_null, format_template, truncate_text
from giftferry.operators.changes import update_where
from giftferry.operators.cleanse import order_audit_dates
from giftferry.operators.quality import (
    filter_valid,
    max_lengths,
    picklist_counts,
    add_reject_reason,
)
from giftferry.operators.ranking import flag_primary
from giftferry.plans.common.target import resolve_ids
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot

# Status codes for active main and secondary jobs.
MAIN_JOB, SECOND_JOB = "act", "actS"
TITLE_WIDTH = 255
# Audit dates before this year are sentinel values.
MIN_VALID_YEAR = 1905

HAS_NO_EMPLOYER_ID = "coalesce(jobscpnyid, '') = ''"

_DATES = {
    "start_at": "jobsstrtdt",
    "end_at": "jobsstopdt",
    "created_at": "jobscrdate",
    "modified_at": "jobsdate",
}


def validate_jobs(db: Snapshot) -> DataFrame:
    """Decode status, occupation and industry. The target requires all three, so unknown codes set a reject ``reason``."""
    labels = {
        "status": "jobsstatus",
        "occupation": "jobsoccup",
        "industry": "jobsindust",
    }
    decoded = db.decode(db.table("jobs"), **labels).withColumn(
        "external_id", format_template("j_{jobskey}")
    )
    return add_reject_reason(
        decoded, **{f"unknown_{label}": F.col(label).isNull() for label in labels}
    )


def _jobs_for_loaded_persons(db: Snapshot, condition: str) -> DataFrame:
    jobs = filter_valid(validate_jobs(db)).filter(condition)
    return resolve_ids(db, jobs, "jobsid", kind="person", contact_id="contact_id")


def _position_columns(db: Snapshot) -> dict[str, ColumnLike]:
    has_ended = F.col("jobsstopdt") < timestamp_ntz_literal(db.settings.as_of)
    status_rules = [
        (is_in_codes("jobsstatus", MAIN_JOB, SECOND_JOB), "Active"),
        (
            is_in_codes("jobsstatus", ""),
            F.when(has_ended, "No Longer at this Position"),
        ),
    ]
    return {
        "job_title": truncate_text(blank_to_null("jobstitle"), TITLE_WIDTH),
        "occupation": blank_to_null("occupation"),
        "industry": blank_to_null("industry"),
        "division": blank_to_null("jobscodiv"),
        "comments": blank_to_null("jobscomm"),
        "status": case_when(status_rules, default=F.col("status")),
    }


def linked_employment(db: Snapshot) -> DataFrame:
    """Return jobs whose employer is a loaded organization.

    A person's most recently entered main job is primary. If that job is unlinked, none of their linked jobs is primary.
    """
    employer = {"employer_account_id": "account_id", "employer_name": "account_name"}
    linked = resolve_ids(
        db,
        _jobs_for_loaded_persons(db, "jobscpnyid <> ''"),
        "jobscpnyid",
        kind="organization",
        **employer,
    )
    main_jobs = db.table("jobs").filter(F.col("jobsstatus") == MAIN_JOB)
    return project(
        flag_primary(linked, "jobskey", "jobsid", [F.desc("jobskey")], among=main_jobs),
        "external_id",
        "contact_id",
        *employer,
        **_position_columns(db),
        is_primary="is_primary",
        **_DATES,
    )


def unlinked_employment(db: Snapshot) -> DataFrame:
    """Return jobs without an employer id. They share a placeholder account to avoid creating one per free-text name."""
    ordered = order_audit_dates(
        _jobs_for_loaded_persons(db, HAS_NO_EMPLOYER_ID), "jobscrdate", "jobsdate"
    )
    return project(
        update_where(
            ordered,
            F.year("jobscrdate") < MIN_VALID_YEAR,
            jobscrdate=None,
            jobsdate=None,
        ),
        "external_id",
        "contact_id",
        employer_account_id=F.lit(db.settings.employer_placeholder),
        employer_name=fill_null(blank_to_null("jobsconame"), "Unknown"),
        **_position_columns(db),
        **_DATES,
    )


def linked_employment_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate the jobs whose employer is a loaded organization."""
    with Job("linked_employment_load", spark, source_dir, options) as job:
        table = job.publish(linked_employment(job.db))
        job.report("picklists", picklist_counts(table, ["industry", "division"]))
        job.report("longest_texts", max_lengths(table, ["comments"]))
        return table


def unlinked_employment_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate the jobs with only a free-text employer name, assigning them to the placeholder account."""
    with Job("unlinked_employment_load", spark, source_dir, options) as job:
        return job.publish(unlinked_employment(job.db))
