"""Email and web addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import is_in_codes, fill_null, project, same
from giftferry.functions.text import format_template
from giftferry.operators.cleanse import (
    fill_interval_start,
    mask_emails,
    order_audit_dates,
)
from giftferry.operators.quality import filter_valid, picklist_counts, add_reject_reason
from giftferry.operators.ranking import flag_primary
from giftferry.plans.common.target import accounts
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot

# Preferred types for the primary address, in priority order.
PREFERRED_TYPES = ("email", "addEM")

# Opt-out codes.
DO_NOT_EMAIL = ("DNU", "UNLIST", "nlv")
DO_NOT_SOLICIT = "NOSOL"

# A trial load must not be able to email anyone. The target requires an email address even on web address records.
UNDELIVERABLE_SUFFIX = ".invalid"
PLACEHOLDER_ADDRESS = "intaddr@x.com"


def validate_internet_addresses(db: Snapshot) -> DataFrame:
    """Return all email and web addresses with their ``usage_type`` and a reject ``reason`` if the type is unknown."""
    decoded = db.decode(
        db.table("contact_point", "internetaddress"), usage_type="inttype"
    )
    return add_reject_reason(decoded, unknown_type=F.col("usage_type").isNull())


def internet_addresses(db: Snapshot) -> DataFrame:
    """Return the email and web addresses of loaded owners, with emails masked and one primary address per owner."""
    valid_addresses = filter_valid(validate_internet_addresses(db))
    priority_order = [
        F.desc("intpref"),
        "intrest",
        F.desc("intpubfl"),
        "intstop",
        *(is_in_codes("inttype", code).desc() for code in PREFERRED_TYPES),
        "intstart",
        F.desc("crdate"),
        "rowkey",
    ]
    owners = project(accounts(db), ownerid="entity_id", parent_id="account_id")
    ranked = flag_primary(
        valid_addresses, "rowkey", "ownerid", priority_order, groups=owners
    )
    decoded = db.decode(ranked, restriction="intrest", data_source="srccode")
    masked = mask_emails(
        decoded, "intaddress", UNDELIVERABLE_SUFFIX, PLACEHOLDER_ADDRESS
    )
    with_start_date = fill_interval_start(
        masked, "intstart", "intstop", fallback="crdate"
    )
    return project(
        order_audit_dates(with_start_date, "crdate", "moddate"),
        external_id=format_template("{rowkey}"),
        **same("parent_id", "usage_type", "is_primary", "email_address", "web_address"),
        do_not_email=is_in_codes(db.settings.email_opt_out_column, *DO_NOT_EMAIL),
        do_not_solicit=is_in_codes("intrest", DO_NOT_SOLICIT),
        restriction=fill_null("restriction", ""),
        data_source=fill_null("data_source", ""),
        comments=fill_null("intcomm", ""),
        active_from="intstart",
        active_to="intstop",
        created_at="crdate",
        modified_at="moddate",
    )


def email_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate email and web addresses with opt-outs and one primary per owner, masking emails to prevent delivery."""
    with Job("email_load", spark, source_dir, options) as job:
        table = job.publish(internet_addresses(job.db))
        job.report(
            "picklists",
            picklist_counts(table, ["usage_type", "data_source", "restriction"]),
        )
        return table
