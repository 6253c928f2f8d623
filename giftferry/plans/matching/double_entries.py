"""Duplicate detection for contact points and gifts. Each duplicate is reported once, against the first occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import project, same
from giftferry.functions.dates import as_date
from giftferry.functions.text import extract_phone_numbers
from giftferry.operators.quality import find_duplicate_rows
from giftferry.plans.giving.gifts import loaded_gifts
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot


def find_duplicate_contacts(db: Snapshot) -> DataFrame:
    """Return duplicate phone numbers and internet addresses per owner, ignoring punctuation, case and remarks."""
    is_phone = F.col("source_table") == "phone"
    contact_points = project(
        db.table("contact_point", "phone", "internetaddress"),
        **same("source_table", "rowkey"),
        owner_id="ownerid",
        value=F.explode(
            F.when(is_phone, extract_phone_numbers("phnnumber")).otherwise(
                F.array(F.lower("intaddress"))
            )
        ),
    )
    return find_duplicate_rows(
        contact_points.filter("value <> ''"),
        ["source_table", "owner_id", "value"],
        "rowkey",
    )


def find_duplicate_gifts(db: Snapshot) -> DataFrame:
    """Return migrated outright gifts with the same donor, date and amount as an earlier gift."""
    gifts = project(
        loaded_gifts(db),
        "xid",
        "donor_account_id",
        given_on=as_date("transaction_at"),
        amount="total",
    )
    return find_duplicate_rows(gifts, ["donor_account_id", "given_on", "amount"], "xid")


def duplicate_contact_review(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Report each owner's duplicate phone numbers and email addresses for review before loading."""
    with Job("duplicate_contact_review", spark, source_dir, options) as job:
        return job.findings(find_duplicate_contacts(job.db))


def duplicate_gift_review(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Report possible duplicate outright gifts before they are double-counted in donor totals."""
    with Job("duplicate_gift_review", spark, source_dir, options) as job:
        job.stage(loaded_gifts)
        return job.findings(find_duplicate_gifts(job.db))
