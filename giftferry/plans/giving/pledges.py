"""Migration of pledges: lines, commitments and schedules for open pledges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import fill_null, project, map_values, same
from giftferry.functions.dates import as_date, format_date
from giftferry.functions.money import MONEY_TYPE, money_sum
from giftferry.functions.text import replace_blank, format_template
from giftferry.operators.asof import asof_lookup
from giftferry.operators.lookups import drop_matching, lookup
from giftferry.operators.quality import filter_valid, rejected, add_reject_reason
from giftferry.operators.ranking import add_group_row_number
from giftferry.plans.common.target import accounts, resolve_ids
from giftferry.plans.giving.funds import DEFAULT_KEY, migrated_campaign
from giftferry.plans.giving.lines import (
    IS_HEADER,
    PAYMENT_TYPES,
    IS_PLEDGE_PAYMENT,
    PLEDGE_TYPES,
    WRITE_OFF,
    cross_linked_lines,
    join_lines,
    get_ledger_lines,
    candidate_primary_lines,
    with_transactions,
)
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot, shared

# Commitment label by header line type; other types default to "Pledge".
PLEDGE_KINDS = {"mp": "Match Pledge", "e": "Expectancy"}

IS_WRITE_OFF = f"gifttype = '{WRITE_OFF}'"
# Types ending in "v" are voided; types ending in "j" are adjusted.
IS_ACTIVE_LINE = "NOT endswith(gifttype, 'v') AND NOT endswith(gifttype, 'j')"

# Columns included only in the written tables and their load files.
COMMITMENT_EXTRAS = {
    "contact_id": "contact_id",
    "effective_at": "gifteffdat",
    "processed_at": "giftprocdt",
}
SCHEDULE_EXTRAS = ("commitment_name", "created_on", "modified_on")


@shared
def screened_pledge_lines(db: Snapshot) -> DataFrame:
    """Return pledge lines with their transaction id and the amount paid or written off.

    A pledge line that no other line references has had no activity and is flagged for rejection.
    """
    ledger = db.table("gifts")
    settled_amount = F.expr(
        f"sum(if({IS_WRITE_OFF}, abs(giftjntamt), giftamount)) FILTER (WHERE {IS_ACTIVE_LINE})"
    )
    paid_totals = ledger.groupBy(F.col("giftplgkey").alias("giftkey")).agg(
        fill_null(settled_amount, 0).cast(MONEY_TYPE).alias("paid")
    )
    lines = with_transactions(db, get_ledger_lines(db, *PLEDGE_TYPES)).join(
        paid_totals, "giftkey", "left"
    )
    return project(
        add_reject_reason(lines, childless=F.col("paid").isNull()),
        "giftkey",
        pledge_xid="xid",
        **same("gifttype", "is_primary"),
        balance="giftamount",
        pledged="giftamtplg",
        **same("paid", "reason"),
    )


@shared
def active_pledge_lines(db: Snapshot) -> DataFrame:
    """Return pledge lines that resolve to a transaction and have had activity."""
    return filter_valid(screened_pledge_lines(db))


@shared
def payment_lines(db: Snapshot) -> DataFrame:
    """Return payment and write-off lines with their payment and pledge transaction ids."""
    lines = filter_valid(
        with_transactions(
            db, get_ledger_lines(db, *PAYMENT_TYPES).filter(IS_PLEDGE_PAYMENT)
        )
    )
    pledges = active_pledge_lines(db).select("giftkey", "pledge_xid")
    return project(
        lookup(lines, pledges, {"giftplgkey": "giftkey"}, "inner"),
        "giftkey",
        "pledge_xid",
        payment_xid="xid",
        **same("gifttype", "is_primary"),
        amount="giftamount",
        writeoff=F.expr(f"if({IS_WRITE_OFF}, abs(giftjntamt), 0)"),
        donor_id="giftid",
        fund="giftrest",
        tender_code="gifttender",
        effective_at="gifteffdat",
        created_at="giftcrdate",
        modified_at="giftdate",
        processed_at="giftprocdt",
    )


@shared
def installments(db: Snapshot) -> DataFrame:
    """Return the installments for all active lines of each pledge."""
    installments_df = project(
        db.table("payments"),
        "paykey",
        "paydate",
        giftkey="paylinkkey",
        due_at="payduedate",
        due_amount="paydueamt",
        balance="paybalamt",
    )
    return lookup(
        installments_df,
        active_pledge_lines(db).select("giftkey", "pledge_xid"),
        "giftkey",
        "inner",
    )


@shared
def installments_of_every_line(db: Snapshot) -> DataFrame:
    """Union installments with a null-padded row for each line that has none; an outer join could not split hot keys."""
    lines = active_pledge_lines(db).select("giftkey", "pledge_xid")
    unmatched_lines = drop_matching(
        lines, db.table("payments"), {"giftkey": "paylinkkey"}
    )
    return installments(db).unionByName(unmatched_lines, allowMissingColumns=True)


def _headers(db: Snapshot) -> DataFrame:
    headers = candidate_primary_lines(db, PLEDGE_TYPES, cross_linked_lines(db)).filter(
        IS_HEADER
    )
    return headers.withColumnRenamed("giftkey", "pledge_xid")


@shared
def screened_pledges(db: Snapshot) -> DataFrame:
    """Return one row per pledge with its totals, header (minus the comment), donor account, name and reject reason."""
    sum_exprs = money_sum("pledged").alias("amount"), *(
        money_sum(column).alias(column) for column in ("balance", "paid")
    )
    pledge_totals = active_pledge_lines(db).groupBy("pledge_xid").agg(*sum_exprs)
    pledges_with_header = join_lines(
        db, pledge_totals, _headers(db).drop("giftcomm"), "pledge_xid", "left"
    )
    donor_columns = {
        "donor_account_id": "account_id",
        **same("contact_id", "account_name"),
    }
    pledges_with_donor = resolve_ids(
        db, pledges_with_header, "giftid", "left", **donor_columns
    )
    commitment_name = F.concat_ws(
        " - ",
        fill_null("account_name", ""),
        fill_null(format_date("gifteffdat", "MM/dd/yyyy"), ""),
        map_values("gifttype", PLEDGE_KINDS, "Pledge"),
    )
    return add_reject_reason(
        pledges_with_donor.withColumn("commitment_name", commitment_name),
        no_header=F.col("giftallkey").isNull(),
        no_donor_account=F.col("donor_account_id").isNull(),
    )


def _dated_pledges(db: Snapshot) -> DataFrame:
    """Return valid pledges with start and end dates, considering only the header line's installments."""
    due_date_ranges = (
        db.table("payments")
        .groupBy(F.col("paylinkkey").alias("pledge_xid"))
        .agg(
            F.min("payduedate").alias("first_due"),
            F.max("payduedate").alias("last_due"),
        )
    )
    return (
        filter_valid(screened_pledges(db))
        .join(due_date_ranges, "pledge_xid", "left")
        .selectExpr(
            "*",
            "coalesce(first_due, gifteffdat) AS start_at",
            "coalesce(last_due, gifteffdat) AS end_at",
        )
    )


def commitments(db: Snapshot) -> DataFrame:
    """Map pledges to the target schema. A commitment is closed only when its balance is exactly zero."""
    pledges_with_comments = join_lines(
        db,
        _dated_pledges(db),
        _headers(db).select("pledge_xid", "giftcomm"),
        "pledge_xid",
    )
    return project(
        db.decode(pledges_with_comments, vehicle="gifttender"),
        external_id=format_template("{pledge_xid}"),
        **same("donor_account_id", "commitment_name", "amount", "balance", "paid"),
        status=F.expr("if(balance = 0, 'Closed', 'Active')"),
        **same("start_at", "end_at"),
        campaign=migrated_campaign(db, replace_blank("giftcamp", DEFAULT_KEY)),
        fulfillment=map_values("giftrevoke", {"Y": "Conditional"}, "Unconditional"),
        vehicle="vehicle",
        comments=fill_null("giftcomm", ""),
        created_at="giftcrdate",
        modified_at="giftdate",
        **COMMITMENT_EXTRAS,
    )


@shared
def loaded_pledges(db: Snapshot) -> DataFrame:
    """Return only the migrated pledge columns that the payment and schedule loads need."""
    return project(
        _dated_pledges(db),
        **same("pledge_xid", "commitment_name", "start_at"),
        pledge_balance="balance",
        created_on=as_date("giftcrdate"),
        modified_on=as_date("giftdate"),
    )


def rejected_pledge_lines(db: Snapshot) -> DataFrame:
    """Return pledge lines rejected by line-level or pledge-level validation."""
    columns = ("giftkey", "pledge_xid", "pledged", "balance")
    rejected_pledges = rejected(screened_pledges(db), "pledge_xid")
    pledge_level_rejects = lookup(
        project(active_pledge_lines(db), *columns),
        rejected_pledges,
        "pledge_xid",
        "inner",
    )
    return rejected(screened_pledge_lines(db), *columns).unionByName(
        pledge_level_rejects
    )


def payments_with_due_dates(db: Snapshot, only: DataFrame | None = None) -> DataFrame:
    """Return payments with ``previous_due_at`` and ``next_due_at``, optionally filtered to the pledges in ``only``."""
    lines, installments_df = payment_lines(db).filter(
        f"NOT {IS_WRITE_OFF}"
    ), installments(db)
    if only is not None:
        lines, installments_df = (
            lookup(df, only, "pledge_xid", "left_semi")
            for df in (lines, installments_df)
        )
    payments_df = lines.groupBy("pledge_xid", "payment_xid").agg(
        F.min("effective_at").alias("paid_at"), money_sum("amount").alias("amount")
    )
    return asof_lookup(
        payments_df, installments_df, "pledge_xid", on="paid_at", other_on="due_at"
    )


@shared
def commitment_schedules(db: Snapshot) -> DataFrame:
    """Return schedules for open pledges, with one row per payment and per outstanding installment balance.

    Each payment is matched to the installment due strictly before it, so a payment on a due date settles the prior one.
    """
    open_pledges = loaded_pledges(db).filter("pledge_balance > 0")
    payments_df = project(
        payments_with_due_dates(db, only=open_pledges),
        "pledge_xid",
        "amount",
        external_id=format_template("{payment_xid}p-{pledge_xid}"),
        kind=F.lit("payment"),
        due_at=F.coalesce("previous_due_at", "paid_at"),
    )
    outstanding_installments = project(
        installments(db).filter("balance <> 0"),
        "pledge_xid",
        "due_at",
        external_id=format_template("{paykey}i-{pledge_xid}"),
        kind=F.lit("installment"),
        amount="balance",
    )
    return project(
        lookup(
            payments_df.unionByName(outstanding_installments),
            open_pledges,
            "pledge_xid",
            "inner",
        ),
        "external_id",
        commitment_id=format_template("{pledge_xid}"),
        **same("kind", "amount"),
        start_date=as_date(F.coalesce("due_at", "start_at")),
        **same(*SCHEDULE_EXTRAS),
    )


# Upstream tables staged first by every job that uses migrated pledges or payments.
PLEDGE_BASICS = (screened_pledge_lines, cross_linked_lines, accounts)


def pledge_lines(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """List pledge lines with pledged, paid and outstanding amounts; reject unreferenced and unresolved lines."""
    with Job("pledge_lines", spark, source_dir, options) as job:
        job.stage(screened_pledge_lines)
        job.reject(
            rejected(
                screened_pledge_lines(job.db),
                "giftkey",
                "pledge_xid",
                "pledged",
                "balance",
            )
        )
        return job.result(active_pledge_lines(job.db))


def pledge_payment_lines(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Join payment and write-off lines to their pledges and assign sequence numbers within each pledge."""
    with Job("pledge_payment_lines", spark, source_dir, options) as job:
        job.stage(payment_lines)
        order_by = [F.desc("gifttype"), "effective_at", "payment_xid", "giftkey"]
        return job.result(
            add_group_row_number(
                payment_lines(job.db).drop("processed_at"),
                "pledge_xid",
                order_by,
                "seq",
            )
        )


def pledge_installments(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Number each pledge's installments by due date. A pledge line with no installments yields one null-padded row."""
    with Job("pledge_installments", spark, source_dir, options) as job:
        job.stage(screened_pledge_lines)
        job.stage(installments_of_every_line)
        order_by = ["due_at", "paydate", "paykey", "giftkey"]
        numbered_df = add_group_row_number(
            installments_of_every_line(job.db), "pledge_xid", order_by, "seq"
        )
        return job.result(
            numbered_df.select(
                "pledge_xid",
                "seq",
                "giftkey",
                "paykey",
                "due_at",
                "due_amount",
                "balance",
            )
        )


def payment_due_date_lookup(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Find the previous and next due dates for each pledge payment, defaulting to the payment date when missing."""
    with Job("payment_due_date_lookup", spark, source_dir, options) as job:
        job.stage(screened_pledge_lines)
        job.stage(payment_lines, installments)
        payments_df = project(
            payments_with_due_dates(job.db),
            "pledge_xid",
            "payment_xid",
            "paid_at",
            "amount",
            previous_due_at=F.coalesce("previous_due_at", "paid_at"),
            next_due_at=F.coalesce("next_due_at", "paid_at"),
            has_previous=F.col("previous_due_at").isNotNull(),
            has_next=F.col("next_due_at").isNotNull(),
        )
        return job.result(payments_df)


def commitment_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate each pledge's lines as one commitment; reject pledges with no activity, header or donor account."""
    with Job("commitment_load", spark, source_dir, options) as job:
        job.stage(*PLEDGE_BASICS)
        job.stage(screened_pledges)
        job.reject(rejected_pledge_lines(job.db))
        table = job.publish(commitments(job.db))
        job.warn_of_repeated_ids(table)
        return table.drop(*COMMITMENT_EXTRAS)


def commitment_schedule_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Rebuild the schedule of every open pledge from its payments and outstanding installments."""
    with Job("commitment_schedule_load", spark, source_dir, options) as job:
        job.stage(*PLEDGE_BASICS)
        job.stage(payment_lines, installments, loaded_pledges)
        table = job.publish(commitment_schedules(job.db))
        job.warn_of_repeated_ids(table)
        return table.drop(*SCHEDULE_EXTRAS)
