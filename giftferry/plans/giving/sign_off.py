"""Reconciliation reports used by the finance office to sign off on the migrated ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftferry.functions.columns import (
    case_when,
    is_in_codes,
    fill_null,
    project,
    union_all,
)
from giftferry.functions.money import GRAND_TOTAL_TYPE, MONEY_TYPE, grand_total
from giftferry.operators.lookups import lookup
from giftferry.operators.quality import DataQualityError, filter_valid
from giftferry.plans.common.target import accounts
from giftferry.plans.giving.funds import without_designation
from giftferry.plans.giving.gifts import (
    gift_soft_credits,
    loaded_gifts,
    outright_lines,
    screened_outright_lines,
)
from giftferry.plans.giving.lines import (
    OUTRIGHT,
    PAYMENT_TYPES,
    PLEDGE_TYPES,
    with_transactions,
)
from giftferry.plans.giving.payments import (
    GROUP_KEY,
    routed_payments,
    tendered_payment_lines,
)
from giftferry.plans.giving.pledges import (
    IS_WRITE_OFF,
    PLEDGE_BASICS,
    active_pledge_lines,
    installments,
    loaded_pledges,
    payment_lines,
    screened_pledges,
)
from giftferry.plans.job import Job
from giftferry.plans.people.households import elected_heads, householders, households
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot

PERCENTILES = (25, 50, 75, 90, 99)
# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000
# At or above this magnitude, a double cannot represent an amount to four decimal places.
MAX_EXACT_DOUBLE_AMOUNT = 10**11


def ledger_lineage(db: Snapshot) -> DataFrame:
    """Return every ledger line with its ``destination``: the load that includes it, or the reason it is excluded."""
    group_key = F.struct(*GROUP_KEY)
    loaded_gift_lines = lookup(
        outright_lines(db), loaded_gifts(db), "transaction_id", "left_semi"
    )
    loaded_pledge_lines = lookup(
        active_pledge_lines(db), loaded_pledges(db), "pledge_xid", "left_semi"
    )
    loaded_payment_lines = lookup(
        project(tendered_payment_lines(db), "giftkey", group=group_key),
        project(filter_valid(routed_payments(db)), "route", group=group_key),
        "group",
        "inner",
    )
    routed_lines = union_all(
        [
            project(loaded_gift_lines, "giftkey", route=F.lit("outright_gift")),
            project(loaded_pledge_lines, "giftkey", route=F.lit("commitment")),
            project(loaded_payment_lines, "giftkey", "route"),
        ]
    )
    exclusion_rules = [
        (
            ~is_in_codes("gifttype", OUTRIGHT, *PLEDGE_TYPES, *PAYMENT_TYPES),
            "out_of_scope",
        ),
        (F.col("xid").isNull(), "no_transaction_id"),
    ]
    return project(
        with_transactions(db, db.table("gifts")).join(routed_lines, "giftkey", "left"),
        "giftkey",
        "xid",
        "giftamount",
        "giftjntamt",
        gifttype=fill_null("gifttype", ""),
        destination=case_when(
            exclusion_rules, default=fill_null("route", "left_behind")
        ),
    )


def _ledger_totals() -> list[Column]:
    return [
        F.count("*").alias("line_count"),
        grand_total("giftamount").alias("amount"),
        grand_total(F.expr(f"if({IS_WRITE_OFF}, abs(giftjntamt), NULL)")).alias(
            "written_off"
        ),
    ]


def require_matching_totals(summary: DataFrame, ledger: DataFrame) -> None:
    """Raise ``DataQualityError`` unless the rows of ``summary`` add up to the totals of the full ``ledger``."""
    expected = ledger.agg(*_ledger_totals()).first()
    actual = summary.agg(
        *(fill_null(F.sum(name), 0).alias(name) for name in expected.asDict())
    ).first()
    if actual != expected:
        raise DataQualityError(
            f"Destinations add up to {actual.asDict()}, the ledger to {expected.asDict()}"
        )


def unbalanced_pledges(db: Snapshot) -> DataFrame:
    """Return pledges whose ledger balance differs from pledged minus paid, or from their total installment balance.

    ``installment_gap`` is null for a pledge without installments, since there is nothing to compare against.
    """
    installment_balances = (
        installments(db)
        .groupBy("pledge_xid")
        .agg(fill_null(F.sum("balance"), 0).alias("owed"))
    )
    pledges = filter_valid(screened_pledges(db)).join(
        installment_balances, "pledge_xid", "left"
    )
    balance_diffs = pledges.selectExpr(
        "string(pledge_xid) AS commitment_id",
        "amount AS pledged",
        "paid",
        "balance",
        f"CAST(coalesce(amount, 0) - paid - coalesce(balance, 0) AS {GRAND_TOTAL_TYPE}) AS payment_gap",
        f"CAST(owed - coalesce(balance, 0) AS {GRAND_TOTAL_TYPE}) AS installment_gap",
        "owed IS NOT NULL AS has_installments",
    )
    return balance_diffs.filter("payment_gap <> 0 OR installment_gap <> 0")


def unallocated_funds(db: Snapshot) -> DataFrame:
    """Return the line count, gift count and total amount of migrated gifts for each fund that is not migrated."""
    unallocated = lookup(
        without_designation(db, outright_lines(db)),
        loaded_gifts(db),
        "transaction_id",
        "left_semi",
    )
    return unallocated.groupBy("fund").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("xid").alias("gift_count"),
        grand_total("amount").alias("amount"),
    )


def household_giving(db: Snapshot) -> DataFrame:
    """Aggregate each household's own and soft-credited outright gifts by year.

    Gifts are pre-aggregated by account before the household join, to avoid fan-out for a high-volume donor who
    belongs to many households. This double-counts gifts involving both members, so the extra credit is subtracted.
    """
    gifts = project(
        loaded_gifts(db).filter("transaction_at IS NOT NULL"),
        "transaction_id",
        "total",
        account_id="donor_account_id",
        gift_year=F.year("transaction_at"),
    )
    recipients = project(
        gift_soft_credits(db), "transaction_id", account_id="recipient_account_id"
    )
    soft_credits = lookup(
        recipients, gifts.drop("account_id"), "transaction_id", "inner"
    )
    credits = gifts.withColumn("is_own", F.lit(True)).unionByName(
        soft_credits.withColumn("is_own", F.lit(False))
    )

    household_accounts = project(
        households(db),
        household_id="external_id",
        account_id="primary_account_id",
        partner="secondary_account_id",
    )
    members = household_accounts.selectExpr(
        "household_id", "explode(array(account_id, partner)) AS account_id"
    )
    account_totals = credits.groupBy("account_id", "gift_year", "is_own").agg(
        F.count("*").alias("gifts"), F.sum("total").alias("total")
    )
    member_totals = lookup(members, account_totals, "account_id", "inner")

    # An account is the head of at most one household, so this join does not fan out either.
    head_credits = lookup(
        credits, household_accounts.filter("partner IS NOT NULL"), "account_id", "inner"
    )
    overlap = lookup(
        head_credits,
        credits,
        {"transaction_id": "transaction_id", "partner": "account_id"},
        "left_semi",
    )
    adjustments = overlap.selectExpr(
        "household_id",
        "gift_year",
        "false AS is_own",
        "-1L AS gifts",
        "-total AS total",
    )

    yearly_totals = (
        member_totals.drop("account_id")
        .unionByName(adjustments)
        .groupBy("household_id", "gift_year")
        .agg(
            F.expr("sum(if(is_own, gifts, 0)) AS own_gifts"),
            grand_total(F.expr("if(is_own, total, NULL)")).alias("own_amount"),
            F.expr("sum(if(is_own, 0, gifts)) AS credited_gifts"),
            grand_total(F.expr("if(is_own, NULL, total)")).alias("credited_amount"),
        )
    )
    window = Window.partitionBy("household_id").orderBy("gift_year")
    return yearly_totals.withColumn(
        "lifetime_amount", F.sum("own_amount").over(window).cast(GRAND_TOTAL_TYPE)
    )


def amount_quantiles(db: Snapshot) -> DataFrame:
    """Compute approximate quantiles of line amounts by gift type and year, using mergeable fixed-size sketches."""
    group_cols = ["gifttype", "gift_year"]
    lines = project(
        db.table("gifts"), "gifttype", "giftamount", gift_year=F.year("gifteffdat")
    ).dropna()
    amount_double = F.col("giftamount").cast("double")
    estimates = (
        lines.groupBy(*group_cols)
        .agg(
            F.count("*").alias("line_count"),
            F.percentile_approx(
                amount_double, [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
            ).alias("rough"),
        )
        .withColumn("percent_point", F.lit(list(PERCENTILES)))
        .selectExpr(
            *group_cols, "line_count", "inline(arrays_zip(percent_point, rough))"
        )
    )
    # The sketches store doubles, so map very large estimates back to an exact amount.
    # Parquet predicate pushdown skips the remaining data in this scan.
    large_amounts = (
        lines.filter(
            f"giftamount >= {MAX_EXACT_DOUBLE_AMOUNT} OR giftamount <= -{MAX_EXACT_DOUBLE_AMOUNT}"
        )
        .groupBy(*group_cols, amount_double.alias("rough"))
        .agg(F.min("giftamount").alias("exact"))
    )
    return project(
        estimates.join(large_amounts, [*group_cols, "rough"], "left"),
        *group_cols,
        "percent_point",
        "line_count",
        amount_estimate=F.coalesce("exact", F.col("rough").try_cast(MONEY_TYPE)),
    )


def ledger_conservation_audit(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Aggregate the ledger by destination and gift type, and fail unless counts and amounts reconcile exactly.

    The ``lineage`` table records the destination of each line.
    """
    with Job("ledger_conservation_audit", spark, source_dir, options) as job:
        job.stage(screened_outright_lines, *PLEDGE_BASICS)
        job.stage(loaded_gifts, loaded_pledges, payment_lines)
        lineage = job.write("lineage", ledger_lineage(job.db)).result()
        summary = job.write_table(
            lineage.groupBy("destination", "gifttype").agg(*_ledger_totals())
        )
        require_matching_totals(summary, job.db.table("gifts"))
        return summary


def household_giving_summary(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Sum the migrated outright gifts per household and year, counting a couple's joint gift once."""
    with Job("household_giving_summary", spark, source_dir, options) as job:
        job.stage(householders, accounts, screened_outright_lines)
        job.stage(elected_heads, loaded_gifts)
        job.stage(households, gift_soft_credits)
        return job.result(household_giving(job.db))


def approx_gift_amount_quantiles(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Profile the distribution of ledger amounts by gift type and year, as a baseline for validating migrated data."""
    with Job("approx_gift_amount_quantiles", spark, source_dir, options) as job:
        return job.result(amount_quantiles(job.db))


def pledge_balance_reconciliation(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Report migrated pledges whose balance does not reconcile with their payments or installments."""
    with Job("pledge_balance_reconciliation", spark, source_dir, options) as job:
        job.stage(*PLEDGE_BASICS)
        return job.findings(unbalanced_pledges(job.db))


def unallocated_gift_report(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Report, per fund, the migrated gift amounts that are unallocated because the fund is not migrated."""
    with Job("unallocated_gift_report", spark, source_dir, options) as job:
        job.stage(screened_outright_lines, accounts)
        return job.findings(unallocated_funds(job.db))
