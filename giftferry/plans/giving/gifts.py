"""Migration of outright gifts: lines, transactions, fund allocations and soft credits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import (
    is_in_codes,
    literal_table,
    fill_null,
    project,
    same,
)
from giftferry.functions.dates import as_date, format_date
from giftferry.functions.money import GRAND_TOTAL_TYPE, grand_total, money_sum
from giftferry.functions.text import blank_to_null, format_template
from giftferry.operators.ledger import share_of_parent, soft_credits
from giftferry.operators.lookups import (
    drop_matching,
    lookup,
    possibly_matching,
    split_possibly_matching,
)
from giftferry.operators.quality import (
    DataQualityError,
    filter_valid,
    reconcile_totals,
    rejected,
    add_reject_reason,
)
from giftferry.operators.totals import ControlTotals
from giftferry.plans.common.target import accounts, resolve_ids
from giftferry.plans.giving.funds import (
    migrated_campaign,
    with_appeal,
    with_designation,
)
from giftferry.plans.giving.lines import (
    IS_HEADER,
    OUTRIGHT,
    IS_PLEDGE_PAYMENT,
    join_lines,
    get_ledger_lines,
    candidate_primary_lines,
    with_transactions,
)
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot, shared

DEFAULT_PAYMENT_METHOD = "Check"
# Status assigned to received gifts and payments on load.
LOAD_STATUS = "Unpaid"

# Maps each transaction label to the header line's code column that it is decoded from.
HEADER_LABELS = {
    "class_1": "giftclass1",
    "class_2": "giftclass2",
    "data_source": "giftsource",
}

LINE_COLUMNS = (
    "giftkey",
    "xid",
    "is_primary",
    "donor_id",
    "fund",
    "amount",
    "stated_total",
)


def gift_type() -> Column:
    """Derive the target gift type from the donor account's ``contact_id``."""
    return F.expr("if(contact_id IS NULL, 'Organizational', 'Individual')")


@shared
def screened_outright_lines(db: Snapshot) -> DataFrame:
    """Resolve outright lines to transactions, excluding those superseded by pledge payments to avoid double counting."""
    pledge_payments = db.table("gifts").filter(IS_PLEDGE_PAYMENT)
    resolved_lines = with_transactions(db, get_ledger_lines(db, OUTRIGHT))
    candidate_lines, unmatched_lines = split_possibly_matching(
        resolved_lines, "giftkey", pledge_payments, "gifthnrkey"
    )
    return project(
        unmatched_lines.unionByName(
            drop_matching(candidate_lines, pledge_payments, {"giftkey": "gifthnrkey"})
        ),
        "giftkey",
        "xid",
        "is_primary",
        donor_id="giftid",
        fund="giftrest",
        amount="giftamount",
        stated_total="gifttotal",
        is_header=F.expr(f"({IS_HEADER} AND giftkey = xid) IS TRUE"),
        reason="reason",
    )


@shared
def outright_lines(db: Snapshot) -> DataFrame:
    """Return outright lines that resolve to a transaction, adding ``transaction_id`` as a string."""
    return filter_valid(screened_outright_lines(db)).withColumn(
        "transaction_id", format_template("{xid}")
    )


@shared
def screened_gifts(db: Snapshot) -> DataFrame:
    """Return one row per transaction with its total, header type and dates, donor account and any reject reason.

    Lines are aggregated before the joins so each is counted exactly once. The header's text columns are excluded.
    """
    transaction_totals = (
        outright_lines(db)
        .groupBy("xid")
        .agg(
            money_sum("amount").alias("amount"),
            F.count("*").alias("line_count"),
            F.bool_or("is_primary").alias("has_primary"),
        )
    )
    header_columns = (
        "giftallkey",
        "giftid",
        "gifttype",
        "gifteffdat",
        "giftcrdate",
        "giftdate",
    )
    gifts_with_header = join_lines(
        db,
        transaction_totals,
        project(db.table("gifts").filter(IS_HEADER), *header_columns, xid="giftkey"),
        "xid",
        "left",
    )
    donor_columns = {
        "donor_account_id": "account_id",
        **same("contact_id", "account_name"),
    }
    return add_reject_reason(
        resolve_ids(db, gifts_with_header, "giftid", "left", **donor_columns),
        no_primary_line=~F.col("has_primary"),
        no_header=F.col("giftallkey").isNull(),
        no_donor_account=F.col("donor_account_id").isNull(),
    )


@shared
def gift_transactions(db: Snapshot) -> DataFrame:
    """Map outright gifts to the target schema, plus ``line_count``. The appeal's campaign takes precedence."""
    valid_gifts = filter_valid(screened_gifts(db))
    non_outright_keys = project(
        valid_gifts.filter(~is_in_codes("gifttype", OUTRIGHT)), giftkey="xid"
    )
    header_details = (
        candidate_primary_lines(db, [OUTRIGHT], non_outright_keys)
        .filter(IS_HEADER)
        .drop(*valid_gifts.columns)
    )
    gifts = with_appeal(
        db,
        join_lines(
            db, valid_gifts, header_details.withColumnRenamed("giftkey", "xid"), "xid"
        ),
        "giftsolic",
    )
    decoded_gifts = db.decode(gifts, tender="gifttender", **HEADER_LABELS)
    return project(
        decoded_gifts.withColumn("given_on", format_date("gifteffdat", "MM/dd/yy")),
        external_id=format_template("{xid}"),
        donor_account_id="donor_account_id",
        gift_name=format_template("{account_name} {given_on} Outright Gift"),
        gift_type=gift_type(),
        amount="amount",
        status=F.lit(LOAD_STATUS),
        transaction_at="gifteffdat",
        processed_at="giftprocdt",
        payment_method=fill_null(blank_to_null("tender"), DEFAULT_PAYMENT_METHOD),
        anonymous=~is_in_codes("giftanon", "N"),
        appeal="appeal",
        campaign=fill_null("appeal_campaign", migrated_campaign(db, "giftcamp")),
        batch="giftbatch",
        check_number="giftchckno",
        comments="giftcomm",
        **same(*HEADER_LABELS),
        created_at="giftcrdate",
        modified_at="giftdate",
        line_count="line_count",
    )


@shared
def loaded_gifts(db: Snapshot) -> DataFrame:
    """Return only the migrated gift columns that downstream loads need, avoiding the cost of decoding the rest."""
    return project(
        filter_valid(screened_gifts(db)),
        "xid",
        "donor_account_id",
        transaction_id=format_template("{xid}"),
        total="amount",
        transaction_at="gifteffdat",
        created_at="giftcrdate",
        modified_at="giftdate",
    )


def rejected_gift_lines(db: Snapshot) -> DataFrame:
    """Return outright lines rejected by line-level or transaction-level validation."""
    columns = ("giftkey", "xid", "donor_id", "amount")
    rejected_gifts = rejected(screened_gifts(db), "xid")
    candidate_lines = possibly_matching(
        project(outright_lines(db), *columns), "xid", rejected_gifts, "xid"
    )
    transaction_level_rejects = lookup(candidate_lines, rejected_gifts, "xid", "inner")
    return rejected(screened_outright_lines(db), *columns).unionByName(
        transaction_level_rejects
    )


def gift_allocations(db: Snapshot) -> DataFrame:
    """Return one allocation per gift and migrated fund. Gifts with a zero total have no allocations."""
    lines = with_designation(db, outright_lines(db))
    return project(
        share_of_parent(lines, loaded_gifts(db), "xid", "designation"),
        external_id=format_template("{transaction_id}-{designation}"),
        **same("transaction_id", "designation", "amount", "percentage"),
        created_on=as_date("created_at"),
        modified_on=as_date("modified_at"),
    )


@shared
def gift_soft_credits(db: Snapshot) -> DataFrame:
    """Return a soft credit for each of a gift's joint donors who has a separate account."""
    joint_lines = outright_lines(db).filter("NOT is_primary")
    joint_gifts = possibly_matching(loaded_gifts(db), "xid", joint_lines, "xid")
    gifts = project(
        joint_gifts,
        "transaction_id",
        "total",
        donor_accounts=F.array("donor_account_id"),
    )
    return soft_credits(joint_lines, gifts, accounts(db))


def outright_gift_lines(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Assign a transaction id to each outright gift line and reject unresolved lines."""
    with Job("outright_gift_lines", spark, source_dir, options) as job:
        job.stage(screened_outright_lines)
        job.reject(
            rejected(screened_outright_lines(job.db), "giftkey", "donor_id", "amount")
        )
        return job.result(project(outright_lines(job.db), *LINE_COLUMNS))


def _write_reconciled_gifts(job: Job, output_name: str) -> tuple[DataFrame, DataFrame]:
    """Write gifts and rejects. Return the gifts and a row of control totals, raising if the totals do not reconcile.

    Staged, loaded and rejected line counts and amounts are collected during the writes.
    """
    line_counts = {
        "staged": F.count("*"),
        "loaded": fill_null(F.sum("line_count"), 0),
        "rejected": F.count("*"),
    }
    control_totals = {
        dataset: ControlTotals(lines=count, amount=grand_total("amount"))
        for dataset, count in line_counts.items()
    }
    job.stage(
        screened_outright_lines,
        accounts,
        totals={screened_outright_lines: control_totals["staged"]},
    )
    job.stage(screened_gifts)
    rejects_future = job.reject(
        control_totals["rejected"].watch(rejected_gift_lines(job.db))
    )
    table = job.write(
        output_name, control_totals["loaded"].watch(gift_transactions(job.db))
    ).result()
    written_dfs = screened_outright_lines(job.db), table, rejects_future.result()
    observed_totals = [
        totals.of(df) for totals, df in zip(control_totals.values(), written_dfs)
    ]

    metrics = {}
    for measure, data_type in {"lines": "bigint", "amount": GRAND_TOTAL_TYPE}.items():
        staged_total, loaded_total, rejected_total = values = [
            totals[measure] for totals in observed_totals
        ]
        if staged_total != loaded_total + rejected_total:
            raise DataQualityError(
                f"Gifts do not add up in {measure}: {dict(zip(control_totals, map(str, values)))}"
            )
        metrics |= {
            f"{dataset}_{measure} {data_type}": value
            for dataset, value in zip(control_totals, values)
        }
    metrics["balanced boolean"] = True
    return table, literal_table(job.spark, ", ".join(metrics), [list(metrics.values())])


def gift_transaction_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate outright gifts, combining each gift's split and joint lines into one transaction.

    Nothing is exported unless the staged line count and amount exactly equal the loaded plus rejected totals.
    """
    with Job("gift_transaction_load", spark, source_dir, options) as job:
        table, totals = _write_reconciled_gifts(job, "table")
        export_df = table.drop("line_count")
        job.export(export_df)
        job.warn_of_repeated_ids(table)
        job.report("control_totals", totals)
        return export_df


def gift_control_totals(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Dry-run the outright gift load without exporting; return staged, loaded and rejected line counts and amounts."""
    with Job("gift_control_totals", spark, source_dir, options) as job:
        return job.result(_write_reconciled_gifts(job, "staging/gifts")[1])


def gift_allocation_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Allocate each migrated outright gift to its funds, by amount and percentage."""
    with Job("gift_allocation_load", spark, source_dir, options) as job:
        job.stage(screened_outright_lines)
        table = job.publish(gift_allocations(job.db))
        job.report("under_one_percent", table.filter("percentage < 1"))
        job.warn_of_repeated_ids(table)
        return table


def gift_soft_credit_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Soft-credit each joint donor of a migrated outright gift with the full gift amount."""
    with Job("gift_soft_credit_load", spark, source_dir, options) as job:
        job.stage(screened_outright_lines, accounts)
        table = job.publish(gift_soft_credits(job.db))
        job.warn_of_repeated_ids(table)
        return table


def gift_total_reconciliation(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Check the reliability of stated outright gift totals by reconciling them against summed line amounts."""
    with Job("gift_total_reconciliation", spark, source_dir, options) as job:
        job.stage(screened_outright_lines)
        lines = outright_lines(job.db)
        count_exprs = F.count("*").alias("lines"), F.count_if("is_header").alias(
            "header_lines"
        )
        job.report(
            "control_totals",
            lines.agg(*count_exprs, grand_total("amount").alias("amount")),
        )
        table = job.write_table(
            reconcile_totals(
                lines,
                "xid",
                "giftkey",
                "amount",
                "stated_total",
                header_included=F.col("is_header"),
            )
        )
        job.report(
            "differences",
            table.filter("difference <> 0").orderBy(
                F.abs("difference").desc(), "first_giftkey"
            ),
        )
        return table
