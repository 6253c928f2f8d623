"""Reference data for gifts: campaigns, appeals, funds and batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import (
    ColumnLike,
    is_in_codes,
    fill_null,
    project,
    map_values,
    same,
)
from giftferry.functions.money import money_sum
from giftferry.functions.text import (
    replace_blank,
    blank_to_null,
    format_template,
    truncate_text,
)
from giftferry.operators.cleanse import split_fixed_width
from giftferry.operators.lookups import lookup, lookup_or_default
from giftferry.operators.quality import max_lengths
from giftferry.plans.common.target import (
    record_type_id,
    record_type_problems,
    get_latest_records,
)
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot

# The target does not allow blank keys, so blank campaign and fund codes map to this default.
DEFAULT_KEY, DEFAULT_NAME = "default", "Default"

CAMPAIGN_RECORD_TYPE = "Fundraising Campaign"
CAMPAIGN_NAME_WIDTH = 80
LEDGER_ACCOUNT_LENGTH = 12


def _name_or_default(name: Column) -> Column:
    return map_values("table_code", {"": DEFAULT_NAME}, name)


def campaigns(db: Snapshot) -> DataFrame:
    """Return all campaigns, including unused ones. Names are truncated to fit the target; keys never are."""
    return project(
        db.codes.rows("campaigns"),
        external_id=replace_blank("table_code", DEFAULT_KEY),
        campaign_name=_name_or_default(truncate_text("table_val", CAMPAIGN_NAME_WIDTH)),
        is_active=is_in_codes("table_actv", "Y"),
        status=map_values("table_actv", {"Y": "In Progress"}, "Completed"),
        annual_fund=is_in_codes("table_code", *db.settings.annual_fund_campaigns),
        record_type_id=record_type_id(db, "Campaign", CAMPAIGN_RECORD_TYPE),
        created_at="table_date",
    )


def migrated_campaign(
    db: Snapshot, code: ColumnLike, default: str | None = None
) -> Column:
    """Return ``code`` if it matches a campaign key, otherwise ``default``."""
    campaign_keys = project(
        db.codes.rows("campaigns"), key=replace_blank("table_code", DEFAULT_KEY)
    )
    return lookup_or_default(code, db.codes.hint(campaign_keys), default)


def _appeals_with_campaign(db: Snapshot) -> DataFrame:
    appeals_df = db.codes.rows("solicitations").filter("table_code <> ''")
    return appeals_df.withColumn(
        "campaign", migrated_campaign(db, "sol_camp", DEFAULT_KEY)
    )


def appeals(db: Snapshot) -> DataFrame:
    """Return each appeal with its campaign, falling back to the default campaign."""
    return project(
        db.codes.decode(
            _appeals_with_campaign(db), fixed_code=("table_val", "appeal_fixes")
        ),
        external_id="table_code",
        appeal_name="table_val",
        source_code=F.coalesce("fixed_code", "table_code"),
        campaign="campaign",
        status=map_values("table_actv", {"Y": "Active"}, "Inactive"),
        description="table_type",
        campaign_year="sol_campyr",
        created_at="table_date",
    )


def with_appeal(db: Snapshot, df: DataFrame, code_column: str) -> DataFrame:
    """Add ``appeal`` and ``appeal_campaign`` by looking up ``code_column``; both are null for unmigrated appeals."""
    appeal_lookup = project(
        _appeals_with_campaign(db),
        "table_code",
        appeal="table_code",
        appeal_campaign="campaign",
    )
    return lookup(df, db.codes.hint(appeal_lookup), {code_column: "table_code"})


def _funds_with_goal(db: Snapshot) -> DataFrame:
    return db.decode(db.codes.rows("chart_of_accounts"), ["goal"], goal="chart_goal")


def designations(db: Snapshot) -> DataFrame:
    """Return funds with a known goal, parsing ledger segments from the credit account or else a full account number."""
    funds_with_purpose = db.decode(_funds_with_goal(db), purpose="chart_cfae")
    funds = db.codes.decode(
        funds_with_purpose, category=("purpose", "purpose_categories")
    )
    full_account_number = F.when(
        F.length("chart_acct") == LEDGER_ACCOUNT_LENGTH, F.col("chart_acct")
    )
    return project(
        split_fixed_width(
            funds,
            [F.col("chart_cred"), full_account_number],
            ledger_code_1=(1, 5),
            ledger_code_2=(7, 12),
        ),
        external_id=replace_blank("table_code", DEFAULT_KEY),
        fund_name=_name_or_default(F.col("table_val")),
        description="chart_sort",
        is_active=is_in_codes("table_actv", "Y"),
        category=fill_null("category", "Other Purposes"),
        **same("ledger_code_1", "ledger_code_2"),
        account_number=blank_to_null("chart_acct"),
        goal=blank_to_null("goal"),
        start_at="chart_strt",
        stop_at="chart_stop",
        created_at="table_date",
        comments=blank_to_null("table_comm"),
    )


def _match_designations(db: Snapshot, lines: DataFrame, how: str) -> DataFrame:
    designation_keys = db.codes.hint(
        project(
            _funds_with_goal(db), designation=replace_blank("table_code", DEFAULT_KEY)
        )
    )
    return lookup(
        lines.withColumn("designation", replace_blank("fund", DEFAULT_KEY)),
        designation_keys,
        "designation",
        how,
    )


def with_designation(db: Snapshot, lines: DataFrame) -> DataFrame:
    """Return lines whose ``fund`` is migrated, adding the fund's key as ``designation``."""
    return _match_designations(db, lines, "left_semi")


def without_designation(db: Snapshot, lines: DataFrame) -> DataFrame:
    """Return lines whose ``fund`` is null or not migrated."""
    return _match_designations(db, lines, "left_anti").drop("designation")


def gift_batches(db: Snapshot) -> DataFrame:
    """Return batch totals, with one row per clerk, batch and comment."""
    users = get_latest_records(db, "users", "external_username")
    owners = users.groupBy(F.col("external_username").alias("table_user")).agg(
        F.min("target_id").alias("owner_id")
    )
    entries = db.codes.rows("gift_batch_number").filter(
        "table_user IS NOT NULL AND table_val IS NOT NULL"
    )
    batches = lookup(entries, owners, "table_user").groupBy(
        format_template("{table_user}-{table_val}").alias("external_id"),
        F.col("table_comm").alias("description"),
        "owner_id",
    )
    return batches.agg(
        F.min("table_code").alias("first_code"),
        money_sum("table_amt2").alias("amount"),
        F.max("table_date").alias("last_processed_at"),
    ).select(
        "first_code",
        "external_id",
        "description",
        "owner_id",
        "amount",
        "last_processed_at",
    )


def campaign_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate the campaigns. The blank code becomes the default campaign."""
    with Job("campaign_load", spark, source_dir, options) as job:
        job.warn(
            "record_types",
            record_type_problems(job.db, "Campaign", CAMPAIGN_RECORD_TYPE),
        )
        return job.publish(campaigns(job.db))


def source_code_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate the appeals, which the target calls source codes."""
    with Job("source_code_load", spark, source_dir, options) as job:
        return job.publish(appeals(job.db))


def designation_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate the funds, which the target calls designations, with reporting category and ledger segments."""
    with Job("designation_load", spark, source_dir, options) as job:
        table = job.publish(designations(job.db))
        job.warn_of_repeated_ids(table)
        return table.drop("comments")


def gift_batch_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate the gift entry batches, setting each owner to the clerk's target user."""
    with Job("gift_batch_load", spark, source_dir, options) as job:
        table = job.publish(gift_batches(job.db))
        job.warn_of_repeated_ids(table)
        job.report("longest_texts", max_lengths(table, ["description"]))
        return table
