"""Postal addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import is_in_codes, project, same
from giftferry.functions.text import (
    concat_non_blank,
    format_template,
    strip_control_chars,
)
from giftferry.operators.cleanse import (
    apply_corrections,
    normalize_blanks,
    order_audit_dates,
    repair_sentinel_dates,
    seasonal_window,
)
from giftferry.operators.quality import (
    filter_valid,
    find_multiple_primaries,
    picklist_counts,
    require_empty,
    add_reject_reason,
)
from giftferry.operators.ranking import deduplicate_by_key, flag_primary
from giftferry.plans.common.target import accounts
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.schemas import MONTH_FLAGS
from giftferry.sources.snapshot import Snapshot

# Regex matching the labels of non-postal address types.
NOT_POSTAL = "E-Mail|Internet|Phone"
# The address types that the target accepts.
TARGET_ADDRESS_TYPES = ("Home", "Other", "Mailing", "Billing", "Shipping")

ADDRESS_COLUMNS = ("street", "city", "state", "postal_code", "country")
SEASON_COLUMNS = ("start_month", "start_day", "end_month", "end_day")


def cleanse_addresses(db: Snapshot, addresses: DataFrame) -> DataFrame:
    """Add ``ADDRESS_COLUMNS``, effective dates and audit dates, cleansed to meet the target's requirements."""
    decoded = normalize_blanks(
        db.decode(addresses, state="addrplace", country="addrcntry"), "state", "country"
    )
    with_fixes = db.codes.decode(
        decoded,
        new_state=("state", "state_fixes"),
        new_country=("country", "country_fixes"),
    )
    standardized = with_fixes.withColumns(
        {
            "street": strip_control_chars(
                concat_non_blank("\n", "addrline1", "addrline2", "addrline3")
            ),
            "city": F.col("addrcity"),
            "state": F.coalesce("new_state", "state"),
            "postal_code": F.col("addrzipcod"),
            "country": F.coalesce("new_country", "country"),
            "active_from": F.col("addrstart"),
            "active_to": F.col("addrstop"),
            "created_at": F.col("addrcrdate"),
            "modified_at": F.col("addrdate"),
        }
    )
    corrected = apply_corrections(standardized, "city", db.settings.city_fixes)
    return order_audit_dates(
        repair_sentinel_dates(corrected, "active_from", "active_to")
    )


def validate_addresses(db: Snapshot) -> DataFrame:
    """Return all addresses with their ``usage_type`` and a reject ``reason`` for unknown-type, non-postal or empty rows."""
    return add_reject_reason(
        db.decode(db.table("address"), usage_type="addrtype"),
        unknown_type=F.col("usage_type").isNull(),
        not_postal=F.col("usage_type").rlike(NOT_POSTAL),
        empty=F.expr(
            "concat_ws('', addrline1, addrline2, addrline3, addrcity, addrplace, addrzipcod, addrcntry) = ''"
        ),
    )


def postal_addresses(db: Snapshot) -> DataFrame:
    """Return the non-empty postal addresses of loaded owners.

    The primary is chosen from mailing addresses not marked former, preferring deliverable, then in-season, then latest.
    """
    valid_addresses = filter_valid(validate_addresses(db))
    in_season = is_in_codes(MONTH_FLAGS[db.settings.as_of.month - 1], "Y")
    ranked = flag_primary(
        deduplicate_by_key(valid_addresses, "addrkey"),
        key="addrkey",
        by="addrid",
        order=[
            is_in_codes("addrlocatr", "g").desc(),
            in_season.desc(),
            F.desc("addrdate"),
            "addrkey",
        ],
        among=valid_addresses.filter(
            "addrmc1 = 'Y' AND NOT startswith(usage_type, 'Former')"
        ),
        groups=project(accounts(db), addrid="entity_id", parent_id="account_id"),
    )
    decoded = db.decode(
        cleanse_addresses(db, ranked), locator="addrlocatr", data_source="addrsource"
    )
    usage = F.col("usage_type")
    return project(
        seasonal_window(
            normalize_blanks(decoded, "locator", "data_source"), MONTH_FLAGS
        ),
        external_id=format_template("{addrkey}"),
        **same("parent_id", "usage_type"),
        address_type=F.when(usage.isin(*TARGET_ADDRESS_TYPES), usage).otherwise(
            "Other"
        ),
        **same("is_primary", *ADDRESS_COLUMNS),
        county="addrcounty",
        **same(
            "locator",
            "data_source",
            "active_from",
            "active_to",
            *SEASON_COLUMNS,
            "created_at",
            "modified_at",
        ),
    )


def _require_one_primary(addresses: DataFrame) -> None:
    require_empty(
        find_multiple_primaries(addresses, "parent_id"),
        "Owners have several primary addresses",
    )


def address_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate cleansed postal addresses with their seasonal windows and at most one primary address per owner."""
    with Job("address_load", spark, source_dir, options) as job:
        table = job.publish(postal_addresses(job.db), check=_require_one_primary)
        job.warn_of_repeated_ids(table)
        job.report("picklists", picklist_counts(table, ["county", "locator"]))
        return table


def address_cleanup(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Cleanse all addresses: concatenate street lines, strip control characters, and correct place names and dates."""
    with Job("address_cleanup", spark, source_dir, options) as job:
        cleansed = cleanse_addresses(
            job.db, deduplicate_by_key(job.db.table("address"), "addrkey")
        )
        columns = (
            "addrkey",
            *ADDRESS_COLUMNS,
            "active_from",
            "active_to",
            "created_at",
            "modified_at",
        )
        return job.result(project(cleansed, *columns))


def address_seasonal_windows(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """List seasonal addresses with the first and last day of their seasonal window."""
    with Job("address_seasonal_windows", spark, source_dir, options) as job:
        seasons = project(
            seasonal_window(job.db.table("address"), MONTH_FLAGS),
            "addrkey",
            *SEASON_COLUMNS,
        )
        return job.result(
            seasons.filter(
                "start_month IS NOT NULL OR end_month IS NOT NULL"
            ).distinct()
        )
