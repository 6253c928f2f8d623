"""Phone numbers from the legacy phone table and the three phone slots on each address."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import (
    case_when,
    is_in_codes,
    project,
    map_values,
    same,
)
from giftferry.functions.dates import timestamp_ntz_literal
from giftferry.functions.text import (
    blank_to_null,
    format_template,
    truncate_text,
    is_not_blank,
)
from giftferry.operators.cleanse import order_audit_dates
from giftferry.operators.quality import (
    filter_valid,
    picklist_counts,
    rejected,
    add_reject_reason,
)
from giftferry.operators.reshape import union_by_key, unpivot_slots
from giftferry.plans.common.target import resolve_ids
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot, shared

# Regex matching the labels of phone types that are not actually phone numbers.
NOT_A_PHONE = "E-Mail|Internet"

# Address type codes, grouped by the usage type of their phone numbers.
HOME_ADDRESS_TYPES = ("a", "af", "s", "w", "altf", "email", "emailf", "www", "pf", "")
BUSINESS_ADDRESS_TYPES = ("b", "bf", "alb", "emab")
FORMER_ADDRESS_TYPES = ("af", "bf")

ADDRESS_SLOTS = {
    "phone_number": ("addrphone", "addraltph", "addrfaxph"),
    "phnrest": ("addrph1rst", "addrph2rst", "addrph3rst"),
}
FAX_SLOT = 3

# Maps usage types to target phone types.
PHONE_TYPES = {"Home": "Home", "Former Home": "Home", "Cell Phone": "Mobile"}
DO_NOT_TEXT = "Do Not Text"
NUMBER_WIDTH = 40
DOMESTIC_DIGITS = 10


@shared
def screened_listed_phones(db: Snapshot) -> DataFrame:
    """Return the phone table rows, with a reject ``reason`` on those that cannot be loaded."""
    decoded = db.decode(db.table("contact_point", "phone"), usage_type="phntype")
    usage = F.col("usage_type")
    reject_rules = {
        "unknown_type": usage.isNull(),
        "not_a_phone": usage.rlike(NOT_A_PHONE),
    }
    return project(
        add_reject_reason(
            decoded, no_number=~is_not_blank("phnnumber"), **reject_rules
        ),
        external_id=format_template("{rowkey}"),
        owner_id="ownerid",
        phone_number="phnnumber",
        created_at="crdate",
        modified_at="moddate",
        **same(
            "usage_type",
            "phnrest",
            "phnchk1",
            "srccode",
            "phntxt4",
            "phndate1",
            "reason",
        ),
    )


@shared
def screened_address_phones(db: Snapshot) -> DataFrame:
    """Unpivot address phone numbers to one row per slot, deriving the usage type from the slot and address type."""
    slots = unpivot_slots(db.table("address"), ADDRESS_SLOTS)
    is_fax = F.col("slot") == FAX_SLOT
    address_type = F.col("addrtype")
    label = F.col("label")
    usage_rules = [
        (is_fax & address_type.isin(*FORMER_ADDRESS_TYPES), "Former Fax"),
        (is_fax, "Direct Fax"),
        (address_type.isin(*HOME_ADDRESS_TYPES), "Home"),
        (address_type.isin(*BUSINESS_ADDRESS_TYPES), "Business"),
    ]
    return project(
        add_reject_reason(
            db.decode(slots, label="addrtype"), unknown_type=label.isNull()
        ),
        external_id=format_template("addr_{slot}_{addrkey}"),
        owner_id="addrid",
        created_at="addrcrdate",
        modified_at="addrdate",
        usage_type=case_when(usage_rules, default=label),
        **same("phone_number", "phnrest", "reason"),
    ).distinct()


def consolidated_phones(db: Snapshot) -> DataFrame:
    """Union the phone table with address phone numbers that have no exact match in it on owner and number."""
    table_phones = filter_valid(screened_listed_phones(db))
    address_phones = filter_valid(screened_address_phones(db))
    return db.decode(
        union_by_key(table_phones, address_phones, ["owner_id", "phone_number"]),
        restriction="phnrest",
    )


def classified_phones(db: Snapshot) -> DataFrame:
    """Return loaded owners' phones with target flags. None is primary; former numbers end the day before ``as_of``."""
    resolved = resolve_ids(
        db, consolidated_phones(db), "owner_id", parent_id="account_id"
    )
    number = F.col("phone_number")
    usage = F.col("usage_type")
    do_not_text = is_in_codes("restriction", DO_NOT_TEXT)
    return project(
        order_audit_dates(db.decode(resolved, data_source="srccode")),
        "external_id",
        "parent_id",
        "usage_type",
        telephone_number=truncate_text(number, NUMBER_WIDTH),
        international_number=F.when(
            F.length(F.translate(number, "() -.", "")) > DOMESTIC_DIGITS, number
        ),
        phone_type=map_values("usage_type", PHONE_TYPES),
        is_fax=usage.isin("Direct Fax", "Former Fax"),
        is_business=usage.contains("Business"),
        is_personal=~usage.contains("Business"),
        is_primary=F.lit(False),
        is_sms=is_in_codes("phnchk1", "Y"),
        do_not_text=do_not_text,
        restriction=F.when(~do_not_text, blank_to_null("restriction")),
        data_source=blank_to_null("data_source"),
        comments=blank_to_null("phntxt4"),
        verified_at="phndate1",
        active_to=F.when(
            usage.startswith("Former"),
            timestamp_ntz_literal(db.settings.as_of - timedelta(days=1)),
        ),
        **same("created_at", "modified_at"),
    )


def phone_consolidation(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Merge the phone table with the address phone slots. The phone table takes precedence for duplicates."""
    with Job("phone_consolidation", spark, source_dir, options) as job:
        columns = (
            "external_id",
            "owner_id",
            "phone_number",
            "usage_type",
            "restriction",
            "created_at",
            "modified_at",
        )
        return job.result(project(consolidated_phones(job.db), *columns))


def phone_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate all phone numbers, rejecting rows with a missing number or an unknown or non-phone type."""
    with Job("phone_load", spark, source_dir, options) as job:
        phones = screened_listed_phones(job.db).unionByName(
            screened_address_phones(job.db), allowMissingColumns=True
        )
        job.reject(rejected(phones, "external_id", "owner_id", "phone_number"))
        table = job.publish(classified_phones(job.db))
        job.report(
            "picklists",
            picklist_counts(table, ["usage_type", "data_source", "restriction"]),
        )
        return table
