"""Pre-load checks: join key integrity, multiple primary records and the picklist values the target must accept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import fill_null, project, union_all
from giftferry.functions.text import format_template
from giftferry.operators.quality import key_violations, picklist_counts
from giftferry.plans.career.employment import linked_employment
from giftferry.plans.common.entities import PREFERRED_NAME
from giftferry.plans.common.target import accounts
from giftferry.plans.contact.addresses import postal_addresses
from giftferry.plans.contact.emails import internet_addresses
from giftferry.plans.contact.phones import classified_phones
from giftferry.plans.giving.gifts import gift_transactions
from giftferry.plans.job import Job
from giftferry.plans.people.accounts import person_accounts
from giftferry.plans.people.roles import constituent_roles
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot

# Maps each load to its plan function and picklist fields.
PICKLISTS = {
    "person_account_load": (person_accounts, ("marital_status", "gender")),
    "constituent_role_load": (constituent_roles, ("role_type",)),
    "address_load": (postal_addresses, ("county", "locator")),
    "phone_load": (classified_phones, ("usage_type", "data_source", "restriction")),
    "email_load": (internet_addresses, ("usage_type", "data_source", "restriction")),
    "linked_employment_load": (linked_employment, ("industry", "division")),
    "gift_transaction_load": (gift_transactions, ("payment_method",)),
}


def find_invalid_join_keys(db: Snapshot) -> DataFrame:
    """Return null and duplicate values in the loads' join keys. Identical rows also count as duplicates."""
    checks = {
        "name_key": (db.table("entity_name"), "namekey"),
        "address_key": (db.table("address"), "addrkey"),
        "gift_key": (db.table("gifts"), "giftkey"),
        "contact_key": (
            db.table("contact_point"),
            format_template("{source_table}:{rowkey}"),
        ),
        "donor_owner": (db.table("research", "donor"), "ownerid"),
        "account_external_id": (db.table("target_extract", "accounts"), "external_id"),
    }
    return union_all(
        project(
            key_violations(project(df, key=key), "key"),
            check_name=F.lit(name),
            problem=F.expr("if(key IS NULL, 'null', 'repeated')"),
            key_value=fill_null(format_template("{key}"), ""),
            row_count="row_count",
        )
        for name, (df, key) in checks.items()
    )


def find_primary_conflicts(db: Snapshot) -> DataFrame:
    """Return owners with more than one name, address, email address or job flagged as primary."""
    checks = {
        "preferred_name": (
            db.table("entity_name"),
            f"nametype = '{PREFERRED_NAME}'",
            "nameid",
            "namekey",
        ),
        "mailing_address": (
            db.table("address"),
            "addrmc1 = 'Y' AND addrlocatr = 'g'",
            "addrid",
            "addrkey",
        ),
        "preferred_internet": (
            db.table("contact_point", "internetaddress"),
            "intpref = 'Y'",
            "ownerid",
            "rowkey",
        ),
        "current_job": (db.table("jobs"), "jobsstatus = 'act'", "jobsid", "jobskey"),
    }
    primary_records = union_all(
        project(df.filter(condition), check_name=F.lit(name), owner_id=owner, key=key)
        for name, (df, condition, owner, key) in checks.items()
    )
    return (
        primary_records.filter("owner_id IS NOT NULL")
        .groupBy("check_name", "owner_id")
        .agg(
            F.count_distinct("key").alias("marked_count"),
            F.min("key").alias("lowest_key"),
            F.max("key").alias("highest_key"),
        )
        .filter("marked_count > 1")
    )


def duplicate_key_audit(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Audit join keys for null and duplicate values. In strict mode, fail with a sample of the invalid keys."""
    with Job("duplicate_key_audit", spark, source_dir, options) as job:
        return job.findings(find_invalid_join_keys(job.db))


def multiple_primary_audit(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Find owners with multiple primary records, where the loads will have to choose one."""
    with Job("multiple_primary_audit", spark, source_dir, options) as job:
        return job.findings(find_primary_conflicts(job.db))


def picklist_values(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """List the picklist values used by the loads so they can be configured in the target beforehand."""
    with Job("picklist_values", spark, source_dir, options) as job:
        job.stage(accounts)
        counts = {
            load: job.report(load, picklist_counts(plan(job.db), fields))
            for load, (plan, fields) in PICKLISTS.items()
        }
        reports = [
            future.result().selectExpr(f"'{load}' AS load_name", "*")
            for load, future in counts.items()
        ]
        return job.result(union_all(reports))
