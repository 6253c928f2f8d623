"""Coverage audits that report which non-ledger records are not migrated, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import (
    case_when,
    is_in_codes,
    fill_null,
    project,
    same,
    union_all,
)
from giftferry.functions.dates import PLACEHOLDER_YEAR, timestamp_ntz_literal
from giftferry.functions.money import GRAND_TOTAL_TYPE
from giftferry.functions.text import format_template
from giftferry.operators.lookups import lookup
from giftferry.operators.quality import filter_valid, rejected, add_reject_reason
from giftferry.plans.career.employment import validate_jobs
from giftferry.plans.common.entities import IS_PERSON
from giftferry.plans.common.target import account_records, accounts, resolve_ids
from giftferry.plans.contact.addresses import validate_addresses
from giftferry.plans.contact.emails import validate_internet_addresses
from giftferry.plans.contact.phones import (
    screened_address_phones,
    screened_listed_phones,
)
from giftferry.plans.giving.lines import lifetime_giving
from giftferry.plans.job import Job
from giftferry.plans.people.accounts import ORGANIZATION_TYPES
from giftferry.plans.people.roles import validate_names
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot

# The created and last-modified timestamp columns of each legacy table.
AUDIT_DATES = {
    "corebio": ("corecrdate", "coredate"),
    "entity_name": ("namecrdate", "namedate"),
    "relation": ("relcrdate", "reldate"),
    "address": ("addrcrdate", "addrdate"),
    "contact_point": ("crdate", "moddate"),
    "school": ("schlcrdate", "schldate"),
    "jobs": ("jobscrdate", "jobsdate"),
    "gifts": ("giftcrdate", "giftdate"),
    "payments": ("paycrdate", "paydate"),
    "research": ("crdate", "moddate"),
}


def _validate_phones(db: Snapshot) -> DataFrame:
    """Validate every row of the phone table and every populated phone slot of an address."""
    listed_phones = screened_listed_phones(db)
    join_keys = ["owner_id", "phone_number"]
    address_phones = lookup(
        screened_address_phones(db),
        project(filter_valid(listed_phones), *join_keys, listed=F.lit(1)).distinct(),
        join_keys,
    )
    return listed_phones.unionByName(
        add_reject_reason(address_phones, already_in_phone_table=F.isnotnull("listed")),
        allowMissingColumns=True,
    )


def unmigrated_rows(db: Snapshot) -> DataFrame:
    """Return the names, addresses, phones, emails and jobs that are not loaded, each with its first reject reason."""
    jobs_with_employer = resolve_ids(
        db,
        validate_jobs(db),
        "jobscpnyid",
        "left",
        "organization",
        employer="account_id",
    )
    jobs = add_reject_reason(
        jobs_with_employer,
        no_employer_account=F.expr("jobscpnyid <> '' AND employer IS NULL"),
    )
    sources = {
        "name": (validate_names(db), format_template("{namekey}"), "nameid"),
        "address": (validate_addresses(db), format_template("{addrkey}"), "addrid"),
        "phone": (_validate_phones(db), "external_id", "owner_id"),
        "email": (
            validate_internet_addresses(db),
            format_template("{rowkey}"),
            "ownerid",
        ),
        "job": (jobs, "external_id", "jobsid"),
    }
    rows = union_all(
        project(
            validated,
            kind=F.lit(kind),
            external_id=key,
            owner_id=owner_col,
            reason="reason",
        )
        for kind, (validated, key, owner_col) in sources.items()
    )
    with_reasons = add_reject_reason(
        resolve_ids(db, rows, "owner_id", "left", **same("account_id", "contact_id")),
        no_account=F.expr("account_id IS NULL"),
        no_person_account=F.expr("kind = 'job' AND contact_id IS NULL"),
    )
    return rejected(with_reasons, "kind", "external_id", "owner_id").distinct()


def crosswalk_problems(db: Snapshot) -> DataFrame:
    """Return persons and organizations without exactly one account of the right type, with their lifetime giving."""
    expected_entities = db.table("corebio").filter(
        F.expr(IS_PERSON) | is_in_codes("coretbltyp", *ORGANIZATION_TYPES)
    )
    loaded_accounts = (
        account_records(db)
        .groupBy(F.col("external_id").alias("entity_id"))
        .agg(
            F.expr("count(*) AS accounts"),
            F.expr("max_by(contact_id IS NOT NULL, rowno) AS loaded_as_person"),
        )
    )
    checks = [
        (F.expr("accounts IS NULL"), "no_account"),
        (F.expr(f"loaded_as_person <> {IS_PERSON}"), "wrong_kind"),
        (F.expr("accounts > 1"), "several_accounts"),
    ]
    joined = expected_entities.withColumnRenamed("coreid", "entity_id").join(
        loaded_accounts, "entity_id", "left"
    )
    mismatches = joined.withColumn("problem", case_when(checks)).filter(
        "problem IS NOT NULL"
    )
    return project(
        mismatches.join(lifetime_giving(db), "entity_id", "left"),
        "entity_id",
        kind=F.expr(f"if({IS_PERSON}, 'person', 'organization')"),
        problem="problem",
        account_count=fill_null("accounts", 0),
        giving=fill_null("given", 0).cast(GRAND_TOTAL_TYPE),
    )


def count_invalid_audit_dates(db: Snapshot) -> DataFrame:
    """Count the rows per table whose audit timestamps are missing, out of order, placeholders or in the future."""
    dates = union_all(
        project(
            db.raw(name),
            table_name=F.lit(name),
            created=created_col,
            modified=modified_col,
        )
        for name, (created_col, modified_col) in AUDIT_DATES.items()
    )
    return dates.groupBy("table_name").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(created IS NULL OR modified IS NULL) AS missing"),
        F.expr("count_if(modified < created) AS reversed"),
        F.expr(
            f"count_if(year(least(created, modified)) <= {PLACEHOLDER_YEAR}) AS placeholder"
        ),
        F.count_if(
            F.greatest("created", "modified") > timestamp_ntz_literal(db.settings.as_of)
        ).alias("in_future"),
    )


def unmigrated_row_audit(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Report every name, address, phone, email and job that is excluded from its load."""
    with Job("unmigrated_row_audit", spark, source_dir, options) as job:
        job.stage(accounts)
        return job.result(unmigrated_rows(job.db))


def account_crosswalk_audit(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Find entities whose account is missing, duplicated or of the wrong type; all their records depend on it."""
    with Job("account_crosswalk_audit", spark, source_dir, options) as job:
        return job.findings(crosswalk_problems(job.db))


def audit_date_report(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Count the created and modified timestamps in each legacy table that the target would reject."""
    with Job("audit_date_report", spark, source_dir, options) as job:
        return job.result(count_invalid_audit_dates(job.db))
