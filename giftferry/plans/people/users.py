"""Staff who need a user account in the target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import fill_null, project
from giftferry.functions.text import format_template
from giftferry.operators.lookups import keep_matching, lookup
from giftferry.operators.quality import filter_valid, rejected, add_reject_reason
from giftferry.operators.ranking import first_per_group
from giftferry.plans.common.target import get_latest_records
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot, shared

# Relationship roles of staff who manage a prospect.
MANAGER_ROLES = (
    "pm",
    "pmasst",
    "pmdir",
    "pmres",
    "pms",
    "pmsrd",
    "sm01",
    "sd01",
    "st01",
    "sv01",
    "gsol",
    "fpm",
)
FORMER_MAIL_TYPE = "feml"


def _logins(db: Snapshot) -> DataFrame:
    logins = db.codes.rows("userlist").filter("table_val IS NOT NULL")
    staff_logins = logins.filter(~F.col("table_val").isin(*db.settings.service_logins))
    return project(
        staff_logins, external_id="table_code", external_username="table_val"
    )


def _filter_to_staff(db: Snapshot, df: DataFrame, owner_col: str) -> DataFrame:
    """Semi-join to staff logins so the large table is filtered before it is shuffled."""
    staff_ids = db.codes.hint(_logins(db).select("external_id"))
    return lookup(
        df.withColumnRenamed(owner_col, "external_id"),
        staff_ids,
        "external_id",
        "left_semi",
    )


def _working_staff(db: Snapshot) -> DataFrame:
    managers = db.decode(db.table("relation", *MANAGER_ROLES), ["role"], role="relisa")
    owner_ids = project(managers, ownerid="relid").union(
        db.table("research", "solicitor", "tasks").select("ownerid")
    )
    return keep_matching(
        _logins(db), _filter_to_staff(db, owner_ids, "ownerid"), "external_id"
    )


def _campus_mail(db: Snapshot) -> DataFrame:
    campus_emails = db.table("contact_point").filter(
        F.col("intaddress").contains(db.settings.staff_mail_domain)
    )
    decoded = db.decode(
        _filter_to_staff(db, campus_emails, "ownerid"), ["usage"], usage="inttype"
    )
    sort_keys = [
        F.desc("intpref"),
        F.col("intstop").isNotNull(),
        F.col("inttype") == FORMER_MAIL_TYPE,
    ]
    preferred_emails = first_per_group(
        decoded, "external_id", [*sort_keys, "rowkey", "source_table"]
    )
    return project(preferred_emails, "external_id", mail="intaddress")


def _alias(first_name_col: str, last_name_col: str) -> Column:
    return F.expr(
        f"trim(lower(concat(left({first_name_col}, 1), left({last_name_col}, 4))))"
    )


@shared
def screened_staff_users(db: Snapshot) -> DataFrame:
    """Build and validate user records for prospect managers, solicitors and task owners.

    Values from an existing target user with the same last name take precedence.
    """
    all_names = _filter_to_staff(db, db.table("entity_name"), "nameid")
    names = first_per_group(all_names, "external_id", ["nametype", F.desc("namekey")])
    fields = ("first_name", "last_name", "email", "username", "is_active", "profile_id")
    by_surname = (
        get_latest_records(db, "users", *fields)
        .groupBy("last_name")
        .agg(
            F.count("*").alias("matches"),
            F.min(F.struct("target_id", *fields)).alias("known"),
        )
    )
    staff = (
        _working_staff(db)
        .join(
            project(names, "external_id", "namefirst", "namelast"),
            "external_id",
            "left",
        )
        .join(_campus_mail(db), "external_id", "left")
    )
    return project(
        add_reject_reason(
            lookup(staff, by_surname, {"namelast": "last_name"}),
            ambiguous_surname=F.col("matches") > 1,
        ),
        "external_id",
        "external_username",
        target_id=fill_null(F.col("known.target_id"), ""),
        first_name=F.coalesce("known.first_name", "namefirst"),
        last_name="namelast",
        email=F.coalesce("known.email", format_template("{mail}.inactive")),
        username=F.coalesce("known.username", "mail"),
        is_active=fill_null(F.col("known.is_active"), False),
        profile_id=fill_null(F.col("known.profile_id"), db.settings.new_user_profile),
        user_alias=F.coalesce(
            _alias("known.first_name", "known.last_name"),
            _alias("namefirst", "namelast"),
        ),
        reason="reason",
    )


def staff_user_upsert(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Build the staff user upsert file. New users are inactive; ambiguous last name matches are rejected."""
    with Job("staff_user_upsert", spark, source_dir, options) as job:
        job.stage(screened_staff_users)
        users = screened_staff_users(job.db)
        job.reject(rejected(users, "external_id", "external_username", "last_name"))
        return job.publish(filter_valid(users))
