"""Constituent roles and alternate names for loaded accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import is_in_codes, project, same
from giftferry.functions.dates import as_date
from giftferry.functions.text import replace_blank, format_template
from giftferry.operators.quality import filter_valid, picklist_counts, add_reject_reason
from giftferry.operators.ranking import deduplicate_by_key
from giftferry.plans.common.target import resolve_ids
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot


def constituent_roles(db: Snapshot) -> DataFrame:
    """Build one role per loaded person. Blank roles default to Friend; former roles become Parent, status Former."""
    decoded = db.decode(db.table("corebio"), ["constituency"], constituency="coreconst")
    is_former = F.col("constituency").startswith("Former")
    return project(
        resolve_ids(db, decoded, "coreid", kind="person", account_id="account_id"),
        external_id=format_template("{coreid}ct"),
        account_id="account_id",
        role_type=F.when(is_former, "Parent").otherwise(
            replace_blank("constituency", "Friend")
        ),
        status=F.when(is_former, "Former").otherwise("Active"),
        is_primary=F.lit(True),
        created_at="corecrdate",
        modified_at="coredate",
    )


def validate_names(db: Snapshot) -> DataFrame:
    """Decode ``name_type`` for every name row and set a reject ``reason`` if the type is unknown."""
    return add_reject_reason(
        db.decode(db.table("entity_name"), name_type="nametype"),
        unknown_type=F.col("name_type").isNull(),
    )


def other_names(db: Snapshot) -> DataFrame:
    """Build name records for all loaded entities. Inactive names use their last modified date as the end date."""
    decoded = db.decode(
        deduplicate_by_key(filter_valid(validate_names(db)), "namekey"),
        name_source="namesource",
    )
    return project(
        resolve_ids(db, decoded, "nameid", account_id="account_id"),
        external_id=format_template("{namekey}"),
        **same("account_id", "name_type", "name_source"),
        prefix="nametitle",
        first_name="namefirst",
        middle_name="namemiddle",
        last_name="namelast",
        suffix="namesuffix",
        other_name="nameformn",
        plural_name="nameplural",
        salutation="namesalut",
        combined_salutation="namecsalut",
        comments="namecomm",
        ok_to_publish=is_in_codes("namepubfl", "Y"),
        start_date=as_date("namecrdate"),
        end_date=F.when(~is_in_codes("namedflag", "N"), as_date("namedate")),
        created_at="namecrdate",
        modified_at="namedate",
    )


def constituent_role_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Assign one primary constituent role to each loaded person."""
    with Job("constituent_role_load", spark, source_dir, options) as job:
        table = job.publish(constituent_roles(job.db))
        job.report("picklists", picklist_counts(table, ["role_type"]))
        return table


def other_name_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate all names of loaded entities, with their type, source and effective dates."""
    with Job("other_name_load", spark, source_dir, options) as job:
        table = job.publish(other_names(job.db))
        job.warn_of_repeated_ids(table)
        return table
