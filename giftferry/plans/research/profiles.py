"""Prospect research jobs: track which entities have research data and build their profiles for the target system."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import listed, project, same
from giftferry.functions.text import format_template
from giftferry.operators.changes import update_where, upsert
from giftferry.operators.quality import require_primary_key
from giftferry.operators.ranking import assign_ordinals, first_per_group
from giftferry.plans.common.entities import preferred_names
from giftferry.plans.common.target import accounts
from giftferry.plans.job import Job, with_result_columns
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.clustered import preview
from giftferry.sources.snapshot import Snapshot, shared

# Source tables that contain prospect research. In the attribute table, only the prospect group qualifies.
RESEARCH_SOURCES = (
    "attribute",
    "customprospect",
    "demogrph",
    "donor",
    "finance",
    "media",
    "rating",
    "research_source",
    "screener",
)
PROSPECT_ATTRIBUTE_GROUP = "pt"

PROFILE_ID = "rp_{entity_id}"
PROVISIONAL_PREFIX = "MOCK-"


def prospect_rows(research_df: DataFrame) -> DataFrame:
    """Filter the research table to prospect research rows."""
    prospect_filter = (
        f"source_table <> 'attribute' OR attrgroup = '{PROSPECT_ATTRIBUTE_GROUP}'"
    )
    return research_df.filter(F.col("source_table").isin(*RESEARCH_SOURCES)).filter(
        prospect_filter
    )


def aggregate_presence(research_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per entity with ``in_<source>`` flags and its earliest created and latest modified dates.

    A single aggregation replaces a separate merge per source. ``research_df`` may be a streaming DataFrame.
    """
    return (
        prospect_rows(research_df)
        .filter("ownerid IS NOT NULL")
        .groupBy(F.col("ownerid").alias("entity_id"))
        .agg(
            *(
                F.expr(f"bool_or(source_table = '{source}') AS in_{source}")
                for source in RESEARCH_SOURCES
            ),
            F.expr("min(crdate) AS date_added"),
            F.expr("max(moddate) AS date_modified"),
            *extra_aggs,
        )
    )


def merge_presence(existing_df: DataFrame, research_df: DataFrame) -> DataFrame:
    """Upsert research rows into an existing presence table. The merge is order-independent and idempotent."""
    flag_rules = {f"in_{source}": F.greatest for source in RESEARCH_SOURCES}
    on_match = {**flag_rules, "date_added": F.least, "date_modified": F.greatest}
    return upsert(
        existing_df, aggregate_presence(research_df), "entity_id", on_match
    ).select(existing_df.columns)


@shared
def presence(db: Snapshot) -> DataFrame:
    """Build the presence table from the full snapshot."""
    return aggregate_presence(db.table("research", *RESEARCH_SOURCES))


@shared
def profile_owners(db: Snapshot) -> DataFrame:
    """Return entities with an account, plus their preferred name if ``is_named``. A profile requires both."""
    names_df = project(
        preferred_names(db),
        "entity_id",
        "namekey",
        first_name="namefirst",
        last_name="namelast",
    )
    return project(
        accounts(db).join(names_df, "entity_id", "left"),
        "entity_id",
        "account_id",
        "first_name",
        "last_name",
        is_named=F.col("namekey").isNotNull(),
    )


@shared
def research_profiles(db: Snapshot) -> DataFrame:
    """Build one profile per eligible researched entity, taking attributes and dates from its donor row, if any."""
    donors_df = db.table("research", "donor").withColumnRenamed("ownerid", "entity_id")
    profiles_df = (
        presence(db)
        .join(profile_owners(db).filter("is_named"), "entity_id")
        .join(
            first_per_group(donors_df, "entity_id", [F.desc("rowkey")]),
            "entity_id",
            "left",
        )
    )
    return project(
        db.decode(
            profiles_df,
            profile_type="donrlook1",
            profile_phase="donrlook2",
            low_high="donrlook3",
        ),
        external_id=format_template(PROFILE_ID),
        **same(
            "account_id",
            "first_name",
            "last_name",
            "profile_type",
            "profile_phase",
            "low_high",
        ),
        custom_date="donrdate1",
        created_at=F.coalesce("crdate", "date_added"),
        modified_at=F.coalesce("moddate", "date_modified"),
    )


def research_orphans(db: Snapshot) -> DataFrame:
    """Return researched entities that have no account, including their names for manual lookup."""
    orphans_df = presence(db).join(accounts(db), "entity_id", "left_anti")
    return project(
        orphans_df.join(preferred_names(db), "entity_id", "left"),
        "entity_id",
        external_id=format_template(PROFILE_ID),
        first_name="namefirst",
        last_name="namelast",
        created_at="date_added",
        modified_at="date_modified",
    )


def unprofiled_entities(db: Snapshot) -> DataFrame:
    """Return researched entities that are ineligible for a profile, with the rejection ``reason``."""
    unnamed_df = presence(db).join(
        profile_owners(db).filter("NOT is_named"), "entity_id", "left_semi"
    )
    orphan_rejects_df = research_orphans(db).withColumn("reason", F.lit("no_account"))
    unnamed_rejects_df = project(
        unnamed_df, "entity_id", reason=F.lit("no_preferred_name")
    )
    return orphan_rejects_df.unionByName(unnamed_rejects_df, allowMissingColumns=True)


def fill_provisional_ids(load_df: DataFrame) -> DataFrame:
    """Add ``ordinal``, the row number ordered by external id, and a provisional ``id`` derived from it."""
    numbered_df = assign_ordinals(
        with_result_columns(load_df), ["external_id"], "ordinal"
    )
    return numbered_df.withColumn(
        "id", format_template(PROVISIONAL_PREFIX + "{ordinal}")
    )


def clear_provisional_ids(load_df: DataFrame) -> DataFrame:
    """Set the result columns to null on rows with a provisional id. Ids assigned by the target are preserved."""
    return update_where(
        load_df, F.col("id").startswith(PROVISIONAL_PREFIX), id=None, error=None
    ).drop("ordinal")


def research_table_census(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Count the rows and distinct owners in each prospect research source."""
    with Job("research_table_census", spark, source_dir, options) as job:
        counts_df = (
            prospect_rows(job.db.table("research"))
            .groupBy("source_table")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("ownerid").alias("owner_count"),
            )
        )
        all_sources_df = listed(spark, "source_table", RESEARCH_SOURCES).join(
            counts_df, "source_table", "left"
        )
        return job.result(all_sources_df.fillna(0))


def research_presence_merge(
    spark: SparkSession,
    source_dir: str,
    options: RunOptions = DEFAULTS,
    further_sources: Sequence[str] = (),
) -> DataFrame:
    """Build the presence table, which records the research sources each entity appears in and when it was first added.

    If ``further_sources`` is given, only those sources are read and upserted into the table in the output directory:
    matched entities are updated, new ones are inserted and the rest are left unchanged.
    """
    with Job("research_presence_merge", spark, source_dir, options) as job:
        df = job.db.table("research", *further_sources)
        existing_df = job.earlier_table() if further_sources else None
        result_df = job.write_table(
            aggregate_presence(df)
            if existing_df is None
            else merge_presence(existing_df, df)
        )
        require_primary_key(result_df, "entity_id")
        return result_df


def research_orphan_report(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """List the entities that have research data but no account in the target."""
    with Job("research_orphan_report", spark, source_dir, options) as job:
        return job.write_table(research_orphans(job.db))


def research_profile_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate one research profile per researched entity, rejecting entities that lack an account or a name."""
    with Job("research_profile_load", spark, source_dir, options) as job:
        job.stage(presence, accounts, preferred_names)
        job.reject(unprofiled_entities(job.db))
        return job.publish_tracked(research_profiles(job.db))


def provisional_load_ids(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Assign provisional ids to the research profiles to allow a dry run of the loads that reference them.

    The ``rehearsal`` output is the load table with these ids; the published table and load file omit them.
    """
    with Job("provisional_load_ids", spark, source_dir, options) as job:
        job.stage(research_profiles)
        provisional_df = fill_provisional_ids(research_profiles(job.db))
        dry_run_future = job.write("rehearsal", provisional_df)
        job.publish(clear_provisional_ids(provisional_df))
        return project(
            dry_run_future.result(), "external_id", "ordinal", provisional_id="id"
        )


def research_profile_preview(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Build the research profiles and return the first 100 by external id for review before loading."""
    with Job("research_profile_preview", spark, source_dir, options) as job:
        staging_options = replace(options, output_dir=job.path("staging"))
        return job.result(
            preview(
                research_profile_load(spark, source_dir, staging_options), "external_id"
            )
        )
