"""Fuzzy name matching within edit distance 1, for free-text employer names and duplicate persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import project
from giftferry.functions.dates import PLACEHOLDER_YEAR, as_date
from giftferry.functions.text import normalize_name
from giftferry.operators.similarity import near_duplicate_pairs, within_one_edit
from giftferry.plans.career.employment import HAS_NO_EMPLOYER_ID
from giftferry.plans.common.entities import named_persons
from giftferry.plans.common.target import accounts
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot, shared


@shared
def typed_employers(db: Snapshot) -> DataFrame:
    """Return normalized free-text employer names from jobs without an employer id, with their ``job_count``."""
    employer_names = project(
        db.table("jobs").filter(HAS_NO_EMPLOYER_ID), name=normalize_name("jobsconame")
    )
    return (
        employer_names.groupBy("name")
        .agg(F.count("*").alias("job_count"))
        .filter("name <> ''")
    )


@shared
def organization_names(db: Snapshot) -> DataFrame:
    """Return the normalized names of loaded organizations, keeping the account with the lowest id for each name."""
    entities = project(db.table("corebio"), entity_id="coreid")
    organizations = (
        accounts(db)
        .filter("contact_id IS NULL")
        .join(entities, "entity_id", "left_semi")
    )
    return (
        organizations.groupBy(normalize_name("account_name").alias("name"))
        .agg(
            F.min("account_id").alias("account_id"),
            F.min_by("account_name", "account_id").alias("account_name"),
        )
        .filter("name <> ''")
    )


def employer_matches(db: Snapshot) -> DataFrame:
    """Match each free-text employer name to the closest organization within edit distance 1, if any."""
    candidate_pairs = within_one_edit(
        typed_employers(db), organization_names(db), "name"
    )
    best_matches = (
        candidate_pairs.join(
            organization_names(db).withColumnRenamed("name", "right_text"), "right_text"
        )
        .groupBy(F.col("left_text").alias("name"))
        .agg(F.min(F.struct("distance", "account_id", "account_name")).alias("closest"))
    )
    return (
        typed_employers(db)
        .join(best_matches, "name", "left")
        .selectExpr(
            "name AS typed_name",
            "job_count",
            "closest.account_id",
            "closest.account_name",
            "closest.distance",
        )
    )


@shared
def dated_persons(db: Snapshot) -> DataFrame:
    """Return persons with a non-placeholder birth date and both a first and last name, with the names lowercased."""
    has_required_fields = (
        f"year(corebirthd) <> {PLACEHOLDER_YEAR} AND namefirst <> '' AND namelast <> ''"
    )
    return project(
        named_persons(db).filter(has_required_fields),
        "entity_id",
        birth_date=as_date("corebirthd"),
        surname=F.lower("namelast"),
        first_name=F.lower("namefirst"),
    )


def employer_name_matching(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Match free-text employers on unlinked jobs to loaded organizations, so that fewer jobs need the placeholder."""
    with Job("employer_name_matching", spark, source_dir, options) as job:
        job.stage(typed_employers, organization_names)
        return job.result(employer_matches(job.db))


def duplicate_person_pairs(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """List all pairs of persons with the same birth date and surname whose first names are within edit distance 1."""
    with Job("duplicate_person_pairs", spark, source_dir, options) as job:
        job.stage(dated_persons)
        pairs = near_duplicate_pairs(
            dated_persons(job.db),
            "entity_id",
            "first_name",
            block=["birth_date", "surname"],
        )
        return job.result(pairs.drop("surname"))
