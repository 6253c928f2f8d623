"""Trial load reconciliation: records to send, resend or delete, and locations that the target rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import fill_null, project, same, union_all
from giftferry.operators.lookups import drop_matching, lookup
from giftferry.operators.quality import unloaded_rows
from giftferry.plans.contact.addresses import postal_addresses
from giftferry.plans.delivery.results import apply_outcomes, load_outcomes
from giftferry.plans.job import Job
from giftferry.plans.research import dossier
from giftferry.plans.research.profiles import profile_owners
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot, shared

# The object type and plan of each load for which the target returns results.
REPAIRED_LOADS = {
    "address_load": ("Address", postal_addresses),
    "wealth_occurrence_load": ("Occurrence", dossier.wealth_occurrences),
    "note_occurrence_load": ("Occurrence", dossier.note_occurrences),
    "demographic_assessment_load": ("Assessment", dossier.demographic_assessments),
    "rating_assessment_load": ("Assessment", dossier.rating_assessments),
}
OBJECT_TYPES = sorted({object_type for object_type, _ in REPAIRED_LOADS.values()})
KEY_COLUMNS = ["object_type", "external_id"]
LOCATION_COLUMNS = ["state_name", "country_name"]


def _results(db: Snapshot, *object_types: str) -> DataFrame:
    return db.table("target_extract", "load_results").filter(
        F.col("object_type").isin(*object_types)
    )


@shared
def trial_outcomes(db: Snapshot) -> DataFrame:
    """Return the load outcome per key for ``OBJECT_TYPES``, including keys that are no longer in any load."""
    return load_outcomes(_results(db, *OBJECT_TYPES))


def repair_actions(db: Snapshot, current_df: DataFrame) -> DataFrame:
    """Return the actions that sync the target with ``current_df``, given each key's ``id``, ``error`` and ``attempts``."""
    sends_df = project(
        current_df.filter("id IS NULL"),
        *KEY_COLUMNS,
        target_id=F.lit(""),
        action=F.expr("if(attempts = 0, 'send', 'resend')"),
        load_name="load_name",
        kept_id="id",
        attempts="attempts",
        error_text="error",
    )
    created_df = (
        project(_results(db, *OBJECT_TYPES), *KEY_COLUMNS, "target_id")
        .dropna()
        .distinct()
    )
    unmatched_df = drop_matching(created_df, current_df, {"target_id": "id"})
    stale_df = lookup(
        unmatched_df, trial_outcomes(db).select(*KEY_COLUMNS, "attempts"), KEY_COLUMNS
    )
    deletes_df = lookup(
        stale_df,
        project(current_df, *KEY_COLUMNS, "load_name", kept_id="id"),
        KEY_COLUMNS,
    )
    action = F.expr("if(load_name IS NULL, 'delete_obsolete', 'delete_double')")
    return sends_df.unionByName(
        deletes_df.withColumn("action", action), allowMissingColumns=True
    )


def trial_load_repair(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Reconcile the address and research loads with the target's results to find what to send, resend or delete.

    Each load gets a folder with its ``unloaded`` rows by error and a ``retry`` file. ``deletes`` contains one file per
    object type, listing duplicate records and records whose key is no longer in any load.
    """
    with Job("trial_load_repair", spark, source_dir, options) as job:
        job.stage(profile_owners, trial_outcomes)
        outcomes_df, key_dfs = trial_outcomes(job.db), []
        futures = {
            name: job.write(
                f"{name}/table",
                apply_outcomes(
                    plan(job.db),
                    outcomes_df.filter(F.col("object_type") == object_type),
                ),
            )
            for name, (object_type, plan) in REPAIRED_LOADS.items()
        }
        for name, (object_type, _) in REPAIRED_LOADS.items():
            load_df = futures[name].result()
            job.write(f"{name}/unloaded", unloaded_rows(load_df))
            job.export(
                load_df.filter("id IS NULL").drop("attempts"), f"{name}/retry", name
            )
            labels = {"object_type": F.lit(object_type), "load_name": F.lit(name)}
            key_dfs.append(
                project(load_df, "external_id", "id", "error", "attempts", **labels)
            )

        actions_df = job.write_table(repair_actions(job.db, union_all(key_dfs)))
        for object_type in OBJECT_TYPES:
            deletes_df = actions_df.filter(
                (F.col("object_type") == object_type)
                & F.col("action").startswith("delete")
            )
            job.export(
                deletes_df.select("target_id").distinct(), f"deletes/{object_type}"
            )
        return actions_df


@shared
def address_attempts(db: Snapshot) -> DataFrame:
    """Return deduplicated address load attempts with their location and an ``is_accepted`` flag."""
    return project(
        _results(db, "Address"),
        **same("rowno", "external_id", "error_text"),
        **{name: fill_null(name, "") for name in LOCATION_COLUMNS},
        is_accepted=F.col("target_id").isNotNull(),
    ).distinct()


def load_errors_by_pattern(db: Snapshot) -> DataFrame:
    """Return one row per attempt and ``error_pattern`` found in its error message."""
    patterns = F.lit(sorted(set(db.settings.place_error_patterns))).cast(
        "array<string>"
    )
    exploded_df = (
        address_attempts(db)
        .filter("error_text IS NOT NULL")
        .withColumn("error_pattern", F.explode(patterns))
    )
    return exploded_df.filter("contains(error_text, error_pattern)").drop("is_accepted")


def load_errors_by_location(db: Snapshot) -> DataFrame:
    """Count rejections per error pattern and location.

    Each row also has the location's accepted count and the country most often accepted with its state.
    """
    accepted_df = address_attempts(db).filter("is_accepted")
    accepted_ids_df = accepted_df.select("external_id", "is_accepted").distinct()
    grouped_errors = lookup(
        load_errors_by_pattern(db), accepted_ids_df, "external_id"
    ).groupBy("error_pattern", *LOCATION_COLUMNS)
    error_counts_df = grouped_errors.agg(
        F.count("*").alias("attempt_count"),
        F.count_distinct("external_id").alias("address_count"),
        F.expr(
            "count(DISTINCT external_id) FILTER (WHERE is_accepted IS NULL) AS open_count"
        ),
    )
    accepted_counts_df = accepted_df.groupBy(*LOCATION_COLUMNS).agg(
        F.count("*").alias("accepted_count")
    )
    top_country = F.expr(
        "min_by(country_name, struct(-accepted_count, country_name)) AS usual_country"
    )
    top_country_df = (
        accepted_counts_df.filter("state_name <> '' AND country_name <> ''")
        .groupBy("state_name")
        .agg(top_country)
    )
    return lookup(
        lookup(error_counts_df, accepted_counts_df, LOCATION_COLUMNS),
        top_country_df,
        "state_name",
    ).fillna({"accepted_count": 0})


def refused_place_review(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Report the state and country pairs of rejected addresses, to identify states assigned to the wrong country."""
    with Job("refused_place_review", spark, source_dir, options) as job:
        job.stage(address_attempts)
        job.report("refused_attempts", load_errors_by_pattern(job.db))
        return job.result(load_errors_by_location(job.db))
