"""Relations between people and the role pairs they require in the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import project, same, sql_text
from giftferry.functions.text import format_template
from giftferry.operators.cleanse import fill_interval_start
from giftferry.operators.lookups import drop_matching, lookup
from giftferry.operators.quality import filter_valid, rejected, add_reject_reason
from giftferry.plans.common.target import accounts, get_latest_records, resolve_ids
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot, shared

IS_FAMILY_EDGE = "relisagrp = 'f' AND relwhogrp = 'f'"

# Role pairs that occur in the source data but are logically impossible.
IMPOSSIBLE_PAIRS = (
    ("Child", "Ex-Wife"),
    ("Daughter", "Grandmother"),
    ("Father", "Niece"),
    ("Parent", "Brother"),
    ("Parent", "Niece"),
    ("Sister", "Father"),
    ("Son", "Brother"),
    ("Uncle", "Aunt"),
)

EDGE = ("relkey", "relrevkey", "relid", "relrelatid", "relisa", "relwhose")
ROLE_NAMES = ("role_name", "related_role_name")


def _with_role_names(db: Snapshot, edges: DataFrame) -> DataFrame:
    return db.decode(
        edges, ROLE_NAMES, role_name="relisa", related_role_name="relwhose"
    )


def _resolve_person_ids(
    db: Snapshot, edges: DataFrame, how: str = "inner"
) -> DataFrame:
    with_ids = resolve_ids(
        db,
        edges,
        "relid",
        how,
        "person",
        account_id="account_id",
        contact_id="contact_id",
    )
    return resolve_ids(
        db,
        with_ids,
        "relrelatid",
        how,
        "person",
        related_account_id="account_id",
        related_contact_id="contact_id",
    )


def role_pair_frequencies(db: Snapshot) -> DataFrame:
    """Count edges per pair of known roles, most frequent first, and map each pair to its target object."""
    counts = (
        db.table("relation")
        .groupBy("relisa", "relwhose")
        .agg(F.count("*").alias("edge_count"))
    )
    is_employment = F.col("role_name").contains("Empl") | F.col(
        "related_role_name"
    ).contains("Empl")
    return project(
        _with_role_names(db, counts),
        role_code="relisa",
        related_code="relwhose",
        role_label="role_name",
        related_label="related_role_name",
        edge_count="edge_count",
        target_object=F.when(is_employment, "PersonEmployment").otherwise(
            "Unmapped Location"
        ),
    ).orderBy(F.desc("edge_count"))


@shared
def screened_role_pairs(db: Snapshot) -> DataFrame:
    """Validate the distinct family role pairs used between loaded persons.

    Of two reciprocal pairs, only the one with the higher role code first is kept.
    """
    canonical_edges = db.table("relation").filter(
        f"{IS_FAMILY_EDGE} AND relisa >= relwhose"
    )
    pairs = (
        _with_role_names(db, _resolve_person_ids(db, canonical_edges))
        .select(*ROLE_NAMES)
        .distinct()
    )
    impossible_sql = ", ".join(
        f"({sql_text(role)}, {sql_text(related)})" for role, related in IMPOSSIBLE_PAIRS
    )
    return add_reject_reason(
        pairs,
        impossible_pair=F.expr(f"(role_name, related_role_name) IN ({impossible_sql})"),
    )


def family_role_pairs(db: Snapshot) -> DataFrame:
    """Return the approved role pairs. The target creates the inverse pair when the two roles differ."""
    return project(
        filter_valid(screened_role_pairs(db)),
        *ROLE_NAMES,
        pair_name=format_template("{role_name}-{related_role_name}_CCR"),
        create_inverse=F.expr("role_name <> related_role_name"),
    )


def contact_relations(db: Snapshot) -> DataFrame:
    """Return edges between two loaded persons with an approved role pair. The target creates the reciprocals."""
    decoded = _with_role_names(db, db.table("relation").filter("relrevkey IS NOT NULL"))
    approved_edges = lookup(
        decoded, filter_valid(screened_role_pairs(db)), ROLE_NAMES, "left_semi"
    )
    edges = _resolve_person_ids(db, approved_edges).filter(
        "account_id <> related_account_id"
    )
    return project(
        fill_interval_start(edges, "relstrtdat", "relstopdat", fallback="relstopdat"),
        external_id=format_template("{relkey}-{relrevkey}"),
        **same("contact_id", "related_contact_id", *ROLE_NAMES),
        start_at="relstrtdat",
        end_at="relstopdat",
        created_at=F.least("relcrdate", "reldate"),
        modified_at=F.greatest("relcrdate", "reldate"),
    )


@shared
def screened_relations(db: Snapshot) -> DataFrame:
    """Return every edge with the first ``reason``, if any, that ``contact_relations`` excludes it."""
    decoded = db.decode(
        db.table("relation"), role_name="relisa", related_role_name="relwhose"
    )
    approved_pairs = filter_valid(screened_role_pairs(db)).withColumn(
        "is_approved", F.lit(True)
    )
    validated = add_reject_reason(
        lookup(_resolve_person_ids(db, decoded, "left"), approved_pairs, ROLE_NAMES),
        unknown_role=F.expr("role_name IS NULL OR related_role_name IS NULL"),
        no_person_account=F.expr("account_id IS NULL OR related_account_id IS NULL"),
        self_edge=F.expr("account_id = related_account_id"),
        pair_not_approved=F.expr("is_approved IS NULL"),
        no_mirror_key=F.expr("relrevkey IS NULL"),
    )
    return project(validated, *EDGE, "reason")


def unmigrated_relations(db: Snapshot) -> DataFrame:
    """Return edges that are neither loaded nor recreated by the target as the reciprocal of a loaded edge."""
    join_keys = {"relkey": "relrevkey", "relid": "relrelatid", "relrelatid": "relid"}
    return drop_matching(
        rejected(screened_relations(db), *EDGE),
        filter_valid(screened_relations(db)),
        join_keys,
    )


def find_invalid_reciprocals(db: Snapshot) -> DataFrame:
    """Return edges between two ids whose reciprocal is missing or has mismatched keys, endpoints or roles."""
    reciprocals = project(
        db.table("relation"), relrevkey="relkey", mirror=F.struct(*EDGE)
    )
    edges = project(
        db.table("relation").filter("relid <> '' AND relrelatid <> ''"), *EDGE
    )
    validated = add_reject_reason(
        lookup(edges, reciprocals, "relrevkey"),
        no_mirror_key=F.expr("coalesce(relrevkey, 0) = 0"),
        mirror_lost=F.expr("mirror IS NULL"),
        not_mutual=F.expr("mirror.relrevkey IS DISTINCT FROM relkey"),
        other_ends=F.expr(
            "NOT (mirror.relid <=> relrelatid AND mirror.relrelatid <=> relid)"
        ),
        other_roles=F.expr(
            "NOT (mirror.relisa <=> relwhose AND mirror.relwhose <=> relisa)"
        ),
    )
    return rejected(validated, *EDGE)


def reciprocal_keys(db: Snapshot) -> DataFrame:
    """Derive each missing external id from the reciprocal's id by swapping the parts around the first hyphen."""
    relations = get_latest_records(db, "relations", "external_id", "inverse_id")
    without_key = project(
        relations.filter("external_id IS NULL"), "inverse_id", relation_id="target_id"
    )
    with_key = project(
        relations.filter("contains(external_id, '-')"),
        "target_id",
        mirror_external_id="external_id",
    )
    key_parts = F.split("mirror_external_id", "-", 2)
    return project(
        lookup(without_key, with_key, {"inverse_id": "target_id"}, "inner"),
        "relation_id",
        "mirror_external_id",
        external_id=F.array_join(F.reverse(key_parts), "-"),
    )


def relationship_mapping(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Write a draft mapping sheet with the frequency and target object of each relationship role pair."""
    with Job("relationship_mapping", spark, source_dir, options) as job:
        return job.write_table(role_pair_frequencies(job.db))


def family_role_pair_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate distinct family role pairs; reject those that are logically impossible."""
    with Job("family_role_pair_load", spark, source_dir, options) as job:
        job.stage(screened_role_pairs)
        job.reject(rejected(screened_role_pairs(job.db), *ROLE_NAMES))
        return job.publish(family_role_pairs(job.db))


def contact_relation_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate person-to-person relations that have an approved role pair."""
    with Job("contact_relation_load", spark, source_dir, options) as job:
        job.stage(accounts)
        job.stage(screened_role_pairs)
        return job.publish(contact_relations(job.db))


def reciprocal_key_update(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Build the update file that backfills external ids on reciprocal relations created by the target."""
    with Job("reciprocal_key_update", spark, source_dir, options) as job:
        return job.publish(reciprocal_keys(job.db))


def relation_mirror_audit(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Find edges with a missing or inconsistent reciprocal. Only one direction is loaded, so both must match."""
    with Job("relation_mirror_audit", spark, source_dir, options) as job:
        return job.findings(find_invalid_reciprocals(job.db))


def unmigrated_relation_report(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """List edges that will not exist in the target in either direction, with their reject reasons."""
    with Job("unmigrated_relation_report", spark, source_dir, options) as job:
        job.stage(accounts)
        job.stage(screened_role_pairs)
        job.stage(screened_relations)
        return job.result(unmigrated_relations(job.db))
