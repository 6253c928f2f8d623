"""Household membership, head-of-household selection and the corresponding target records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import (
    case_when,
    flag,
    is_in_codes,
    project,
    map_values,
    same,
)
from giftferry.functions.dates import as_date
from giftferry.functions.money import GRAND_TOTAL_TYPE
from giftferry.functions.text import replace_blank, format_template, is_not_blank
from giftferry.operators.lookups import keep_matching, lookup, filter_unreferenced
from giftferry.plans.common.entities import IS_PERSON, preferred_names
from giftferry.plans.common.target import (
    HOUSEHOLD_RECORD_TYPE,
    PERSON_RECORD_TYPE,
    account_records,
    accounts,
    record_type_id,
    record_type_problems,
    record_types,
    resolve_ids,
)
from giftferry.plans.giving.lines import lifetime_giving
from giftferry.plans.job import Job
from giftferry.plans.people.accounts import INDIVIDUAL_CATEGORY
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot, shared

# Relationship roles: spouse, life partner, surviving spouse, deceased spouse.
SPOUSE_ROLES = ("sp", "lp", "ssp", "dsp")
SURVIVING, DECEASED = "ssp", "dsp"


@shared
def latest_spouse_edges(db: Snapshot) -> DataFrame:
    """Return each entity's last modified spouse edge. Edges need not be mutual: A may point to B, and B to C."""
    edges = db.table("relation", *SPOUSE_ROLES).filter("relid IS NOT NULL")
    latest_sql = "max(struct(reldate, relkey, relisa AS own_role, relwhose AS partner_role, relrelatid AS partner_id))"
    latest_edges = edges.groupBy("relid").agg(
        F.expr(f"{latest_sql} AS edge"), F.expr("count(*) AS edge_count")
    )
    return latest_edges.selectExpr("relid AS person_id", "edge.*", "edge_count").drop(
        "reldate"
    )


@shared
def householders(db: Snapshot) -> DataFrame:
    """Return entities eligible for a household: those with a known constituency and a preferred name."""
    decoded = db.decode(db.table("corebio"), ["constituency"], constituency="coreconst")
    entities = project(
        decoded,
        "constituency",
        "deathid",
        "coresex",
        entity_id="coreid",
        is_person=F.expr(IS_PERSON),
    )
    return entities.join(preferred_names(db), "entity_id")


def _score_householders(db: Snapshot) -> DataFrame:
    """Score each householder on the head selection rules that do not depend on the partner. Higher ranks first."""
    scores = F.expr(f"""struct(deathid IS NULL AS living,
                   constituency = 'Alumni' AS alumnus,
                   constituency <> 'Friend' AS not_friend,
                   CAST(coalesce(given, 0) AS {GRAND_TOTAL_TYPE}) AS giving,
                   coresex <=> 'M' AS male)""")
    return project(
        householders(db).join(lifetime_giving(db), "entity_id", "left"),
        "entity_id",
        standing=scores,
    )


@shared
def elected_heads(db: Snapshot) -> DataFrame:
    """Select the head of household for each current spouse edge and record the deciding rule.

    A rule applies only when the partners' values differ, so both edges of a couple always yield the same head. A
    partner without an id is never selected.
    """
    scores = _score_householders(db)
    edges = latest_spouse_edges(db).filter("person_id IS DISTINCT FROM partner_id")
    couples = lookup(
        edges.join(scores.toDF("person_id", "own"), "person_id"),
        scores.toDF("partner_id", "other"),
        "partner_id",
    ).filter("partner_id IS NULL OR other IS NOT NULL")

    def is_surviving_spouse(role_col: str, other_role_col: str) -> Column:
        return is_in_codes(role_col, SURVIVING) & is_in_codes(other_role_col, DECEASED)

    operands = {
        rule: (
            (
                is_surviving_spouse("own_role", "partner_role"),
                is_surviving_spouse("partner_role", "own_role"),
            )
            if rule == "role"
            else (F.col(f"own.{rule}"), F.col(f"other.{rule}"))
        )
        for rule in db.settings.head_rules
    }
    no_id = F.col("partner_id").isNull()
    cases = [
        (no_id, "no_id", True),
        *((own != other, rule, own > other) for rule, (own, other) in operands.items()),
    ]
    evaluated = couples.withColumns(
        {
            "decided_by": case_when(
                [(cond, rule) for cond, rule, _ in cases], "lower_id"
            ),
            "leads": case_when(
                [(cond, is_head) for cond, _, is_head in cases],
                F.expr("person_id < partner_id"),
            ),
        }
    )
    return evaluated.selectExpr(
        "person_id",
        "relkey",
        "if(leads, person_id, partner_id) AS head_id",
        "if(leads, partner_id, person_id) AS second_id",
        "decided_by",
        "if(leads, own.giving, other.giving) AS head_giving",
        "if(leads, coalesce(other.giving, 0), own.giving) AS second_giving",
    )


def _couples(db: Snapshot) -> DataFrame:
    """Return both member ids for each spouse edge, using the synthesized spouse's key for a partner without an id."""
    return elected_heads(db).selectExpr(
        "head_id", "coalesce(second_id, concat(head_id, 'S')) AS second_id"
    )


@shared
def household_roster(db: Snapshot) -> DataFrame:
    """Return distinct couples as ``head_id`` and ``second_id``, plus a head-only row for each unpaired person."""
    couples = _couples(db)
    people = project(householders(db).filter("is_person"), head_id="entity_id")
    singles = filter_unreferenced(people, "head_id", couples, ["head_id", "second_id"])
    return couples.distinct().unionByName(singles, allowMissingColumns=True)


@shared
def households(db: Snapshot) -> DataFrame:
    """Return one row per head with both members' account ids. A head of multiple couples keeps the lowest second id."""
    by_head = household_roster(db).groupBy("head_id")
    heads = by_head.agg(
        F.min("second_id").alias("second_id"), F.count("*").alias("pair_count")
    )
    with_primary_account = resolve_ids(
        db, heads, "head_id", "left", primary_account_id="account_id"
    )
    with_accounts = resolve_ids(
        db, with_primary_account, "second_id", "left", secondary_account_id="account_id"
    )
    return with_accounts.withColumn("external_id", format_template("{head_id}H"))


def household_accounts(db: Snapshot) -> DataFrame:
    """Build household account records, each named after its head."""
    names = project(
        householders(db), "nameformn", "nameplural", "namecsalut", head_id="entity_id"
    )
    return project(
        households(db).join(names, "head_id"),
        "external_id",
        "head_id",
        "second_id",
        "pair_count",
        household_name=format_template("{nameformn} Household"),
        formal_name="nameplural",
        salutation="namecsalut",
        formal_name_override=is_not_blank("nameplural"),
        salutation_override=is_not_blank("namecsalut"),
        **same("primary_account_id", "secondary_account_id"),
        record_type_id=record_type_id(db, "Account", HOUSEHOLD_RECORD_TYPE),
    )


def synthesized_spouses(db: Snapshot) -> DataFrame:
    """Build a person record for each current partner without an id. Partners of alumni get the Friend role."""
    edges_without_partner_id = (
        latest_spouse_edges(db)
        .filter("partner_id IS NULL")
        .select("person_id", "relkey")
    )
    spouses = project(
        householders(db), "constituency", "namelast", person_id="entity_id"
    )
    partners = (
        edges_without_partner_id.join(spouses, "person_id")
        .join(db.table("relation").filter("relrelatid IS NULL"), "relkey")
        .withColumn("external_id", format_template("{person_id}S"))
    )
    return project(
        resolve_ids(db, partners, "external_id", "left", account_id="account_id"),
        "external_id",
        first_name="relfirst",
        middle_name="relmiddle",
        last_name=replace_blank("rellast", F.col("namelast")),
        salutation="reltitle",
        suffix="relsuffix",
        description="relcomm",
        birth_date=as_date("relbirthdt"),
        deceased=is_in_codes("relwhose", DECEASED),
        gender=map_values("relsex", {"M": "Male", "F": "Female"}),
        constituent_role=map_values(
            "constituency", {"Alumni": "Friend"}, F.col("constituency")
        ),
        donor_category=F.lit(INDIVIDUAL_CATEGORY),
        record_type_id=record_type_id(db, "Account", PERSON_RECORD_TYPE),
        account_id="account_id",
        created_at="relcrdate",
        modified_at="reldate",
    )


def target_households(db: Snapshot) -> DataFrame:
    """Return the target accounts that have the household record type."""
    household_types = record_types(db).filter(
        F.col("record_name") == HOUSEHOLD_RECORD_TYPE
    )
    return keep_matching(
        account_records(db), household_types, {"record_type_id": "target_id"}
    )


def household_members(db: Snapshot) -> DataFrame:
    """Build membership records for the primary and secondary contacts of each migrated household."""
    members = (
        target_households(db)
        .filter("external_id IS NOT NULL")
        .selectExpr(
            "target_id AS household_account_id",
            """stack(2,
                     'Primary Household Contact', concat(external_id, 'p'), primary_member_id,
                     'Secondary Household Contact', concat(external_id, 's'), secondary_member_id
               ) AS (member_role, external_id, member_id)""",
        )
    )
    contacts = (
        account_records(db)
        .filter("contact_id IS NOT NULL")
        .select("target_id", "contact_id")
    )
    matched = lookup(members, contacts, {"member_id": "target_id"}, "inner")
    return project(
        matched,
        "household_account_id",
        "member_role",
        "external_id",
        "contact_id",
        is_active=F.lit(True),
    )


def nonperson_households(db: Snapshot) -> DataFrame:
    """Return households headed by an organization, one row per spouse edge that treats it as a person."""
    organizations = project(
        account_records(db).filter("contact_id IS NULL"),
        "record_type_id",
        head_account_id="target_id",
        head_id="external_id",
        head_name="record_name",
    )
    candidates = project(
        account_records(db),
        household_account_id="target_id",
        household_name="record_name",
        head_account_id="primary_member_id",
    )
    head_types = project(
        record_types(db), record_type_id="target_id", head_record_type="record_name"
    )
    org_households = lookup(
        lookup(candidates, organizations, "head_account_id", "inner"),
        head_types,
        "record_type_id",
    )
    edges = db.table("relation", *SPOUSE_ROLES)
    joined = lookup(
        project(edges, "relkey", spouse_role="relisa", head_id="relid"),
        org_households,
        "head_id",
        "inner",
    )
    head_cols = ("head_account_id", "head_id", "head_name", "head_record_type")
    return project(
        joined,
        "household_account_id",
        "relkey",
        "spouse_role",
        "household_name",
        *head_cols,
    )


def current_spouses(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """List each entity's latest spouse edge and flag whether the partner's latest edge points back."""
    with Job("current_spouses", spark, source_dir, options) as job:
        edges = latest_spouse_edges(job.db)
        with_partner_edge = lookup(
            edges,
            project(edges, partner_id="person_id", answer="partner_id"),
            "partner_id",
        )
        return job.result(
            project(
                with_partner_edge,
                *edges.columns,
                is_mutual=flag(F.expr("answer = person_id")),
            )
        )


def household_head_election(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Report each couple's head of household, the deciding rule and both partners' lifetime giving."""
    with Job("household_head_election", spark, source_dir, options) as job:
        return job.result(elected_heads(job.db))


def household_account_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Resolve couples and singles into households and migrate them; report heads of multiple couples for review."""
    with Job("household_account_load", spark, source_dir, options) as job:
        job.warn(
            "record_types",
            record_type_problems(job.db, "Account", HOUSEHOLD_RECORD_TYPE),
        )
        job.stage(householders, accounts)
        job.stage(elected_heads)
        job.stage(household_roster)
        table = job.publish(household_accounts(job.db))
        multi_partner_heads = table.filter("pair_count > 1")
        job.report(
            "several_partners",
            lookup(
                household_roster(job.db), multi_partner_heads, "head_id", "left_semi"
            ),
        )
        return table


def synthesized_spouse_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Create person accounts for partners without an id, including the account id if one exists in the target."""
    with Job("synthesized_spouse_load", spark, source_dir, options) as job:
        return job.publish(synthesized_spouses(job.db))


def stale_household_deletes(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """List existing target households, which must be deleted before the migrated ones are loaded."""
    with Job("stale_household_deletes", spark, source_dir, options) as job:
        table = job.write_table(
            project(
                target_households(job.db),
                account_id="target_id",
                external_id="external_id",
            )
        )
        job.export(table.select("account_id"))
        return table


def household_member_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Publish membership records for the primary and secondary contacts of each loaded household."""
    with Job("household_member_load", spark, source_dir, options) as job:
        return job.publish(household_members(job.db))


def nonperson_household_review(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """List target households headed by an organization that was recorded as a spouse."""
    with Job("nonperson_household_review", spark, source_dir, options) as job:
        return job.result(nonperson_households(job.db))


def multi_household_review(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """List people assigned to multiple households by the household load, so a reviewer can choose one."""
    with Job("multi_household_review", spark, source_dir, options) as job:
        couples = (
            _couples(job.db)
            .groupBy("head_id")
            .agg(F.min("second_id").alias("second_id"))
        )
        members = couples.selectExpr(
            "head_id", "explode(array(head_id, second_id)) AS entity_id"
        )
        membership_counts = members.groupBy("entity_id").agg(
            F.expr("count(*) AS household_count"),
            F.expr("bool_or(entity_id = head_id) AS heads_one"),
            F.expr("min(concat(head_id, 'H')) AS first_household_id"),
            F.expr("max(concat(head_id, 'H')) AS last_household_id"),
        )
        return job.findings(membership_counts.filter("household_count > 1"))
