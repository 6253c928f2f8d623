"""Accounts for persons and organizations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import (
    ColumnLike,
    is_in_codes,
    match_patterns,
    fill_null,
    project,
    map_values,
    same,
)
from giftferry.functions.dates import as_date
from giftferry.functions.text import blank_to_null, concat_non_blank, is_not_blank
from giftferry.operators.changes import upsert
from giftferry.operators.cleanse import normalize_blanks
from giftferry.operators.lookups import lookup, possibly_matching
from giftferry.operators.quality import max_lengths, picklist_counts
from giftferry.plans.common.entities import (
    IS_PERSON,
    NICKNAME,
    PREFERRED_NAME,
    PRESIDENT_SALUTATION,
    named_persons,
    persons,
)
from giftferry.plans.common.target import (
    PERSON_RECORD_TYPE,
    account_records,
    accounts,
    named_record_types,
    record_type_id,
    record_type_problems,
)
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot, shared

# Entity types of organizations: corporation, foundation, alumni class, and untyped.
ORGANIZATION_TYPES = ("C", "F", "AL", "")
ALUMNI_ORGANIZATION = "Alumni Organization"

# Maps legacy codes to target picklist values.
GENDERS = {"M": "Male", "F": "Female", "C": "Combined"}

# Maps LIKE patterns on the legacy ethnic group label to target picklist values.
ETHNICITIES = {
    "%Non%Hispanic%": "Not Hispanic/Latino",
    "Hispanic": "Hispanic/Latino",
    "N/A": "Unknown",
    "Unknown": "Unknown",
}
RACES = {
    "N/A": "Unknown",
    "Unknown": "Unknown",
    "Native American or Alaskan": "Native American/Alaska Native",
    "Asian": "Asian/Pacific Islander",
    "Native Hawaiian Pacific": "Asian/Pacific Islander",
    "White%": "Caucasian/White",
    "Black%": "African American/Black",
}
NON_RESIDENT = "International Student (Non-Resident Alien)"

# Donor categories for fundraising reports. Organizations are mapped by constituent code; government has no category.
ALUMNI_CATEGORY = "A. Alumni"
INDIVIDUAL_CATEGORY = "B. Nonalumni Individuals"
ORGANIZATION_CATEGORIES = {
    "G": "",
    "C": "D. Corporations",
    "CF": "D. Corporations",
    "F": "C. Foundations",
    "FF": "C. Foundations",
}
OTHER_ORGANIZATION_CATEGORY = "F. Other Organizations"

# An organization's record type is determined by its constituent code, falling back to its entity type.
RECORD_TYPE_BY_CONSTITUENCY = {"IN": "Educational Institution", "G": "Other"}
RECORD_TYPE_BY_ENTITY_TYPE = {"C": "Corporation", "F": "Foundation"}
DEFAULT_RECORD_TYPE = "Affiliated Organization"
ORGANIZATION_RECORD_TYPES = (
    *RECORD_TYPE_BY_CONSTITUENCY.values(),
    *RECORD_TYPE_BY_ENTITY_TYPE.values(),
    DEFAULT_RECORD_TYPE,
)

# The target auto-generates these names unless an override flag tells it to keep the loaded value.
NAME_OVERRIDES = {
    "nickname_override": "nickname",
    "formal_name_override": "nameformn",
    "formal_salutation_override": "namesalut",
    "president_salutation_override": "president_salutation",
}

# Columns included only in the written tables and their load files.
ORGANIZATION_EXTRAS = ("account_source", "display_title", *NAME_OVERRIDES)
PERSON_NOTES = {
    "years_attended": "coretext",
    "display_title": "corettlbar",
    "death_comment": "deathcomm",
}


def _with_names(db: Snapshot, entities: DataFrame, are_few: bool = False) -> DataFrame:
    """Add the latest preferred name fields, ``nickname`` and ``president_salutation``, using a single aggregation.

    Set ``are_few`` when ``entities`` is small, to filter out other entities' names before the shuffle.
    """

    def get_latest(value_expr: str, condition: str, alias: str) -> Column:
        return F.expr(
            f"max_by({value_expr}, namekey) FILTER (WHERE {condition}) AS {alias}"
        )

    name_struct = "struct(nametitle, namefirst, namemiddle, namelast, namesuffix, nameformn, namesalut)"
    names = db.table("entity_name").filter(
        F.col("nametype").isin(PREFERRED_NAME, NICKNAME, PRESIDENT_SALUTATION)
    )
    if are_few:
        names = possibly_matching(names, "nameid", entities, "coreid")
    latest_names = names.groupBy(F.col("nameid").alias("coreid")).agg(
        get_latest(name_struct, f"nametype = '{PREFERRED_NAME}'", "preferred"),
        get_latest(
            "namefirst", f"nametype = '{NICKNAME}' AND namefirst <> ''", "nickname"
        ),
        get_latest(
            "nameformn", f"nametype = '{PRESIDENT_SALUTATION}'", "president_salutation"
        ),
    )
    return entities.join(
        latest_names.select(
            "coreid", "preferred.*", "nickname", "president_salutation"
        ),
        "coreid",
        "left",
    )


def _decoded_persons(db: Snapshot) -> DataFrame:
    return db.decode(persons(db), ethnic_group="coreethnic", death_country="deathcntry")


def _picklist_details() -> dict[str, ColumnLike]:
    return {
        "ethnicity": match_patterns("ethnic_group", ETHNICITIES),
        "race": match_patterns("ethnic_group", RACES),
        "citizenship": map_values("ethnic_group", {NON_RESIDENT: NON_RESIDENT}),
        "death_location": concat_non_blank(
            " ", concat_non_blank(", ", "deathcity", "deathplace"), "death_country"
        ),
        "death_corroboration": concat_non_blank("; ", "deathnotif", "deathcorr"),
        "death_cause": blank_to_null("deathcause"),
        "class_year": blank_to_null("coreprefyr"),
        "alternate_id": blank_to_null("corealtid"),
    }


def person_accounts(db: Snapshot, **extra: ColumnLike) -> DataFrame:
    """Return every person with their latest names and decoded attributes, followed by the ``extra`` columns."""
    people = db.decode(
        _with_names(db, _decoded_persons(db)),
        marital_status="coremaritl",
        constituent_role="coreconst",
        account_source="coresource",
        industry="coreindust",
    )
    return project(
        normalize_blanks(
            people, "marital_status", "constituent_role", "account_source", "corecomm"
        ),
        external_id="coreid",
        last_name="namelast",
        first_name="namefirst",
        middle_name="namemiddle",
        suffix="namesuffix",
        salutation="nametitle",
        formal_name="nameformn",
        formal_salutation="namesalut",
        **same("nickname", "president_salutation"),
        **{flag: is_not_blank(name) for flag, name in NAME_OVERRIDES.items()},
        birth_date=as_date("corebirthd"),
        death_date=as_date("deathdecdt"),
        deceased=F.col("deathid").isNotNull(),
        gender=map_values("coresex", GENDERS),
        **same("marital_status", "constituent_role", "account_source"),
        description="corecomm",
        industry="industry",
        donor_category=map_values(
            "constituent_role", {"Alumni": ALUMNI_CATEGORY}, INDIVIDUAL_CATEGORY
        ),
        record_type_id=record_type_id(db, "Account", PERSON_RECORD_TYPE),
        created_at="corecrdate",
        modified_at="coredate",
        **extra,
    )


def organization_accounts(db: Snapshot) -> DataFrame:
    """Return every organization, with its non-blank name parts formatted as "last suffix, title first middle"."""
    organizations = db.table("corebio").filter(
        ~F.expr(IS_PERSON) & is_in_codes("coretbltyp", *ORGANIZATION_TYPES)
    )
    websites = (
        db.table("contact_point")
        .filter("contains(intaddress, 'www')")
        .groupBy(F.col("ownerid").alias("coreid"))
        .agg(F.min("intaddress").alias("website"))
    )
    fallback_record_type = map_values(
        "coretbltyp", RECORD_TYPE_BY_ENTITY_TYPE, DEFAULT_RECORD_TYPE
    )
    decoded_organizations = db.decode(
        _with_names(db, organizations, are_few=True).join(websites, "coreid", "left"),
        account_type="coreconst",
        industry="coreindust",
        account_source="coresource",
    ).withColumn(
        "record_name",
        map_values("coreconst", RECORD_TYPE_BY_CONSTITUENCY, fallback_record_type),
    )
    # Safe to broadcast: at most one row for each of the five record type names.
    record_type_ids = F.broadcast(
        named_record_types(db, "Account", ORGANIZATION_RECORD_TYPES)
    )
    surname = concat_non_blank(" ", "namelast", "namesuffix")
    forename = concat_non_blank(" ", "nametitle", "namefirst")
    return project(
        lookup(decoded_organizations, record_type_ids, "record_name"),
        external_id="coreid",
        account_name=fill_null(
            concat_non_blank(
                " ", concat_non_blank(", ", surname, forename), "namemiddle"
            ),
            "(No Name)",
        ),
        **same("account_type", "industry"),
        description="corecomm",
        donor_category=map_values(
            "coreconst", ORGANIZATION_CATEGORIES, OTHER_ORGANIZATION_CATEGORY
        ),
        **same("website", "record_type_id", "nickname"),
        formal_name="nameformn",
        formal_salutation="namesalut",
        president_salutation="president_salutation",
        created_at="corecrdate",
        modified_at="coredate",
        account_source=blank_to_null("account_source"),
        display_title=blank_to_null("corettlbar"),
        **{flag: is_not_blank(name) for flag, name in NAME_OVERRIDES.items()},
    )


def unclassified_entities(db: Snapshot) -> DataFrame:
    """Return entities that are neither persons nor organizations, such as funds and prizes."""
    unclassified = db.table("corebio").filter(
        ~F.expr(IS_PERSON) & ~is_in_codes("coretbltyp", *ORGANIZATION_TYPES)
    )
    return project(
        unclassified, "coreid", "coretbltyp", reason=F.lit("unrouted_entity_type")
    )


@shared
def alumni_and_home_accounts(db: Snapshot) -> DataFrame:
    """Return the few accounts that are alumni organizations (``is_alumni``) or match the home institution's name."""
    flags = {
        "is_alumni": is_in_codes("account_type", ALUMNI_ORGANIZATION),
        "is_home": is_in_codes("record_name", db.settings.home_institution),
    }
    return project(account_records(db), account_id="target_id", **flags).filter(
        "is_alumni OR is_home"
    )


def merge_person_accounts(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert ``source_df`` (``external_id``, ``account_name``) into ``target_df``, which also has ``account_id``.

    A null source name never overwrites an existing name in the target.
    """
    merged = upsert(
        target_df,
        source_df,
        "external_id",
        on_match={"account_name": lambda old, new: F.coalesce(new, old)},
    )
    previous_name = "before.account_name AS previous_name"
    return merged.selectExpr(
        "external_id", "action", "account_id", previous_name, "account_name"
    )


def person_account_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate every person. The written table and load file also include picklist details and free-text notes."""
    with Job("person_account_load", spark, source_dir, options) as job:
        job.warn(
            "record_types", record_type_problems(job.db, "Account", PERSON_RECORD_TYPE)
        )
        extra = _picklist_details() | {
            name: blank_to_null(source) for name, source in PERSON_NOTES.items()
        }
        table = job.publish(person_accounts(job.db, **extra))
        job.report(
            "picklists",
            picklist_counts(table, ["marital_status", "gender", "ethnicity", "race"]),
        )
        job.report("longest_texts", max_lengths(table, ["description", *extra]))
        return table.drop(*extra)


def person_picklist_details(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Map each person's ethnic group to the target's three picklists, and build the death detail columns."""
    with Job("person_picklist_details", spark, source_dir, options) as job:
        return job.result(
            project(
                _decoded_persons(job.db), external_id="coreid", **_picklist_details()
            )
        )


def organization_account_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate companies, foundations and other organizations, rejecting entities that match no account type."""
    with Job("organization_account_load", spark, source_dir, options) as job:
        job.warn(
            "record_types",
            record_type_problems(job.db, "Account", *ORGANIZATION_RECORD_TYPES),
        )
        job.reject(unclassified_entities(job.db))
        return job.publish(organization_accounts(job.db)).drop(*ORGANIZATION_EXTRAS)


def alumni_parent_links(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Build the update file that makes the home institution the parent of every alumni organization."""
    with Job("alumni_parent_links", spark, source_dir, options) as job:
        job.stage(alumni_and_home_accounts)
        alumni_df, home_df = (
            alumni_and_home_accounts(job.db).filter(flag)
            for flag in ("is_alumni", "is_home")
        )
        match_summary = home_df.selectExpr(
            "count(*) AS matches", "if(count(*) = 0, 'missing', 'ambiguous') AS problem"
        )
        job.warn("home_institution", match_summary.filter("matches <> 1"))
        return job.publish(
            project(
                alumni_df,
                "account_id",
                parent_id=home_df.select(F.min("account_id")).scalar(),
            )
        )


def account_delta_upsert(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Upsert the current snapshot's persons into the target's person accounts, exporting only inserts and updates."""
    with Job("account_delta_upsert", spark, source_dir, options) as job:
        loaded_accounts = accounts(job.db).filter("contact_id IS NOT NULL")
        target_df = project(
            loaded_accounts, "account_id", "account_name", external_id="entity_id"
        )
        full_name = concat_non_blank(" ", "namefirst", "namelast")
        source_df = project(
            named_persons(job.db, "left"),
            external_id="entity_id",
            account_name=full_name,
        )
        table = job.write_table(merge_person_accounts(target_df, source_df))
        job.export(
            table.filter("action IN ('insert', 'update')").select(
                "external_id", "account_id", "account_name"
            )
        )
        return table
