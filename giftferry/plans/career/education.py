"""Migration plans for home and external degrees and their areas of study."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import (
    case_when,
    is_in_codes,
    match_patterns,
    fill_null,
    project,
    same,
)
from giftferry.functions.dates import (
    PLACEHOLDER_YEAR,
    date_from_parts,
    as_date,
    timestamp_ntz_literal,
)
from giftferry.functions.text import blank_to_null, format_template
from giftferry.operators.changes import update_from, update_where
from giftferry.operators.cleanse import impute_required, order_audit_dates
from giftferry.operators.lookups import keep_matching, lookup, filter_referenced
from giftferry.operators.quality import (
    filter_valid,
    picklist_counts,
    rejected,
    add_reject_reason,
)
from giftferry.operators.ranking import first_per_group, canonical_codes, flag_primary
from giftferry.operators.reshape import unpivot_slots
from giftferry.plans.common.target import (
    account_records,
    accounts,
    record_type_id,
    resolve_ids,
)
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot, shared

SUBJECT_SLOTS = ("schlcon1", "schlcon2", "schlcon3", "schlcon4")
MAJOR_SLOTS = (1, 3)

# Target degree types. DEGREE_TYPES is keyed by LIKE patterns matched against the degree name.
BACHELOR = "Bachelor's Degree"
DOCTORATE = "Doctoral Degree"
DEGREE_TYPES = {
    "%Master%": "Master's Degree",
    "%Doctor%": DOCTORATE,
    "%Certif%": "Certificate",
    "%Associate%": "Associate Degree",
}

INSTITUTION_TYPE = "Educational Institution"

# The target rejects legacy sentinel dates on credentials, so they are replaced with this date.
PLACEHOLDER_DATE = datetime(1975, 1, 1)
COMMENCEMENT_MONTH = "5"
IMPUTED_DATE_NOTE = "(Achieved Date is required. Placeholder added)"

# Columns included only in the output tables and their load files.
DEGREE_EXTRAS = ("degree_code", "degree_year", "issuer_name", "campus", "data_source")


@shared
def degree_catalog(db: Snapshot) -> DataFrame:
    """Classify degrees by type. Undergraduate degrees map to bachelor's and JD codes to doctoral, regardless of name."""
    type_overrides = [
        (F.expr("contains(table_val, 'Bachelor') OR table_type = 'u'"), BACHELOR),
        (F.col("table_code").contains("JD"), DOCTORATE),
    ]
    return project(
        db.codes.rows("degrees").filter("table_code <> ''"),
        external_id="table_code",
        degree_name="table_val",
        degree_type=case_when(
            type_overrides,
            default=fill_null(match_patterns("table_val", DEGREE_TYPES), "Other"),
        ),
        comments=blank_to_null("table_comm"),
        created_at="table_date",
    )


def _home_degrees(db: Snapshot) -> DataFrame:
    decoded = db.decode(db.table("school"), ["institution"], institution="schlinstit")
    return decoded.filter(F.col("institution") == db.settings.home_institution)


def _with_graduation(db: Snapshot, degrees: DataFrame) -> DataFrame:
    """Add the columns common to all degrees. ``school`` is the raw label and may be blank."""
    return db.decode(
        degrees, school="schlschool", data_source="schlsource"
    ).withColumns(
        {
            "graduation_date": date_from_parts("schldegyr", "schldegmn", "schldegdy"),
            "class_year": F.coalesce(
                blank_to_null("schlprefyr"), blank_to_null("schldegyr")
            ),
            "school_name": blank_to_null("school"),
            "data_source": blank_to_null("data_source"),
        }
    )


def _with_achieved_date(degrees: DataFrame) -> DataFrame:
    """Add the required ``achieved_date``, falling back to commencement in the degree year, then the creation date."""
    placeholder = timestamp_ntz_literal(PLACEHOLDER_DATE)
    ordered = order_audit_dates(degrees, "schlcrdate", "schldate")
    cleansed = update_where(
        ordered, F.year("schlcrdate") == PLACEHOLDER_YEAR, schlcrdate=placeholder
    )
    graduation_date = F.col("graduation_date")
    achieved_date = F.when(
        F.year(graduation_date) == PLACEHOLDER_YEAR, as_date(placeholder)
    ).otherwise(graduation_date)
    commencement = date_from_parts("schldegyr", F.lit(COMMENCEMENT_MONTH), F.lit("1"))
    return impute_required(
        cleansed.withColumns(
            {"achieved_date": achieved_date, "comments": blank_to_null("schlcomm")}
        ),
        "achieved_date",
        fallbacks=[commencement, as_date("schlcrdate")],
        notes="comments",
        note=IMPUTED_DATE_NOTE,
    )


def home_credentials(db: Snapshot) -> DataFrame:
    """Return home degrees of loaded persons, flagging the earliest as primary. Degree codes are case-insensitive."""
    ranked = flag_primary(
        _home_degrees(db), "schlkey", "schlid", ["schldegyr", "schlkey"]
    )
    resolved = resolve_ids(db, ranked, "schlid", kind="person", contact_id="contact_id")
    deduped = first_per_group(
        degree_catalog(db).withColumn("folded", F.upper("external_id")),
        "folded",
        ["external_id"],
    )
    catalog = db.codes.hint(
        project(
            deduped, "folded", "degree_name", "degree_type", degree_code="external_id"
        )
    )
    degrees = lookup(
        resolved.withColumn("folded", F.upper("schldegree")), catalog, "folded"
    )
    decoded = db.decode(_with_graduation(db, degrees), campus="schlcampus")
    return project(
        _with_achieved_date(decoded),
        external_id=format_template("{schlkey}"),
        contact_id="contact_id",
        degree_name=fill_null("degree_name", "Unknown"),
        degree_type=fill_null("degree_type", "Unknown"),
        **same("graduation_date", "class_year", "school_name", "is_primary"),
        status=F.when(
            F.col("school") != db.settings.no_degree_school, "Conferred Degree"
        ),
        **same("achieved_date", "comments"),
        created_at="schlcrdate",
        modified_at="schldate",
        degree_code="degree_code",
        degree_year=blank_to_null("schldegyr"),
        issuer_name="institution",
        campus=blank_to_null("campus"),
        data_source="data_source",
    )


@shared
def institution_matches(db: Snapshot) -> DataFrame:
    """Match referenced institutions to accounts by name, assigning one new external id per unmatched name.

    Institutions whose label equals their code are treated as unnamed and excluded.
    """
    institutions = project(
        db.codes.rows("institutions").filter("table_val <> table_code"),
        institution_code="table_code",
        institution_name="table_val",
    )
    loaded = project(
        account_records(db).filter("external_id IS NOT NULL"),
        "target_id",
        institution_name="record_name",
    )
    name_matches = lookup(
        loaded,
        db.codes.hint(institutions.select("institution_name")),
        "institution_name",
        "left_semi",
    )
    existing = name_matches.groupBy("institution_name").agg(
        F.min("target_id").alias("account_id")
    )

    referenced = keep_matching(
        institutions, db.table("school"), {"institution_code": "schlinstit"}
    )
    matched = canonical_codes(
        referenced, "institution_name", "institution_code", "lowest"
    ).join(existing, "institution_name", "left")
    return matched.selectExpr(
        "institution_code",
        "institution_name",
        "account_id",
        "if(account_id IS NULL, concat('inst_', lowest), NULL) AS new_external_id",
        "account_id IS NULL AND institution_code = lowest AS creates_account",
    )


def validate_external_degrees(db: Snapshot) -> DataFrame:
    """Return degrees from other institutions, with a reject ``reason`` on those that cannot be loaded."""
    institutions = db.codes.hint(institution_matches(db))
    matched = lookup(
        db.table("school"), institutions, {"schlinstit": "institution_code"}
    )
    external_degrees = matched.filter(
        ~is_in_codes("institution_name", db.settings.home_institution)
    )
    return add_reject_reason(
        resolve_ids(
            db, external_degrees, "schlid", "left", "person", contact_id="contact_id"
        ),
        unknown_institution=F.col("institution_name").isNull(),
        no_person_account=F.col("contact_id").isNull(),
    )


def external_education(db: Snapshot) -> DataFrame:
    """Return valid external degrees with the institution's account id, or the external id of its new account."""
    return project(
        db.decode(
            _with_graduation(db, filter_valid(validate_external_degrees(db))),
            degree="schldegree",
        ),
        external_id=format_template("{schlkey}"),
        contact_id="contact_id",
        institution_account_id="account_id",
        institution_external_id="new_external_id",
        degree_name=fill_null(blank_to_null("degree"), "Unknown Degree"),
        **same("graduation_date", "class_year"),
        notes="schlcomm",
        school_name="school_name",
        created_at="schlcrdate",
        modified_at="schldate",
        data_source="data_source",
    )


@shared
def subject_areas(db: Snapshot) -> DataFrame:
    """Map each active or referenced ``subject`` to an area. Codes sharing a label use the lowest code as area id."""
    codes = db.codes.rows("concentrations").filter(
        "table_code <> '' AND table_val IS NOT NULL"
    )
    eligible = filter_referenced(
        codes,
        "table_code",
        db.table("school"),
        SUBJECT_SLOTS,
        keep_if=is_in_codes("table_actv", "Y"),
    )
    subjects = project(eligible, subject="table_code", area_name="table_val")
    return canonical_codes(subjects, "area_name", "subject", into="area_id")


def majors_and_minors(db: Snapshot) -> DataFrame:
    """Unpivot home degrees to one row per populated subject slot. Codes sharing a label map to the same area."""
    degrees = resolve_ids(db, _home_degrees(db), "schlid", "left_semi", "person")
    subjects = unpivot_slots(
        project(degrees, "schlkey", *SUBJECT_SLOTS), {"subject": SUBJECT_SLOTS}
    )
    return project(
        lookup(subjects, db.codes.hint(subject_areas(db)), "subject", "inner"),
        external_id=format_template("con{slot}_{schlkey}"),
        credential_id=format_template("{schlkey}"),
        study_type=F.when(F.col("slot").isin(*MAJOR_SLOTS), "Major").otherwise("Minor"),
        **same("area_name", "area_id"),
    )


def degree_catalog_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate the degree catalog, mapping each degree to a target degree type."""
    with Job("degree_catalog_load", spark, source_dir, options) as job:
        return job.publish(degree_catalog(job.db))


def home_credential_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate degrees awarded by the home institution."""
    with Job("home_credential_load", spark, source_dir, options) as job:
        table = job.publish(home_credentials(job.db))
        job.report(
            "picklists",
            picklist_counts(table, ["data_source", "school_name", "campus"]),
        )
        return table.drop(*DEGREE_EXTRAS)


def institution_account_match(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Match institutions to accounts by name, and export one new account per unmatched name.

    Once the new accounts appear in an extract, the ``resolved`` table backfills their ids for all codes with that name.
    """
    with Job("institution_account_match", spark, source_dir, options) as job:
        table = job.write_table(institution_matches(job.db))
        new_accounts = project(
            table.filter("creates_account"),
            external_id="new_external_id",
            account_name="institution_name",
            account_type=F.lit(INSTITUTION_TYPE),
            record_type_id=record_type_id(job.db, "Account", INSTITUTION_TYPE),
        )
        job.export(new_accounts)
        loaded_accounts = (
            accounts(job.db)
            .filter("startswith(entity_id, 'inst_')")
            .select("entity_id", "account_id")
        )
        job.write(
            "resolved",
            update_from(
                table, loaded_accounts, {"new_external_id": "entity_id"}, only_null=True
            ),
        )
        return table


def external_education_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate degrees from other institutions, rejecting rows with an unknown institution or person."""
    with Job("external_education_load", spark, source_dir, options) as job:
        job.stage(institution_matches, accounts)
        job.reject(
            rejected(
                validate_external_degrees(job.db), "schlkey", "schlid", "schlinstit"
            )
        )
        return job.publish(external_education(job.db)).drop(*DEGREE_EXTRAS)


def area_of_study_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate active or referenced subjects, deduplicated by label, and write the code-to-area mapping."""
    with Job("area_of_study_load", spark, source_dir, options) as job:
        job.stage(subject_areas)
        areas = subject_areas(job.db).groupBy(
            F.col("area_id").alias("external_id"), "area_name"
        )
        return job.publish(areas.agg(F.count("*").alias("code_count")))


def major_minor_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate majors and minors from the four subject slots, linked to the home institution's credentials."""
    with Job("major_minor_load", spark, source_dir, options) as job:
        return job.publish(majors_and_minors(job.db))
