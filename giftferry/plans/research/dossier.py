"""Prospect research entries: wealth records, notes, demographic scores and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import is_in_codes, project, map_values, same
from giftferry.functions.text import format_template
from giftferry.operators.lookups import lookup
from giftferry.operators.quality import filter_valid, rejected, add_reject_reason
from giftferry.operators.reshape import unpivot_slots
from giftferry.plans.common.target import record_type_id
from giftferry.plans.giving.funds import migrated_campaign
from giftferry.plans.job import Job
from giftferry.plans.research.profiles import PROFILE_ID, profile_owners
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources import storage
from giftferry.sources.snapshot import Plan, Snapshot

WEALTH = "finance"
NOTES = "customprospect"
DEMOGRAPHICS = "demogrph"
RATINGS = "rating"

# The only rating company whose name is written to a wealth record's ``other_source``.
NAMED_RATING_COMPANY = "we"

NOTE_FIELDS = ("cprscomm", "cprstext1", "cprstext2", "cprstext3")
# External id markers for each note field and for records without note text, followed by their source labels.
NOTE_MARKS, DETAILS_MARK = "C123", "0"
NOTE_SOURCES = {
    "C": "Custom Prospect Comment",
    "1": "Custom Prospect Text 1",
    "2": "Custom Prospect Text 2",
    "3": "Custom Prospect Text 3",
    DETAILS_MARK: "Custom Prospect Details",
}

_AUDIT_DATES = {"created_at": "crdate", "modified_at": "moddate"}


def validate_entries(db: Snapshot, *sources: str) -> DataFrame:
    """Return research rows from ``sources`` with their account and profile ids, and a reject ``reason`` if invalid."""
    owners = profile_owners(db).select("entity_id", "account_id", "is_named")
    entries = db.table("research", *sources).withColumnRenamed("ownerid", "entity_id")
    with_owners = lookup(entries, owners, "entity_id").withColumn(
        "profile_id", format_template(PROFILE_ID)
    )
    return add_reject_reason(
        db.decode(with_owners, data_source="srccode", wealth_type="fintype"),
        no_account=F.expr("account_id IS NULL"),
        no_preferred_name=F.expr("NOT is_named"),
        unknown_type=F.expr(f"source_table = '{WEALTH}' AND wealth_type IS NULL"),
        unknown_source=F.expr(
            f"source_table IN ('{WEALTH}', '{NOTES}') AND data_source IS NULL"
        ),
    )


def _rejected_entries(validated: DataFrame) -> DataFrame:
    return rejected(validated, "source_table", "rowkey", "entity_id").withColumnRenamed(
        "entity_id", "owner_id"
    )


def wealth_occurrences(db: Snapshot) -> DataFrame:
    """Build one occurrence per wealth record for entities with a profile."""
    return project(
        db.decode(filter_valid(validate_entries(db, WEALTH)), company="finratcomp"),
        external_id=format_template("FINC_{rowkey}"),
        **same("account_id", "profile_id"),
        record_type_id=record_type_id(db, "Occurrence", "Wealth"),
        occurrence_type="wealth_type",
        source_type="data_source",
        other_source=F.when(
            is_in_codes("finratcomp", NAMED_RATING_COMPANY), F.col("company")
        ),
        amount="finamount",
        collected_at="finevaldt",
        acquired_at="finacqdt",
        summary="fincomm",
        description="findescr",
        is_active=is_in_codes("finactive", "Y"),
        confirmed=is_in_codes("finlook1", "1"),
        **_AUDIT_DATES,
    )


def note_occurrences(db: Snapshot) -> DataFrame:
    """Unpivot prospect records into one note per populated text field, or a details-only note if all are empty."""
    valid_entries = filter_valid(validate_entries(db, NOTES))
    decoded = db.decode(
        valid_entries,
        occurrence_type="cprslook1",
        lookup_2="cprslook2",
        lookup_3="cprslook3",
    )
    marker = F.expr(f"coalesce(substring('{NOTE_MARKS}', slot, 1), '{DETAILS_MARK}')")
    return project(
        unpivot_slots(decoded, {"summary": NOTE_FIELDS}, keep_empty=True).withColumn(
            "mark", marker
        ),
        external_id=format_template("NOTE_{mark}_{rowkey}"),
        **same("account_id", "profile_id"),
        record_type_id=record_type_id(db, "Occurrence", "Philanthropic Notes"),
        other_source=map_values("mark", NOTE_SOURCES),
        summary="summary",
        source_type="data_source",
        **same("occurrence_type", "lookup_2", "lookup_3"),
        confirmed=is_in_codes("cprslook4", "1"),
        **{f"amount_{number}": f"cprsmoney{number}" for number in (1, 2, 3)},
        **{f"date_{number}": f"cprsdate{number}" for number in (1, 2, 3)},
        **_AUDIT_DATES,
    )


def demographic_assessments(db: Snapshot) -> DataFrame:
    """Build one assessment per demographic score for entities with a profile. Unknown codes decode to null."""
    return project(
        db.decode(
            filter_valid(validate_entries(db, DEMOGRAPHICS)),
            subtype="demotype",
            rating_company="demortngco",
        ),
        external_id=format_template("dp_{rowkey}"),
        **same("account_id", "profile_id"),
        assessment_type=F.lit("Demographic Profile"),
        **same("subtype", "rating_company", "data_source"),
        short_summary="demovalue",
        extended_summary="democomm",
        assessed_at="demordate",
        is_active=is_in_codes("demoactive", "Y"),
        **_AUDIT_DATES,
    )


def rating_assessments(db: Snapshot) -> DataFrame:
    """Build one assessment per rating. The legacy system stores a single research date, used as both start and end."""
    rating_cols = {
        "rating_status": "ratestatus",
        "ask_rating": "rateaskrat",
        "cultivation_level": "ratecultiv",
        "custom_lookup": "ratelook1",
        "planned_giving_rating": "ratelook2",
    }
    return project(
        db.decode(filter_valid(validate_entries(db, RATINGS)), **rating_cols),
        external_id=format_template("rtng_{rowkey}"),
        **same("account_id", "profile_id"),
        assessment_type=F.lit("Rating"),
        **same(*rating_cols, "data_source"),
        inclination=F.expr("if(rating_status IS NULL, NULL, ratestatus)"),
        campaign=migrated_campaign(db, "ratecamp"),
        campaign_year="ratecampyr",
        amount="rateaskamt",
        assessed_at="ratedate1",
        extended_summary="ratecomm",
        research_start="ratebegin",
        research_end="ratebegin",
        is_active=is_in_codes("rateflag", "Y"),
        **_AUDIT_DATES,
    )


def _publish_entries(job: Job, source: str, plan: Plan) -> DataFrame:
    job.stage(profile_owners)
    job.reject(_rejected_entries(validate_entries(job.db, source)))
    return job.publish_tracked(plan(job.db))


def wealth_occurrence_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate wealth records; reject those with no profile, an unknown type or an unknown source."""
    with Job("wealth_occurrence_load", spark, source_dir, options) as job:
        return _publish_entries(job, WEALTH, wealth_occurrences)


def note_occurrence_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate free-text fields of prospect records as notes; reject records with no profile or an unknown source."""
    with Job("note_occurrence_load", spark, source_dir, options) as job:
        return _publish_entries(job, NOTES, note_occurrences)


def demographic_assessment_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate demographic scores as assessments; reject those whose owner has no profile."""
    with Job("demographic_assessment_load", spark, source_dir, options) as job:
        return _publish_entries(job, DEMOGRAPHICS, demographic_assessments)


def rating_assessment_load(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Migrate prospect ratings as assessments; reject those whose owner has no profile."""
    with Job("rating_assessment_load", spark, source_dir, options) as job:
        return _publish_entries(job, RATINGS, rating_assessments)


def research_quarantine(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Partition research entries by validation outcome and return the rejected rows.

    Both partitions, ``rows/outcome=kept`` and ``rows/outcome=held_back``, are written in a single pass and commit,
    so each row appears in exactly one.
    """
    with Job("research_quarantine", spark, source_dir, options) as job:
        validated = validate_entries(job.db, WEALTH, NOTES, DEMOGRAPHICS, RATINGS)
        with_outcome = validated.withColumn(
            "outcome", F.expr("if(reason IS NULL, 'kept', 'held_back')")
        )
        table = storage.write_table(
            with_outcome, job.path("rows"), partition_by=["outcome"]
        )
        return job.result(_rejected_entries(table.filter("outcome = 'held_back'")))
