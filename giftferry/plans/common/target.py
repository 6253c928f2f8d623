"""Lookups for existing records, accounts and record types, read from the target's extracts."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftferry.functions.columns import listed, project, sql_text
from giftferry.operators.lookups import lookup
from giftferry.operators.ranking import first_per_group
from giftferry.sources.snapshot import Snapshot, shared

HOUSEHOLD_RECORD_TYPE = "Household"
PERSON_RECORD_TYPE = "Person Account"


def get_latest_records(db: Snapshot, source: str, *columns: str) -> DataFrame:
    """Return the most recently imported row for each ``target_id`` in an extract, with the given ``columns``."""
    extract = project(
        db.table("target_extract", source), "target_id", "rowno", *columns
    )
    return first_per_group(
        extract.filter("target_id IS NOT NULL"), "target_id", [F.desc("rowno")]
    )


@shared
def account_records(db: Snapshot) -> DataFrame:
    """Return all accounts in the target, including those not loaded by this migration."""
    columns = (
        "external_id",
        "record_name",
        "account_type",
        "contact_id",
        "record_type_id",
    )
    return get_latest_records(
        db, "accounts", *columns, "primary_member_id", "secondary_member_id"
    )


@shared
def accounts(db: Snapshot) -> DataFrame:
    """Return the source-to-target id crosswalk: ``entity_id``, ``account_id``, ``contact_id``, ``account_name``.

    An id loaded more than once maps to its latest account. Only person accounts have a ``contact_id``.
    """
    latest = first_per_group(
        account_records(db).filter("external_id IS NOT NULL"),
        "external_id",
        [F.desc("rowno")],
    )
    return project(
        latest,
        entity_id="external_id",
        account_id="target_id",
        contact_id="contact_id",
        account_name="record_name",
    )


def resolve_ids(
    db: Snapshot,
    df: DataFrame,
    key: str,
    how: str = "inner",
    kind: Literal["person", "organization"] | None = None,
    **columns: str,
) -> DataFrame:
    """Join the account crosswalk on ``key``, optionally filtered by ``kind``, adding ``new_name=crosswalk_column`` pairs."""
    crosswalk = accounts(db)
    if kind:
        crosswalk = crosswalk.filter(
            {"person": "contact_id IS NOT NULL", "organization": "contact_id IS NULL"}[
                kind
            ]
        )
    return lookup(
        df, project(crosswalk, "entity_id", **columns), {key: "entity_id"}, how
    )


@shared
def record_types(db: Snapshot) -> DataFrame:
    """Return all record types in the target."""
    return get_latest_records(db, "record_types", "object_type", "record_name")


def named_record_types(
    db: Snapshot, object_type: str, names: Iterable[str]
) -> DataFrame:
    """Return ``record_name``, ``record_type_id`` and ``matches`` for each of ``names`` found in the target."""
    condition = f"object_type = {sql_text(object_type)} AND record_name IN ({', '.join(map(sql_text, names))})"
    return (
        record_types(db)
        .filter(condition)
        .groupBy("record_name")
        .agg(
            F.expr("max_by(target_id, rowno) AS record_type_id"),
            F.expr("count(*) AS matches"),
        )
    )


def record_type_id(db: Snapshot, object_type: str, name: str) -> Column:
    """Return the id of the latest matching record type as a scalar subquery, which is null if there is no match."""
    matches = record_types(db).filter(
        f"object_type = {sql_text(object_type)} AND record_name = {sql_text(name)}"
    )
    return matches.selectExpr("max_by(target_id, rowno)").scalar()


def record_type_problems(db: Snapshot, object_type: str, *names: str) -> DataFrame:
    """Return the record types in ``names`` that are missing or duplicated in the target."""
    return (
        listed(db.spark, "record_name", names)
        .join(named_record_types(db, object_type, names), "record_name", "left")
        .filter("matches IS DISTINCT FROM 1")
        .selectExpr(
            f"{sql_text(object_type)} AS object_type",
            "record_name",
            "if(matches IS NULL, 'missing', 'ambiguous') AS problem",
        )
    )
