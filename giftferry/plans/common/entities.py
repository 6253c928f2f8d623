"""Persons, organizations and their preferred names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftferry.functions.columns import project
from giftferry.operators.ranking import first_per_group
from giftferry.sources.snapshot import Snapshot, shared

# A few people were entered without an entity type; they are identified by their sex code.
IS_PERSON = "(coretbltyp <=> 'INDIV' OR (coretbltyp <=> '' AND coresex <=> 'M'))"

# Name type codes.
PREFERRED_NAME = "a"
NICKNAME = "n"
PRESIDENT_SALUTATION = "ps"


def persons(db: Snapshot) -> DataFrame:
    """Return the person entities."""
    return db.table("corebio").filter(IS_PERSON)


@shared
def preferred_names(db: Snapshot) -> DataFrame:
    """Return the most recently entered preferred name for each ``entity_id`` that has one."""
    names = db.table("entity_name", PREFERRED_NAME).filter("nameid IS NOT NULL")
    name_columns = (
        "namekey",
        "namefirst",
        "namemiddle",
        "namelast",
        "nameformn",
        "nameplural",
        "namecsalut",
    )
    return first_per_group(
        project(names, *name_columns, entity_id="nameid"),
        "entity_id",
        [F.desc("namekey")],
    )


def named_persons(db: Snapshot, how: str = "inner") -> DataFrame:
    """Join persons to their preferred names on ``entity_id``."""
    return (
        persons(db)
        .withColumnRenamed("coreid", "entity_id")
        .join(preferred_names(db), "entity_id", how)
    )
