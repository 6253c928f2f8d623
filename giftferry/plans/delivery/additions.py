"""Incrementally append research sources to a persistent occurrence load table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import project, same
from giftferry.operators.changes import conform_to_schema
from giftferry.plans.delivery.results import build_load_with_outcomes
from giftferry.plans.job import Job
from giftferry.plans.research.dossier import (
    DETAILS_MARK,
    NOTE_MARKS,
    note_occurrences,
    wealth_occurrences,
)
from giftferry.plans.research.profiles import profile_owners
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources import storage
from giftferry.sources.load_tables import SOURCE, LoadTable

log = logging.getLogger(__name__)

# Each source is identified by its external id prefix.
WEALTH_SOURCE = "FINC"
NOTE_SOURCES = tuple(f"NOTE_{note_code}" for note_code in NOTE_MARKS + DETAILS_MARK)

_PREVIEW_COLUMNS = (
    "account_id",
    "profile_id",
    "record_type_id",
    "occurrence_type",
    "summary",
    "amount",
    "amount_1",
)


def add_source(
    job: Job, table: LoadTable, source: str, df: DataFrame, load_name: str | None = None
) -> int:
    """Append a source, start its export to ``csv/<source>`` in the format of ``load_name``, and return the number of new rows.

    The export contains all of the source's stored rows without a target id, including any that an interrupted run
    appended but did not export.
    """
    appended_count = table.append(source, df)
    log.info("%s adds %d rows", source, appended_count)
    pending = (
        conform_to_schema(table.read(), dict(df.dtypes))
        .filter(F.col(SOURCE) == source)
        .filter("id IS NULL")
    )
    job.export(pending.select(*df.columns), f"csv/{source}", load_name)
    return appended_count


def load_table_append(
    spark: SparkSession,
    source_dir: str,
    options: RunOptions = DEFAULTS,
    sources: Sequence[str] = NOTE_SOURCES,
) -> DataFrame:
    """Append notes to the occurrence load table, preserving the target ids and errors of existing rows.

    The table, ``<output>/load_table_append/occurrences``, persists across runs and is seeded with the wealth records
    and their load results. The job is idempotent, and the order of ``sources`` does not affect the table.
    """
    if unknown := set(sources) - set(NOTE_SOURCES):
        raise ValueError(
            f"{', '.join(sorted(unknown))} is not among {', '.join(NOTE_SOURCES)}"
        )
    with Job("load_table_append", spark, source_dir, options) as job:
        job.stage(profile_owners)
        table = LoadTable(spark, storage.join_path(job.home, "occurrences"))
        notes = job.write("staging/notes", note_occurrences(job.db))
        wealth = build_load_with_outcomes(
            job.db, "Occurrence", wealth_occurrences
        ).drop("attempts")
        table.append(WEALTH_SOURCE, wealth)
        for source in dict.fromkeys(sources):
            source_notes = notes.result().filter(
                F.col("external_id").startswith(f"{source}_")
            )
            add_source(job, table, source, source_notes, "note_occurrence_load")
        stored = conform_to_schema(
            table.read(), dict(wealth.dtypes + notes.result().dtypes)
        )
        return project(
            stored,
            "external_id",
            SOURCE,
            target_id="id",
            error_text="error",
            **same(*_PREVIEW_COLUMNS, "created_at"),
        )
