"""Incremental cutover export of the changes since the loads built from an earlier backup."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import literal_table, project, same, union_all
from giftferry.operators.changes import (
    CHANGES,
    UNCHANGED,
    diff_rows,
    prefilter_changed_rows,
)
from giftferry.operators.quality import DataQualityError, count_keys
from giftferry.operators.totals import ControlTotals
from giftferry.plans.delivery.migration import PHASES, Load
from giftferry.plans.job import Job, current_table
from giftferry.plans.manifest import Manifest
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources import storage
from giftferry.sources.load_files import RESULT_COLUMNS, export_load
from giftferry.sources.schemas import SchemaError

LOAD_KEYS = {
    step.name: step.key for phase in PHASES for step in phase if isinstance(step, Load)
}
# These columns of stored load tables are never exported, so change detection ignores them.
METADATA_COLUMNS = (*RESULT_COLUMNS, "line_count")

COUNTS_SCHEMA = "load_name string, inserted bigint, updated bigint, deleted bigint, unchanged bigint"


def _key(load: str) -> tuple[str, ...]:
    return LOAD_KEYS.get(load, ("external_id",))


def _write_changes(
    load: str, earlier: DataFrame, final: DataFrame, path: str
) -> tuple[DataFrame, list[int]]:
    """Write the changed rows and return them with the inserted, updated, deleted and unchanged row counts."""
    if mismatched_columns := {
        name for name, _ in set(earlier.dtypes) ^ set(final.dtypes)
    }:
        raise SchemaError(
            f"The runs of {load} differ in the columns {', '.join(sorted(mismatched_columns))}"
        )
    try:
        _, final_count = (count_keys(df, _key(load)) for df in (earlier, final))
    except DataQualityError as error:
        raise DataQualityError(f"{load}: {error}") from error
    totals = ControlTotals(
        **{action: F.count_if(F.col("action") == action) for action in CHANGES}
    )
    before_df, after_df = prefilter_changed_rows(earlier, final, _key(load))
    diff_df = diff_rows(before_df, after_df, _key(load)).filter(
        F.col("action") != UNCHANGED
    )
    changes_df = storage.write_table(totals.watch(diff_df), path)
    inserted, updated, deleted = map(totals.of(changes_df).get, CHANGES)
    return changes_df, [inserted, updated, deleted, final_count - inserted - updated]


def _obsolete_ids(
    load: str, changes_df: DataFrame, earlier: DataFrame, final: DataFrame
) -> DataFrame:
    """Return the keys to delete from the target.

    In a load keyed on other columns, an external id can move between rows, so it is deleted only when no row uses it.
    """
    if "external_id" in final.columns and _key(load) != ("external_id",):
        return (
            earlier.select("external_id").subtract(final.select("external_id")).dropna()
        )
    return changes_df.filter("action = 'delete'").select(*_key(load))


def export_changes(
    job: Job, earlier: Mapping[str, DataFrame], final: Mapping[str, DataFrame]
) -> DataFrame:
    """Diff each load between two runs, export ``csv/<load>/upsert`` and ``delete``, and return the changes.

    Nothing is exported unless every load has valid keys and the same schema in both runs.
    """
    futures = {
        load: job.in_background(
            _write_changes, load, earlier[load], final[load], job.path("changes", load)
        )
        for load in final
    }
    diffs = {load: future.result() for load, future in futures.items()}
    job.report(
        "counts",
        literal_table(
            job.spark,
            COUNTS_SCHEMA,
            ((load, *counts) for load, (_, counts) in diffs.items()),
        ),
    )
    change_logs = []
    for load, (changes_df, _) in diffs.items():
        upserts_df = changes_df.filter("action <> 'delete'").select("after.*")
        job.export(upserts_df, f"csv/{load}/upsert", load)
        deletes_df = _obsolete_ids(load, changes_df, earlier[load], final[load])
        job.in_background(
            export_load,
            deletes_df,
            job.path("csv", load, "delete"),
            job.options.settings.target_columns,
        )
        row_id = F.concat_ws("|", *_key(load))
        change_logs.append(
            project(
                changes_df,
                load_name=F.lit(load),
                external_id=row_id,
                **same("action", "changed_columns"),
            )
        )
    return job.result(union_all(change_logs))


def cutover_change_files(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Export the inserts, updates and deletes that turn the loads in ``earlier_output`` into those in ``source_dir``.

    Both are output folders of load jobs or of a full migration, and neither is modified. Each load in ``source_dir`` is
    compared on its key, which is reported as ``external_id`` even if the load is keyed on other columns.
    """
    if options.earlier_output is None:
        raise SchemaError("Name the output folder of the earlier loads")
    loads = [load for load in LOAD_KEYS if Manifest(spark, source_dir).current(load)]
    if not loads:
        raise SchemaError(f"{source_dir} holds no complete run of a load")
    with Job("cutover_change_files", spark, source_dir, options) as job:
        earlier, final = (
            {
                load: current_table(spark, folder, load).drop(*METADATA_COLUMNS)
                for load in loads
            }
            for folder in (options.earlier_output, source_dir)
        )
        return export_changes(job, earlier, final)
