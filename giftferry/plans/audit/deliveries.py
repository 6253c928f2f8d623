"""Validation of each delivered file's schema against the schemas that the loads expect."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import case_when, literal_table, union_all
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources import storage
from giftferry.sources.footers import profile_files
from giftferry.sources.schemas import LEGACY_TABLES, TABLES
from giftferry.sources.snapshot import Snapshot

# In order of precedence: if the files of a delivery differ, the first status that applies to any of them is reported.
STATUSES = ("missing", "retyped", "extra", "ok")


def delivered_files(db: Snapshot, table_names: Sequence[str]) -> DataFrame:
    """Run ``profile_files`` on the given tables, adding each file's ``table_name``, ``delivery`` and ``file_name``.

    The delivery is the file's subdirectory within the table, without any ``name=`` prefix, or empty if there is none.
    """
    paths_by_format = defaultdict(list)
    for name in table_names:
        paths_by_format[db.source.files(name).format].append(db.source.files(name).path)
    profiles = union_all(
        profile_files(db.spark, storage.list_files(db.spark, *paths), fmt)
        for fmt, paths in paths_by_format.items()
    )
    return profiles.withColumn(
        "file_name", storage.get_relative_path(db.spark, db.folder, "file")
    ).selectExpr(
        "substring_index(file_name, '.', 1) AS table_name",
        "regexp_replace(regexp_extract(file_name, '^[^/]+/(.+)/'), '[^/=]+=', '') AS delivery",
        "* EXCEPT (file)",
    )


def file_columns(files: DataFrame) -> DataFrame:
    """Return one row per delivered file and actual or expected column, with the column's ``status``."""
    column_types = (
        (name, {c.name: c.dataType.simpleString() for c in table.schema})
        for name, table in TABLES.items()
    )
    expected = literal_table(
        files.sparkSession,
        "table_name string, expected map<string, string>",
        column_types,
    )
    columns = (
        files.join(F.broadcast(expected), "table_name")
        .selectExpr(
            "*",
            "explode(array_union(map_keys(expected), columns.column_name)) AS column_name",
        )
        .selectExpr(
            "*", "int(array_position(columns.column_name, column_name)) - 1 AS place"
        )
        .selectExpr(
            *(
                "table_name",
                "delivery",
                "file_name",
                "error",
                "column_name",
                "place",
                "row_count",
            ),
            "try_element_at(expected, column_name) AS expected_type",
            *(
                f"get(columns, place).{field} AS {field}"
                for field in ("data_type", "declared_size", "nullable")
            ),
            "get(null_counts, place) AS null_count",
        )
    )
    checks = {
        "missing": "place < 0",
        "extra": "expected_type IS NULL",
        "retyped": "data_type <> expected_type",
    }
    status = case_when(
        ((F.expr(condition), name) for name, condition in checks.items()), "ok"
    )
    return columns.withColumn("status", status).drop("place")


def summarize_file_columns(columns: DataFrame, *by: str) -> DataFrame:
    """Aggregate ``file_columns`` over each group's files. A column's metadata is null if any of the files lacks it."""
    status_rank = f"array_position(array{STATUSES}, status)"
    grouped = columns.groupBy(*by, "column_name").agg(
        F.expr(
            f"min(struct({status_rank}, status, data_type, declared_size IS NULL, declared_size)) AS worst"
        ),
        F.expr("if(bool_or(nullable), NULL, 'NOT NULL') AS nullability"),
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
    )

    def null_if_missing(field: str) -> str:
        return (
            f"if(worst.status = 'missing', NULL, {field}) AS {field.rpartition('.')[2]}"
        )

    metadata_exprs = map(
        null_if_missing, ("worst.data_type", "worst.declared_size", "nullability")
    )
    return grouped.selectExpr(
        *by,
        "column_name",
        "worst.status",
        *metadata_exprs,
        "row_count",
        null_if_missing("null_count"),
    )


def delivered_schema_audit(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Validate each delivered file's schema, and report every column's type, size and nullability per delivery.

    The ``deviations`` report lists unreadable files and files with a missing, extra or retyped column; these fail a
    strict run. ``catalog`` has one row per table and column. For Parquet files, only the footers are read.
    """
    with Job("delivered_schema_audit", spark, source_dir, options) as job:
        table_names = [
            name for name in TABLES if name in LEGACY_TABLES or job.db.has(name)
        ]
        columns = file_columns(
            job.write("staging/files", delivered_files(job.db, table_names)).result()
        )
        deviation = F.struct("column_name", "status", "expected_type", "data_type")
        by_file = columns.filter("status <> 'ok'").groupBy(
            "file_name", "table_name", "delivery", "error"
        )
        job.warn(
            "deviations",
            by_file.agg(F.array_sort(F.collect_list(deviation)).alias("columns")),
        )
        job.write("catalog", summarize_file_columns(columns, "table_name"))
        return job.result(summarize_file_columns(columns, "table_name", "delivery"))
