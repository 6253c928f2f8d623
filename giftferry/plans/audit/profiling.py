"""Data profiling for an unfamiliar database: column metadata, completeness and code usage."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import (
    literal_table,
    project,
    map_values,
    same,
    sql_text,
)
from giftferry.operators.lookups import lookup
from giftferry.operators.profile import (
    Tables,
    code_usage,
    column_usage,
    field_usage,
    lookup_domains,
    text_cardinality,
    text_widths,
    value_counts,
)
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.footers import merge_file_schemas
from giftferry.sources.schemas import LEGACY_TABLES
from giftferry.sources.snapshot import Snapshot, trim_text

# In the field dictionary, this ``lookup_list`` value marks a column of entity IDs.
ENTITY_LINK = "corebio"
ENTITY_LINK_NOTE = "(link by coreid)"

# Maximum length of the target's standard text fields.
TEXT_FIELD_WIDTH = 255

# Tables and code lists included in the code dictionary report.
DESCRIBED_TABLES = ("corebio", "school")
GROUPED_LISTS = ("attribute_type", "comment_type")

COLUMN = ["table_name", "column_name"]


def legacy_tables(db: Snapshot) -> Tables:
    return {name: db.table(name) for name in LEGACY_TABLES}


def field_dictionary(db: Snapshot) -> DataFrame:
    """Return the legacy system's column metadata: ``column_alias`` and ``lookup_list``."""
    return db.codes.rows("fieldlst").selectExpr(
        "substring_index(table_code, '.', 1) AS table_name",
        "get(split(table_code, '[.]', 2), 1) AS column_name",
        "table_val AS column_alias",
        "lookup_list",
    )


def declared_columns(db: Snapshot, table_names: Sequence[str]) -> DataFrame:
    """Return each column's ``declared_size`` and ``nullability`` from the given tables' file or catalog metadata."""
    rows = [
        (
            name,
            column.column_name,
            column.declared_size,
            None if column.nullable else "NOT NULL",
        )
        for name in table_names
        for column in merge_file_schemas(db.source.layouts(name))
    ]
    schema = "table_name string, column_name string, declared_size string, nullability string"
    return literal_table(db.spark, schema, rows)


def _coded_columns(
    db: Snapshot, tables: Tables, condition: str
) -> tuple[DataFrame, DataFrame]:
    """Return the dictionary entries for existing columns that match ``condition``, and those columns' value counts."""
    existing_columns = [
        f"{name}.{column}" for name, table in tables.items() for column in table.columns
    ]
    column_exists = F.expr(
        f"concat(table_name, '.', column_name) IN ({', '.join(map(sql_text, existing_columns))})"
    )
    entries = (
        field_dictionary(db)
        .filter(condition)
        .filter(column_exists)
        .drop("column_alias")
    )
    columns_by_table = defaultdict(list)
    # Safe to collect: there is at most one entry per table column.
    for table_name, column_name in entries.select(*COLUMN).collect():
        columns_by_table[table_name].append(column_name)
    return db.codes.hint(entries), value_counts(tables, columns_by_table)


def database_profile(db: Snapshot, tables: Tables) -> DataFrame:
    """Return a summary row (ordinal 0) for each column of ``tables``, followed by one row per allowed code."""
    link_note = map_values("lookup_list", {ENTITY_LINK: ENTITY_LINK_NOTE})
    columns = project(
        column_usage(tables).join(db.codes.hint(field_dictionary(db)), COLUMN, "left"),
        *COLUMN,
        ordinal=F.lit(0),
        **same("data_type", "column_alias", "lookup_list"),
        code=link_note,
        label=link_note,
        usage_count="usage_count",
    )
    coded_columns, counts = _coded_columns(
        db, tables, f"lookup_list <> '{ENTITY_LINK}'"
    )
    codes = project(
        db.codes.table, lookup_list="list_name", code="table_code", label="table_val"
    )
    return columns.unionByName(
        code_usage(lookup_domains(coded_columns, codes), counts),
        allowMissingColumns=True,
    )


def broken_references(db: Snapshot) -> DataFrame:
    """Return codes missing from their column's lookup list and orphaned entity IDs, with their row counts.

    Values are aggregated first, so the join processes each distinct value once regardless of its frequency.
    """
    coded_columns, counts = _coded_columns(
        db, legacy_tables(db), "lookup_list IS NOT NULL"
    )
    references = lookup(counts, coded_columns, COLUMN, "inner").filter(
        f"lookup_list <> '{ENTITY_LINK}' OR value <> ''"
    )
    codes = project(
        db.codes.table.filter(f"list_name <> '{ENTITY_LINK}'"),
        lookup_list="list_name",
        value="table_code",
    )
    entities = project(
        db.table("corebio"), lookup_list=F.lit(ENTITY_LINK), value="coreid"
    )
    unmatched = references.join(
        codes.unionByName(entities), ["lookup_list", "value"], "left_anti"
    )
    return project(
        unmatched, *COLUMN, bad_value="value", **same("lookup_list", "row_count")
    )


def code_dictionary(db: Snapshot) -> DataFrame:
    """Return the codes in ``GROUPED_LISTS`` with their group labels, and the field entries of ``DESCRIBED_TABLES``."""
    grouped_codes = db.codes.table.filter(
        F.col("list_name").isin(*GROUPED_LISTS)
    ).selectExpr("*", "table_type AS group_code")
    fields = db.codes.rows("fieldlst").withColumn(
        "group_code", F.substring_index("table_code", ".", 1)
    )
    table_fields = fields.filter(
        F.col("group_code").isin(*DESCRIBED_TABLES) & F.col("table_code").contains(".")
    )
    labelled_codes = db.codes.decode(
        grouped_codes, group_label=("group_code", "table_groups")
    )
    return project(
        labelled_codes.unionByName(table_fields, allowMissingColumns=True),
        "list_name",
        code="table_code",
        label="table_val",
        **same("group_code", "group_label", "lookup_list"),
    )


def database_profile_report(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Profile the legacy tables using their file schemas, counting the usage of every column and allowed code."""
    with Job("database_profile_report", spark, source_dir, options) as job:
        futures = {
            name: job.in_background(job.db.discover, name) for name in LEGACY_TABLES
        }
        return job.write_table(
            database_profile(
                job.db,
                {name: trim_text(future.result()) for name, future in futures.items()},
            )
        )


def field_usage_report(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Report which columns each research source and each extract populates, to decide what is worth mapping.

    The written table also includes each column's ``declared_size`` and ``nullability``.
    """
    with Job("field_usage_report", spark, source_dir, options) as job:
        stacked_tables = {
            name: job.db.raw(name) for name in ("research", "target_extract")
        }
        trimmed_tables = {
            name: df.withColumn("source_table", F.trim("source_table"))
            for name, df in stacked_tables.items()
        }
        usage = field_usage(trimmed_tables, by=["source_table"])
        with_metadata = usage.join(
            F.broadcast(declared_columns(job.db, list(stacked_tables))), COLUMN, "left"
        )
        return job.result(with_metadata).select(*usage.columns)


def field_width_audit(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Measure the maximum length of every text column, to size the target's fields and anticipate truncation."""
    with Job("field_width_audit", spark, source_dir, options) as job:
        return job.result(text_widths(legacy_tables(job.db), TEXT_FIELD_WIDTH))


def approx_column_cardinality(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Estimate the cardinality of every text column in one pass, to distinguish picklists from free text."""
    with Job("approx_column_cardinality", spark, source_dir, options) as job:
        return job.result(text_cardinality(legacy_tables(job.db)))


def reference_integrity_audit(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Find unknown codes and orphaned entity IDs before a required lookup drops their rows."""
    with Job("reference_integrity_audit", spark, source_dir, options) as job:
        return job.findings(broken_references(job.db))


def code_dictionary_report(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Build a data dictionary for analysts: the main tables' fields, and attribute and comment codes with their groups."""
    with Job("code_dictionary_report", spark, source_dir, options) as job:
        return job.result(code_dictionary(job.db))
