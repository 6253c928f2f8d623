"""Primary and foreign key discovery from an unfamiliar database's values, and the resulting column catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from giftferry.functions.columns import listed, literal_table
from giftferry.operators.inclusion import (
    COLUMN,
    KEY_TYPES,
    inclusion_coverage,
    index_value_sql,
    value_index,
    merge_split_index,
)
from giftferry.operators.profile import Tables, column_usage
from giftferry.operators.ranking import deduplicate_by_key
from giftferry.operators.unique_keys import find_minimal_keys
from giftferry.plans.audit.profiling import declared_columns, field_dictionary
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.locations import resolve_location
from giftferry.sources.schemas import FOREIGN_KEYS, LEGACY_TABLES, SOURCES, TABLES
from giftferry.sources.snapshot import Snapshot, trim_text
from giftferry.sources.storage import materialize

PARENT_COLUMNS = ["parent_table", "parent_list"]
# The discriminator column that splits each stacked table into parts.
SPLIT_COLUMNS = {**dict.fromkeys(SOURCES, "source_table"), "code_table": "list_name"}

_AS_PARENT = ("table_name AS parent_table", "'' AS parent_list", "data_type")


def _load_discovered_tables(job: Job, table_names: tuple[str, ...]) -> Tables:
    futures = {name: job.in_background(job.db.discover, name) for name in table_names}
    return {name: trim_text(future.result()) for name, future in futures.items()}


def _deduplicate_legacy_tables(job: Job) -> Tables:
    return {
        name: (
            deduplicate_by_key(df, TABLES[name].key) if TABLES[name].has_copies else df
        )
        for name, df in _load_discovered_tables(job, LEGACY_TABLES).items()
    }


def _is_first_column(tables: Tables) -> Column:
    return F.concat_ws(".", *COLUMN).isin(
        [f"{name}.{df.columns[0]}" for name, df in tables.items()]
    )


def _list_values(codes: DataFrame) -> DataFrame:
    return codes.selectExpr(
        "'code_table' AS parent_table",
        "list_name AS parent_list",
        "'string' AS data_type",
        f"{index_value_sql('table_code')} AS value",
    ).distinct()


def _parent_values(tables: Tables, index: DataFrame, codes: DataFrame) -> DataFrame:
    return (
        index.filter(_is_first_column(tables))
        .selectExpr(*_AS_PARENT, "value")
        .union(_list_values(codes))
    )


def dictionary_foreign_keys(db: Snapshot) -> DataFrame:
    """Return the foreign keys in the field dictionary that reference an existing legacy table or code list."""
    tables = listed(db.spark, "name", LEGACY_TABLES).selectExpr(
        "name", "name AS parent_table", "'' AS parent_list"
    )
    code_lists = db.codes.table.selectExpr(
        "list_name AS name", "'code_table' AS parent_table", "list_name AS parent_list"
    )
    resolved = field_dictionary(db).join(
        tables.union(code_lists.distinct()), F.expr("lookup_list = name")
    )
    return resolved.select(*COLUMN, *PARENT_COLUMNS)


def declared_foreign_keys(job: Job) -> DataFrame:
    """Return the foreign keys from the ``foreign_keys`` option if it is set, otherwise from the field dictionary."""
    if job.options.foreign_keys is None:
        return dictionary_foreign_keys(job.db)
    return trim_text(
        resolve_location(job.spark, job.options.foreign_keys).read(FOREIGN_KEYS)
    ).fillna("", "parent_list")


def discover_foreign_keys(
    tables: Tables, index: DataFrame, codes: DataFrame, declared: DataFrame | None
) -> DataFrame:
    """Compute each column's inclusion coverage against each table's first column and each code list in ``codes``.

    ``index`` is the materialized ``value_index`` of ``tables``. A ``declared`` foreign key is considered only if its
    child and parent both exist and have the same data type.
    """
    is_first = _is_first_column(tables)
    if declared is not None:
        entries = [
            (name, *column)
            for name, df in tables.items()
            for column in df.dtypes
            if column[1] in KEY_TYPES
        ]
        columns = literal_table(
            index.sparkSession,
            "table_name string, column_name string, data_type string",
            entries,
        )
        parents = (
            columns.filter(is_first)
            .selectExpr(*_AS_PARENT)
            .union(_list_values(codes).drop("value"))
        )
        declared = declared.join(columns.filter(~is_first), COLUMN).join(
            parents, [*PARENT_COLUMNS, "data_type"], "left_semi"
        )
    return inclusion_coverage(
        index.filter(~is_first), _parent_values(tables, index, codes), declared
    )


def foreign_key_coverage_by_kind(
    tables: Tables, split_index: DataFrame, codes: DataFrame
) -> DataFrame:
    """Compute each column's foreign key coverage per ``row_kind`` from a materialized, split ``value_index``.

    Each best match for the whole column gets a ``verdict`` of ``holds`` or ``fails``. If none holds for a row kind,
    that kind's own best matches are ``conditional``. Rows with a null kind count only towards the whole column.
    """
    index = materialize(merge_split_index(split_index))
    child_cols = [*COLUMN, "row_kind"]
    overall_best = (
        discover_foreign_keys(tables, index, codes, None)
        .filter("is_best")
        .select(*COLUMN, *PARENT_COLUMNS)
    )
    children = split_index.filter(~_is_first_column(tables)).filter(
        "row_kind IS NOT NULL"
    )
    expected = children.select(*child_cols).distinct().join(overall_best, COLUMN)
    coverage = inclusion_coverage(
        children, _parent_values(tables, index, codes), expected
    )

    any_expected_holds = F.expr("bool_or(is_declared AND is_candidate)").over(
        Window.partitionBy(*child_cols)
    )
    reported = coverage.withColumn("is_explained", any_expected_holds).filter(
        "is_declared OR is_best AND NOT is_explained"
    )
    verdict = "CASE WHEN NOT is_declared THEN 'conditional' WHEN is_candidate THEN 'holds' ELSE 'fails' END AS verdict"
    return reported.selectExpr(
        *child_cols,
        *PARENT_COLUMNS,
        "row_count",
        "value_count",
        "matched_rows",
        "matched_values",
        verdict,
    )


def column_catalog(db: Snapshot, tables: Tables, foreign_keys: DataFrame) -> DataFrame:
    """List each column of ``tables`` with its declared metadata, alias, foreign keys (``points_at``) and usage count."""
    parent = F.expr("concat_ws('.', parent_table, nullif(parent_list, ''))")
    parents = foreign_keys.groupBy(*COLUMN).agg(
        F.array_join(F.array_sort(F.collect_set(parent)), ",").alias("points_at")
    )
    catalog = column_usage(tables)
    for metadata in (declared_columns(db, list(tables)), field_dictionary(db), parents):
        catalog = catalog.join(metadata, COLUMN, "left")
    metadata_cols = (
        "data_type",
        "declared_size",
        "nullability",
        "column_alias",
        "points_at",
        "usage_count",
    )
    return catalog.select(*COLUMN, *metadata_cols)


def foreign_key_discovery(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Infer which columns reference which tables and code lists, and compare that with the declared foreign keys.

    Inference uses only the data; the field dictionary or the ``foreign_keys`` option only sets ``is_declared``. The
    best matches are written to ``foreign_keys``, which ``column_catalog_report`` accepts as input. The
    ``disagreements`` report lists declared foreign keys that the data does not support, and undeclared best matches.
    """
    with Job("foreign_key_discovery", spark, source_dir, options) as job:
        tables = _deduplicate_legacy_tables(job)
        index = job.write("staging/value_index", value_index(tables)).result()
        codes = job.db.codes.table.filter("list_name <> 'fieldlst'")
        coverage = job.write_table(
            discover_foreign_keys(tables, index, codes, declared_foreign_keys(job))
        )
        job.write(
            "foreign_keys", coverage.filter("is_best").select(*COLUMN, *PARENT_COLUMNS)
        )
        job.report(
            "disagreements",
            coverage.filter(
                "if(is_declared, NOT is_candidate AND row_count > 0, is_best)"
            ),
        )
        return coverage


def conditional_link_discovery(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Find the row kinds for which each foreign key holds or fails, and the foreign keys specific to one kind.

    A column's meaning often depends on the row: the pledge reference is a key on a payment but a marker on a gift.
    Row kinds are ledger line types, name types, relation roles and stacked sources. The ``exceptions`` report lists
    the cases that a mapping must handle separately.
    """
    with Job("conditional_link_discovery", spark, source_dir, options) as job:
        tables = _deduplicate_legacy_tables(job)
        split_by = {
            name: TABLES[name].split_by for name in tables if TABLES[name].split_by
        }
        index = job.write(
            "staging/value_index", value_index(tables, split_by=split_by)
        ).result()
        coverage = job.write_table(
            foreign_key_coverage_by_kind(
                tables, index, job.db.codes.table.filter("list_name <> 'fieldlst'")
            )
        )
        job.report("exceptions", coverage.filter("verdict <> 'holds'"))
        return coverage


def primary_key_discovery(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Find every minimal candidate key of each table, stacked source and code list."""
    with Job("primary_key_discovery", spark, source_dir, options) as job:
        return job.result(
            find_minimal_keys(
                _load_discovered_tables(job, tuple(TABLES)), SPLIT_COLUMNS
            )
        )


def column_catalog_report(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """List every legacy column with its type, declared size, nullability, alias, foreign keys and usage count."""
    with Job("column_catalog_report", spark, source_dir, options) as job:
        return job.result(
            column_catalog(
                job.db,
                _load_discovered_tables(job, LEGACY_TABLES),
                declared_foreign_keys(job),
            )
        )
