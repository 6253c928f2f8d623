"""Read and validate tables stored as files or registered in the session catalog."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from giftferry.functions.columns import project, same
from giftferry.sources import storage
from giftferry.sources.footers import (
    FileSchema,
    declared,
    get_file_schemas,
    merge_file_schemas,
)
from giftferry.sources.load_files import csv_read_options, read_csv
from giftferry.sources.schemas import SchemaError, Table

FORMATS = ("parquet", "orc", "csv")


def _get_dataframe_schema(name: str, df: DataFrame) -> FileSchema:
    return FileSchema(name, 1, tuple(map(declared, df.schema)))


def _validate_schemas(
    table: Table,
    schemas: list[FileSchema],
    find_mismatches: Callable[[Mapping], list[str]],
) -> None:
    errors = []
    for example, n_files, columns in schemas:
        if mismatches := find_mismatches(
            {column.column_name: column.data_type for column in columns}
        ):
            suffix = f" and {n_files - 1} more files" if n_files > 1 else ""
            errors.append(f"{table.name} in {example}{suffix}: {'; '.join(mismatches)}")
    if errors:
        raise SchemaError("\n".join(errors))


def _validate_columns(table: Table, schemas: list[FileSchema]) -> None:
    _validate_schemas(table, schemas, table.problems)


def _validate_schema_consistency(table: Table, schemas: list[FileSchema]) -> None:
    """Raise ``SchemaError`` if a column's type differs between files, or only some files have a column of ``table``.

    The expected type is the one declared in ``table`` if any file uses it, otherwise the one in the most common schema.
    """
    observed_types = {
        (column.column_name, column.data_type)
        for schema in schemas
        for column in schema.columns
    }
    expected_types = {
        column.column_name: column.data_type for column in merge_file_schemas(schemas)
    }
    expected_types.update(
        observed_types.intersection(declared(column)[:2] for column in table.schema)
    )

    def find_mismatches(actual_types: Mapping[str, str]) -> list[str]:
        return [
            (
                f"{name} is {actual_types[name]}, not {data_type}"
                if name in actual_types
                else f"{name} is missing"
            )
            for name, data_type in expected_types.items()
            if actual_types.get(name) != data_type
            and (name in actual_types or name in table.schema.names)
        ]

    _validate_schemas(table, schemas, find_mismatches)


@dataclass(frozen=True)
class FileTable:
    """A table stored as a file or folder. The format is inferred from the extension and defaults to Parquet."""

    spark: SparkSession
    path: str

    @property
    def format(self) -> str:
        return next(
            (fmt for fmt in FORMATS if self.path.rstrip("/").endswith(f".{fmt}")),
            "parquet",
        )

    @property
    def short_name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2].removesuffix(f".{self.format}")

    def _require(self, table: Table) -> None:
        if not storage.exists(self.spark, self.path):
            raise SchemaError(f"{table.name} is not at {self.path}")

    def _csv_schema(self, table: Table) -> StructType:
        types = {column.name: column.dataType for column in table.schema}
        names = self.spark.read.options(**csv_read_options()).csv(self.path).columns
        return StructType(
            [StructField(name, types.get(name.lower(), StringType())) for name in names]
        )

    def discover(self, table: Table) -> DataFrame:
        """Read the table with the merged schema of its files. CSV columns use the types declared in ``table``.

        Inconsistent schemas raise a ``SchemaError`` naming the files. Only columns not declared in ``table`` may be
        missing from some files, in which case they are read as null.
        """
        self._require(table)
        if self.format == "csv":
            return read_csv(self.spark, self.path, self._csv_schema(table))
        schemas = self.layouts()
        _validate_schema_consistency(table, schemas)
        return self.spark.read.load(
            self.path, self.format, mergeSchema=len(schemas) > 1
        )

    def layouts(self) -> list[FileSchema]:
        return get_file_schemas(
            self.spark, storage.list_files(self.spark, self.path), self.format
        )

    def validate(self, table: Table) -> None:
        """Raise a ``SchemaError`` naming the file if a column of ``table`` is missing or has the wrong type.

        For CSV, only the first file is checked, because the others are compared against it at read time.
        """
        if self.format == "csv":
            self._require(table)
            _validate_columns(
                table,
                [
                    FileSchema(
                        self.path, 1, tuple(map(declared, self._csv_schema(table)))
                    )
                ],
            )
        else:
            self.read(table)

    def read(self, table: Table) -> DataFrame:
        if self.format == "csv":
            self.validate(table)
            return project(self.discover(table), **same(*table.schema.names))
        self._require(table)
        df = self.spark.read.load(self.path, self.format, table.schema)
        if not (files := df.inputFiles()):
            raise SchemaError(f"{table.name} has no file in {self.path}")
        # Partition columns are encoded in folder names and do not appear in file footers.
        partition_columns = tuple(
            declared(column)
            for column in table.schema
            if f"/{column.name}=" in files[0].lower()
        )
        schemas = get_file_schemas(self.spark, files, self.format)
        _validate_columns(
            table,
            [
                schema._replace(columns=schema.columns + partition_columns)
                for schema in schemas
            ],
        )
        return (
            df if df.columns == table.schema.names else project(df, *table.schema.names)
        )


@dataclass(frozen=True)
class CatalogTable:
    """A catalog table or view, identified as ``table``, ``database.table`` or ``catalog.database.table``."""

    spark: SparkSession
    name: str

    @property
    def short_name(self) -> str:
        return self.name.rpartition(".")[2].strip("`")

    def discover(self, table: Table) -> DataFrame:
        try:
            return self.spark.table(self.name)
        except AnalysisException as error:
            raise SchemaError(
                f"{table.name} cannot be read from {self.name}: {error.getCondition()}"
            ) from error

    def layouts(self) -> list[FileSchema]:
        return [_get_dataframe_schema(self.name, self.spark.table(self.name))]

    def validate(self, table: Table) -> None:
        _validate_columns(
            table, [_get_dataframe_schema(self.name, self.discover(table))]
        )

    def read(self, table: Table) -> DataFrame:
        self.validate(table)
        return project(self.discover(table), **same(*table.schema.names))


def resolve_location(spark: SparkSession, location: str) -> FileTable | CatalogTable:
    """Resolve ``location`` as a path if it contains a slash, otherwise as a catalog table name."""
    return (
        FileTable(spark, location) if "/" in location else CatalogTable(spark, location)
    )
