"""Sources that read a raw or staged snapshot from a single directory."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from giftferry.sources import storage
from giftferry.sources.buckets import BucketSpec
from giftferry.sources.footers import FileSchema
from giftferry.sources.load_files import csv_read_options
from giftferry.sources.locations import FORMATS, FileTable
from giftferry.sources.schemas import TABLES, SchemaError

# Marker file for a staged snapshot, whose tables are validated, trimmed and, if split, partitioned by ``PART``.
STAGED_MARKER = "_STAGED"
PART = "part"


class Folder:
    """Reads each table from a file or directory named ``<table>.parquet``, ``<table>.orc`` or ``<table>.csv``."""

    is_staged = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._found: dict[str, FileTable | None] = {}

    def has(self, name: str) -> bool:
        if name not in self._found:
            paths = (
                storage.join_path(self.path, f"{name}.{file_format}")
                for file_format in FORMATS
            )
            self._found[name] = next(
                (
                    FileTable(self.spark, p)
                    for p in paths
                    if storage.exists(self.spark, p)
                ),
                None,
            )
        return self._found[name] is not None

    def files(self, name: str) -> FileTable:
        if not self.has(name):
            raise SchemaError(
                f"{name} is not in {self.path} as any of {', '.join(FORMATS)}"
            )
        return self._found[name]

    def validate(self, name: str) -> None:
        self.files(name).validate(TABLES[name])

    def read(self, name: str) -> DataFrame:
        return self.files(name).read(TABLES[name])

    def discover(self, name: str) -> DataFrame:
        return self.files(name).discover(TABLES[name])

    def layouts(self, name: str) -> list[FileSchema]:
        return self.files(name).layouts()

    def stream(self, name: str, **options: object) -> DataFrame:
        if self.size(name):
            self.validate(name)
        file_format = self.files(name).format
        options |= csv_read_options() if file_format == "csv" else {}
        # A streaming source requires a literal path to be a directory, but a glob can also match a single file.
        glob_pattern = storage.join_path(self.path, f"{{{name}}}.{file_format}")
        reader = self.spark.readStream.options(
            recursiveFileLookup=self.is_staged, **options
        )
        return reader.load(glob_pattern, file_format, TABLES[name].schema)

    def size(self, name: str) -> int | None:
        return storage.get_size_in_bytes(self.spark, self.files(name).path)

    def buckets(self, name: str) -> int | None:
        return None

    def digest(self) -> str:
        return storage.fingerprint_files(
            self.spark, [self.files(name).path for name in TABLES]
        )


class StagedFolder(Folder):
    """Reads a staged snapshot that was validated on write. Its marker file stores the spec of each bucketed table."""

    is_staged = True

    @staticmethod
    def mark(
        spark: SparkSession, path: str, bucket_specs: Mapping[str, BucketSpec]
    ) -> None:
        specs_json = json.dumps(
            {name: asdict(spec) for name, spec in bucket_specs.items()}
        )
        storage.write_text(spark, storage.join_path(path, STAGED_MARKER), specs_json)

    @cached_property
    def _bucketed(self) -> dict[str, BucketSpec]:
        specs_json = storage.read_text(
            self.spark, storage.join_path(self.path, STAGED_MARKER)
        )
        return {
            name: BucketSpec(**fields)
            for name, fields in json.loads(specs_json or "{}").items()
        }

    def validate(self, name: str) -> None:
        self.files(name)

    def read(self, name: str) -> DataFrame:
        table, path = TABLES[name], self.files(name).path
        schema_ddl = ", ".join(
            f"{column.name} {column.dataType.simpleString()}" for column in table.schema
        )
        schema_ddl += f", {PART} string" if table.split_by else ""
        if self.buckets(name):
            return self._bucketed[name].read(self.spark, path, schema_ddl)
        return self.spark.read.schema(schema_ddl).parquet(path)

    def discover(self, name: str) -> DataFrame:
        return self.read(name).drop(PART)

    def buckets(self, name: str) -> int | None:
        return self._bucketed[name].count if name in self._bucketed else None
