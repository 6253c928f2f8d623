"""Append additional sources to a stored load table without rewriting its existing rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import as_column, case_when, literal_table, project
from giftferry.operators.changes import conform_to_schema
from giftferry.operators.quality import DataQualityError
from giftferry.operators.totals import ControlTotals
from giftferry.sources import storage
from giftferry.sources.load_files import RESULT_COLUMNS
from giftferry.sources.schemas import SchemaError

SOURCE = "source_name"
_NEW, _STORED = "new", "stored"


class LoadTable:
    """A folder of Parquet files with a unique ``key``, such as the ``table`` of any load job. It need not exist yet.

    Appends only add files. Files are written to a hidden staging folder and then moved into place, so an interrupted
    append leaves no partial files, and retrying that source adds only the missing keys. Concurrent writers are not
    supported.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "external_id"):
        self._spark = spark
        self._path = path
        self._key = key

    def _data_files(self, folder: str) -> list[str]:
        return [
            name
            for name in storage.list_names(self._spark, folder)
            if not name.startswith(("_", "."))
        ]

    def read(self) -> DataFrame:
        """Read all rows with the merged schema of all sources. ``source_name`` is null unless a row was appended."""
        if self._data_files(self._path):
            df = self._spark.read.parquet(self._path, mergeSchema=True)
        else:
            df = literal_table(self._spark, f"{SOURCE} string", [])
        return conform_to_schema(df, dict.fromkeys((SOURCE, *RESULT_COLUMNS), "string"))

    def append(self, source: str, df: DataFrame) -> int:
        """Append the rows of ``df`` whose keys ``source`` has not already added, and return the number appended.

        Existing rows, including their ids and errors, are left unchanged. The source may add or omit columns. The
        append fails without modifying the table if a column's type differs from the stored type, or if any key is
        null, duplicated or owned by another source.
        """
        existing_df = self.read()
        key = as_column(self._key)
        self._require_types(source, df, existing_df)
        bounds = ControlTotals(lowest=F.min(key), highest=F.max(key))
        incoming_df = storage.materialize(
            bounds.watch(df.withColumn(SOURCE, F.lit(source)))
        )

        # Keys are prefixed by source and files are sorted by key, so the range filter skips most row groups.
        keyed_df = conform_to_schema(
            existing_df, {self._key: incoming_df.select(key).dtypes[0][1]}
        )
        in_range_df = project(
            keyed_df.filter(key.between(*bounds.of(incoming_df).values())),
            self._key,
            _owner=F.struct(SOURCE),
        )
        n_new = self._count_new_keys(source, incoming_df, in_range_df)
        if n_new:
            staging_dir = storage.join_path(self._path, "_pending", uuid.uuid4().hex)
            incoming_df.join(in_range_df, self._key, "left_anti").sortWithinPartitions(
                key
            ).write.parquet(staging_dir)
            for name in self._data_files(staging_dir):
                storage.move(
                    self._spark,
                    storage.join_path(staging_dir, name),
                    storage.join_path(self._path, name),
                )
        return n_new

    @staticmethod
    def _require_types(source: str, df: DataFrame, existing_df: DataFrame) -> None:
        expected_types = {name.lower(): dtype for name, dtype in existing_df.dtypes}
        mismatches = [
            (name, dtype)
            for name, dtype in df.dtypes
            if expected_types.get(name.lower(), dtype) != dtype
        ]
        if mismatches:
            errors = (
                f"{name} is {dtype}, not {expected_types[name.lower()]}"
                for name, dtype in mismatches
            )
            raise SchemaError(f"{source}: {'; '.join(errors)}")

    def _count_new_keys(
        self, source: str, incoming_df: DataFrame, in_range_df: DataFrame
    ) -> int:
        key = as_column(self._key)
        status_cases = [
            (key.isNull(), "null"),
            (F.col("_rows") > 1, "repeated"),
            (F.col("_owner").isNull(), _NEW),
            (F.col("_owner")[SOURCE] == source, _STORED),
        ]
        keys_df = (
            incoming_df.groupBy(key)
            .agg(F.count("*").alias("_rows"))
            .join(in_range_df, self._key, "left")
        )
        counts = (
            keys_df.groupBy(case_when(status_cases, "another source's"))
            .agg(F.count("*"), F.min(key))
            .collect()
        )
        errors = [
            f"{n} {status} (such as {example})"
            for status, n, example in counts
            if status not in (_NEW, _STORED)
        ]
        if errors:
            raise DataQualityError(
                f"{source} has keys that cannot be added: {', '.join(sorted(errors))}"
            )
        return sum(n for status, n, _ in counts if status == _NEW)
