"""Inspect the schema declared by each file of a table.

Spark infers a table's schema from a single file, reads columns missing from other files as null, and treats every
column as nullable. This module reads each file's footer instead, in Spark tasks, and avoids data scans where possible.
"""

from __future__ import annotations

import csv
import io
import json
import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from giftferry.session import Background
from giftferry.sources import storage

# Pickle this module by value, so executors need PyArrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of footers read per task. With at most this many files in total, PyArrow reads them on the driver.
FILES_PER_TASK = 32
# Field metadata key for the column width declared by the source database. The width is not enforced.
WIDTH = "width"

_SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"
_SPARK_TEXT_TYPE = "__CHAR_VARCHAR_TYPE_STRING"
# Some Spark types have no ORC equivalent, so the Spark type is stored in the column metadata under this key.
_ORC_TYPE = "spark.sql.catalyst.type"
_COMPRESSIONS = {"gz": "gzip", "bz2": "bz2"}


class DeclaredColumn(NamedTuple):
    """A declared column definition. ``data_type`` is None for CSV files, which declare no types."""

    column_name: str
    data_type: str | None
    declared_size: str | None
    nullable: bool


class FileSchema(NamedTuple):
    """A schema shared by ``n_files`` files. ``example`` is the first of those files."""

    example: str
    n_files: int
    columns: tuple[DeclaredColumn, ...]


def _to_declared_column(
    name: str, data_type: str, nullable: bool, notes: Mapping[str, object]
) -> DeclaredColumn:
    declared_type = notes.get(_SPARK_TEXT_TYPE) or notes.get(_ORC_TYPE) or data_type
    size_match = re.fullmatch(r"(char|varchar|decimal)\((.*)\)", declared_type)
    size = size_match[2] if size_match else notes.get(WIDTH)
    normalized_type = (
        "string" if size_match and size_match[1] != "decimal" else declared_type
    )
    return DeclaredColumn(
        name.lower(), normalized_type, None if size is None else str(size), nullable
    )


def declared(field: StructField) -> DeclaredColumn:
    """Convert a Spark field, lowercasing its name and mapping ``char`` and ``varchar`` to ``string`` with a size."""
    return _to_declared_column(
        field.name, field.dataType.simpleString(), field.nullable, field.metadata
    )


def _type_name(arrow_type: pa.DataType) -> str:
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except TypeError:
        return str(arrow_type)


def _get_declared_columns(schema: pa.Schema) -> list[DeclaredColumn]:
    spark_schema = StructType.fromJson(
        json.loads((schema.metadata or {}).get(_SPARK_SCHEMA, '{"fields": []}'))
    )
    columns = []
    for field in schema:
        if field.name in spark_schema.names:
            data_type = spark_schema[field.name].dataType.simpleString()
            metadata = spark_schema[field.name].metadata
        else:
            data_type = _type_name(field.type)
            metadata = {
                key.decode(): value.decode(errors="replace")
                for key, value in (field.metadata or {}).items()
            }
        columns.append(
            _to_declared_column(field.name, data_type, field.nullable, metadata)
        )
    return columns


def _count(batches: Iterable[pa.RecordBatch], n_columns: int) -> list[int]:
    """Return the row count followed by the null count of each column."""
    counts = [0] * (n_columns + 1)
    for batch in batches:
        counts = [
            a + b
            for a, b in zip(
                counts, [len(batch), *(column.null_count for column in batch.columns)]
            )
        ]
    return counts


def _inspect_parquet(
    source: pa.NativeFile, counting: bool
) -> tuple[list[DeclaredColumn], list[int]]:
    from pyarrow import parquet

    file = parquet.ParquetFile(source)
    null_counts = dict.fromkeys(file.schema_arrow.names, 0)
    for index in range(file.num_row_groups if counting else 0):
        row_group = file.metadata.row_group(index)
        stats = {
            chunk.path_in_schema: chunk.statistics
            for chunk in map(row_group.column, range(row_group.num_columns))
        }
        for name in null_counts:
            has_null_count = stats.get(name) is not None and stats[name].has_null_count
            null_counts[name] += (
                stats[name]
                if has_null_count
                else file.read_row_group(index, [name])[name]
            ).null_count
    return _get_declared_columns(file.schema_arrow), [
        file.metadata.num_rows,
        *null_counts.values(),
    ]


def _inspect_orc(
    source: pa.NativeFile, counting: bool
) -> tuple[list[DeclaredColumn], list[int]]:
    from pyarrow import orc

    file = orc.ORCFile(source)
    stripes = map(file.read_stripe, range(file.nstripes if counting else 0))
    return _get_declared_columns(file.schema), _count(stripes, len(file.schema))


def _inspect_csv(
    source: pa.NativeFile, counting: bool
) -> tuple[list[DeclaredColumn], list[int]]:
    from pyarrow.csv import ConvertOptions, ParseOptions, ReadOptions, open_csv

    stream = io.BufferedReader(source)
    names = next(csv.reader([stream.readline().decode("utf-8-sig")]), [])
    convert_options = ConvertOptions(
        column_types=dict.fromkeys(names, pa.string()),
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
    )
    options = (
        ReadOptions(column_names=names),
        ParseOptions(newlines_in_values=True),
        convert_options,
    )
    batches = open_csv(stream, *options) if counting and stream.peek(1) else []
    return [DeclaredColumn(name.lower(), None, None, True) for name in names], _count(
        batches, len(names)
    )


_INSPECTORS = {"parquet": _inspect_parquet, "orc": _inspect_orc, "csv": _inspect_csv}


def _open(uri: str) -> pa.NativeFile:
    from pyarrow.fs import FileSystem

    file_system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return file_system.open_input_file(path)


def _can_open(uri: str) -> bool:
    try:
        _open(uri).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _inspect_file(
    file: str, file_format: str, counting: bool, content: bytes | None = None
) -> dict:
    with _open(file) if content is None else pa.BufferReader(content) as source:
        compression = _COMPRESSIONS.get(file.rpartition(".")[2])
        try:
            stream = (
                pa.CompressedInputStream(source, compression) if compression else source
            )
            columns, (n_rows, *nulls) = _INSPECTORS[file_format](stream, counting)
        except (OSError, ValueError) as error:
            return {
                "file": file,
                "row_count": 0,
                "columns": [],
                "null_counts": [],
                "error": str(error),
            }
    return {
        "file": file,
        "row_count": n_rows,
        "columns": [c._asdict() for c in columns],
        "null_counts": nulls,
    }


def profile_files(
    spark: SparkSession, files: Sequence[str], file_format: str, counting: bool = True
) -> DataFrame:
    """Return one row per ``file`` URI with its ``columns``, ``null_counts`` and ``row_count``, or an ``error``.

    Each entry in ``columns`` has the fields of ``DeclaredColumn``. Parquet counts come from footer statistics, and
    data is only scanned where those are missing. On file systems that PyArrow cannot open, Spark loads each file in
    full, which limits files to 2 GB.
    """
    if _can_open(files[0]):
        files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
            -(-len(files) // FILES_PER_TASK)
        )
    else:
        binary_df = spark.read.load(
            [storage.uri_to_path(uri) for uri in files],
            "binaryFile",
            recursiveFileLookup=True,
        )
        files_df = binary_df.selectExpr("_metadata.file_path AS file", "content")

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                profile = _inspect_file(
                    row["file"], file_format, counting, row.get("content")
                )
                yield pa.record_batch({"facts": [json.dumps(profile)]})

    columns_type = "array<struct<column_name string, data_type string, declared_size string, nullable boolean>>"
    schema = f"file string, row_count bigint, columns {columns_type}, null_counts array<bigint>, error string"
    return files_df.mapInArrow(profile_partition, "facts string").selectExpr(
        f"inline(array(from_json(facts, '{schema}')))"
    )


def _read_columns_by_file(
    spark: SparkSession, files: Sequence[str], file_format: str
) -> list[tuple[DeclaredColumn, ...]]:
    if files and _can_open(files[0]):
        return [
            tuple(
                DeclaredColumn(**c)
                for c in _inspect_file(file, file_format, False)["columns"]
            )
            for file in files
        ]
    with Background(spark, FILES_PER_TASK) as runner:
        futures = [
            runner.submit(spark.read.load, storage.uri_to_path(file), file_format)
            for file in files
        ]
    return [tuple(map(declared, future.result().schema)) for future in futures]


def get_file_schemas(
    spark: SparkSession, files: Sequence[str], file_format: str
) -> list[FileSchema]:
    """Return the distinct schemas of ``files``, most common first, without scanning any data.

    If PyArrow cannot open the files, Spark reads each footer in a separate task and ``NOT NULL`` is not detected.
    """
    if len(files) > FILES_PER_TASK and _can_open(files[0]):
        grouped = profile_files(spark, files, file_format, counting=False).groupBy(
            "columns"
        )
        groups = grouped.agg(F.min("file"), F.count("*")).collect()
    else:
        files_by_schema = defaultdict(list)
        for file, columns in zip(
            files, _read_columns_by_file(spark, files, file_format)
        ):
            files_by_schema[columns].append(file)
        groups = [
            (columns, min(uris), len(uris)) for columns, uris in files_by_schema.items()
        ]
    schemas = (
        FileSchema(file, n, tuple(DeclaredColumn(*column) for column in columns))
        for columns, file, n in groups
    )
    return sorted(schemas, key=lambda schema: (-schema.n_files, schema.example))


def merge_file_schemas(schemas: Sequence[FileSchema]) -> list[DeclaredColumn]:
    """Merge schemas, keeping each column's first definition. A column is nullable unless every schema requires it."""
    versions_by_name = defaultdict(list)
    for schema in schemas:
        for column in schema.columns:
            versions_by_name[column.column_name].append(column)
    return [
        versions[0]._replace(
            nullable=len(versions) < len(schemas)
            or any(column.nullable for column in versions)
        )
        for versions in versions_by_name.values()
    ]
