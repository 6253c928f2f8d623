"""Write CSV load files for the target system, and read its extracts and result files.

Files are UTF-8 with a header row. Quotes are escaped by doubling, null is an empty field and an empty string is ``""``,
so no sentinel value is reserved and every value round-trips unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from giftferry.sources.csv_records import header_names, split_records
from giftferry.sources.schemas import SchemaError

# Load table columns that store the target's load results and are never exported to it.
RESULT_COLUMNS = ("id", "error")

ROWS_PER_FILE = 1_000_000
# Files up to this size are read by a single task. For larger files, a parallel read is worth the extra shuffle.
LARGE_FILE_BYTES = 256 << 20

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_target_header(column: str, overrides: Mapping[str, str]) -> str:
    """Return the target's header for ``column``: its override if set, otherwise its name in PascalCase."""
    return overrides.get(column) or "".join(
        word.capitalize() for word in column.split("_")
    )


def export_load(df: DataFrame, path: str, headers: Mapping[str, str]) -> None:
    """Write ``df`` without its result columns as load files in the new folder ``path``."""
    export_df = df.drop(*RESULT_COLUMNS)
    export_df.toDF(
        *(get_target_header(column, headers) for column in export_df.columns)
    ).write.options(
        **_DIALECT,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(
        path
    )


def csv_read_options() -> dict[str, object]:
    """Return CSV reader options that fail the read if a header or value does not match the declared schema."""
    return {
        **_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        # Strings equal to nullValue are read as null, so use a random value that no file contains.
        "nullValue": uuid.uuid4().hex,
        # Defaults to the NUL character, which the parser would then drop from quoted values.
        "charToEscapeQuoteEscaping": '"',
    }


def parse_record(record: str, schema: StructType, **options: str) -> Column:
    """Parse the CSV string in column ``record`` into a struct, using the same dialect as the file reader."""
    csv_options = {**csv_read_options(), "header": False, "multiLine": False, **options}
    return F.from_csv(record, schema.toDDL(), csv_options)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files whose headers match ``schema``, splitting large files across multiple tasks."""
    df = spark.read.schema(schema).options(**csv_read_options()).csv(path)
    is_large = f"_metadata.file_size > {LARGE_FILE_BYTES}"
    if spark.read.load(path, "binaryFile").filter(is_large).isEmpty():
        return df
    headers_df, records_df = split_records(spark, path, larger_than=LARGE_FILE_BYTES)
    for header, file in headers_df.groupBy("header").agg(F.min("file")).collect():
        if header_names(header.lower()) != [name.lower() for name in schema.names]:
            raise SchemaError(f"The header of {file} is not {','.join(schema.names)}")
    unclosed_quote_error = F.raise_error(
        F.concat("file", F.lit(" ends inside a quoted value"))
    )
    parsed = F.when(F.col("unclosed"), unclosed_quote_error).otherwise(
        parse_record("record", schema)
    )
    return df.filter(f"NOT {is_large}").union(
        records_df.select(F.inline(F.array(parsed)))
    )


def read_extract(
    spark: SparkSession, path: str, schema: StructType, headers: Mapping[str, str]
) -> DataFrame:
    """Read CSV files that use the target's headers into a DataFrame with the names and types of ``schema``."""
    csv_schema = StructType(
        [
            StructField(get_target_header(field.name, headers), field.dataType)
            for field in schema
        ]
    )
    return read_csv(spark, path, csv_schema).toDF(*schema.names)
