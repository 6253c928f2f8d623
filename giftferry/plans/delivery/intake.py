"""Ingestion of the target's export, success and error files into the extract table that every load reads."""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from giftferry.functions.columns import case_when, literal_table, project, map_values
from giftferry.functions.text import blank_to_null
from giftferry.operators.lookups import lookup
from giftferry.operators.ranking import assign_ordinals
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources import storage
from giftferry.sources.csv_records import Dialect, header_names, split_records
from giftferry.sources.load_files import parse_record
from giftferry.sources.schemas import (
    LEDGER_EXTRACTS,
    TABLES,
    SchemaError,
    source_table,
    get_string_columns,
)

EXTRACT_SCHEMA = TABLES["target_extract"].schema

# Maps each extract column to its header in the target's files.
TARGET_HEADERS = {
    "target_id": "Id",
    "external_id": "External_ID__c",
    "loaded_at": "CreatedDate",
    "record_name": "Name",
    "account_type": "Type",
    "contact_id": "PersonContactId",
    "record_type_id": "RecordTypeId",
    "primary_member_id": "Primary_Member__c",
    "secondary_member_id": "Secondary_Member__c",
    "inverse_id": "InverseId",
    "object_type": "ObjectType",
    "error_text": "ERROR",
    "address_type": "AddressType",
    "state_name": "State",
    "country_name": "Country",
    "username": "Username",
    "first_name": "FirstName",
    "last_name": "LastName",
    "email": "Email",
    "is_active": "IsActive",
    "profile_id": "ProfileId",
    "external_username": "External_Username__c",
}


@dataclass(frozen=True)
class FileKind:
    """A category of input file whose records are ingested as rows of ``source_table``."""

    source_table: str

    @property
    def columns(self) -> list[str]:
        return [
            name
            for name in source_table("target_extract", self.source_table).schema.names
            if name != "rowno"
        ]


# Each kind is identified by its folder or file name. Rows are numbered in this order, so a success takes precedence
# over an error with the same timestamp.
FILE_KINDS = {
    **{
        name: FileKind(name)
        for name in ("record_types", "users", "accounts", "relations")
    },
    **dict.fromkeys(("errors", "successes"), FileKind("load_results")),
    **{name: FileKind(name) for name in LEDGER_EXTRACTS},
}

_CSV_NAME = re.compile(r"\.csv(\.(gz|bz2|deflate))?$", re.IGNORECASE)
_KIND_IN_PATH = "^[^/.]*"
_PERMISSIVE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "malformed"}


def _normalize_header(header: str) -> str:
    """Normalize a header for matching, since tools change its case and shorten the ``__c`` suffix of custom fields."""
    return header.strip().lower().replace("__c", "_c")


def _list_csv_files(job: Job, folder: str) -> list[str]:
    """Return the URIs of the CSV files in ``folder``. Fail on unknown file kinds and warn about non-CSV files."""
    if not storage.exists(job.spark, folder):
        raise SchemaError(f"{folder} does not exist")
    prefix = storage.build_folder_regex(job.spark, folder)
    names_by_uri = {
        uri: unquote(re.sub(prefix, "", uri))
        for uri in storage.list_files(job.spark, folder)
    }
    csv_files = {
        uri: name for uri, name in names_by_uri.items() if _CSV_NAME.search(name)
    }
    if not csv_files:
        raise SchemaError(f"{folder} holds no CSV file")
    for name in csv_files.values():
        if re.match(_KIND_IN_PATH, name)[0].lower() not in FILE_KINDS:
            raise SchemaError(f"{name} is none of {', '.join(FILE_KINDS)}")
    if non_csv_files := [
        [name] for uri, name in names_by_uri.items() if uri not in csv_files
    ]:
        job.warn(
            "other_files", literal_table(job.spark, "file_name string", non_csv_files)
        )
    return list(csv_files)


def _build_file_schema(file_name: str, kind: FileKind, header: list[str]) -> StructType:
    """Build a file's schema with extract column names. Unused columns are kept to validate a record's field count."""
    required_columns = {
        _normalize_header(TARGET_HEADERS[column]): column for column in kind.columns
    }
    names = [required_columns.pop(_normalize_header(name), None) for name in header]
    if required_columns:
        raise SchemaError(
            f"{file_name} lacks {', '.join(TARGET_HEADERS[column] for column in required_columns.values())}"
        )
    fields = [
        EXTRACT_SCHEMA[name] if name else StructField(f"other_{i}", StringType())
        for i, name in enumerate(names)
    ]
    return StructType([*fields, StructField("malformed", StringType())])


def _read_files(
    spark: SparkSession, folder: str, files: list[str], dialect: Dialect
) -> DataFrame:
    """Parse the records of all file schemas in one pass and return them with ``kind``, ``file_name`` and ``place``.

    The raw ``record`` is kept only for rows with a reject ``reason``. Only distinct headers are collected to the driver.
    """
    headers_df, records_df = split_records(
        spark, [storage.uri_to_path(file) for file in files], dialect=dialect
    )
    files_df = headers_df.withColumn(
        "file_name", storage.get_relative_path(spark, folder, "file")
    )
    files_df = files_df.withColumn(
        "kind", F.lower(F.regexp_extract("file_name", _KIND_IN_PATH, 0))
    )
    distinct_headers = (
        files_df.groupBy("kind", "header")
        .agg(F.min("file_name"), F.count("*"))
        .collect()
    )
    if sum(file_count for *_, file_count in distinct_headers) < len(files):
        listing_df = literal_table(spark, "file string", ([file] for file in files))
        headerless_df = listing_df.select(
            storage.get_relative_path(spark, folder, "file")
        ).subtract(files_df.select("file_name"))
        raise SchemaError(f"{headerless_df.first()[0]} has no header")

    schemas, parsed_columns = {}, {}
    for i, (kind, header, file_name, _) in enumerate(distinct_headers):
        schema = schemas[f"layout_{i}"] = _build_file_schema(
            file_name, FILE_KINDS[kind], header_names(header, dialect)
        )
        fields = parse_record(
            "record", schema, sep=dialect.delimiter, **_PERMISSIVE_OPTIONS
        )
        parsed_columns[f"layout_{i}"] = F.when(
            (F.col("kind") == kind) & (F.col("header") == header), fields
        )

    def coalesce_field(field: StructField) -> Column:
        candidates = (
            F.col(name)[field.name]
            for name, schema in schemas.items()
            if field.name in schema.names
        )
        return F.coalesce(*candidates, F.lit(None).cast(field.dataType))

    reject_conditions = {
        "unclosed_quote": F.col("unclosed"),
        "wrong_encoding": F.col("garbled"),
        "malformed": coalesce_field(StructField("malformed", StringType())).isNotNull(),
    }
    reason = case_when(
        ((condition, name) for name, condition in reject_conditions.items()), None
    )
    return project(
        lookup(records_df, files_df, "file", "inner").withColumns(parsed_columns),
        "file_name",
        "place",
        kind=F.array_position(F.lit(list(FILE_KINDS)), F.col("kind")),
        source_table=map_values(
            "kind", {name: kind.source_table for name, kind in FILE_KINDS.items()}
        ),
        **{field.name: coalesce_field(field) for field in EXTRACT_SCHEMA[2:]},
        reason=reason,
        record=F.when(reason.isNotNull(), F.col("record")),
    )


def target_file_intake(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Stack the target's CSV files, a folder or a file per kind in ``source_dir``, into ``target_extract.parquet``.

    Records are numbered by kind, file name and position, so taking in the same files again gives the same table. A
    file of any size is read by many tasks, unless it is compressed. Header case and column order do not matter. The
    settings name the files' delimiter and encoding.

    The job fails, and the last extract stays current, if there is no CSV file, or if one lacks a column or is of no
    known kind. Files of other formats are a finding. A record with the wrong number of fields, an unclosed quote, a
    value that is not of its column's type or bytes of another encoding is rejected with its file's name and the reason.
    """
    with Job("target_file_intake", spark, source_dir, options) as job:
        dialect = Dialect(
            options.settings.target_file_delimiter,
            options.settings.target_file_encoding,
        )
        files = _list_csv_files(job, source_dir)
        records_df = job.write(
            "staging/records", _read_files(spark, source_dir, files, dialect)
        ).result()
        job.reject(
            records_df.filter("record IS NOT NULL").select(
                "source_table", "file_name", "reason", "record"
            )
        )
        valid_df = records_df.filter("record IS NULL").drop("reason", "record")
        trimmed_df = valid_df.withColumns(
            {
                name: blank_to_null(F.trim(name))
                for name in get_string_columns(EXTRACT_SCHEMA)
            }
        )
        numbered_df = assign_ordinals(
            trimmed_df, ["kind", "file_name", "place"], "rowno"
        )
        return job.write(
            "target_extract.parquet", numbered_df.select(*EXTRACT_SCHEMA.names)
        ).result()
