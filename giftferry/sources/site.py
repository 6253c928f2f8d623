"""Read a snapshot in place from a site's databases and folders, using the site's own table names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import union_all
from giftferry.sources.footers import FileSchema
from giftferry.sources.locations import CatalogTable, FileTable, resolve_location
from giftferry.sources.schemas import (
    LEDGER_EXTRACTS,
    SOURCES,
    TABLES,
    SchemaError,
    Table,
    source_table,
)


@dataclass(frozen=True)
class SiteTable:
    """A physical site table that stores ``table``. ``source`` is set if it is one source of a union table."""

    location: FileTable | CatalogTable
    table: Table
    source: str | None = None

    def tagged(self, df: DataFrame) -> DataFrame:
        return df.withColumn("source_table", F.lit(self.source)) if self.source else df


class Site:
    """A read-only source backed by a site's own tables.

    ``locations`` maps logical table names to catalog tables (``alumni.gift_lines``) or paths (``/exports/x.csv``).
    A union table is mapped either as a whole or by each of its ``SOURCES``, which then contain only the shared columns
    and their own. The extracts in ``LEDGER_EXTRACTS`` are optional.
    """

    is_staged = False

    def __init__(self, spark: SparkSession, locations: Mapping[str, str]):
        if unknown := set(locations).difference(TABLES, *SOURCES.values()):
            raise SchemaError(
                f"The map names unknown tables: {', '.join(sorted(unknown))}"
            )
        for name, sources in SOURCES.items():
            if name in locations and not locations.keys().isdisjoint(sources):
                raise SchemaError(f"{name} is mapped both whole and by its sources")
        self._locations = {
            name: resolve_location(spark, location)
            for name, location in locations.items()
        }

    def has(self, name: str) -> bool:
        return not self._locations.keys().isdisjoint([name, *SOURCES.get(name, ())])

    def parts(self, name: str) -> list[SiteTable]:
        """Return the site tables that make up the logical table ``name``."""
        if name in self._locations:
            return [SiteTable(self._locations[name], TABLES[name])]
        required = [
            source
            for source in SOURCES.get(name, [name])
            if source not in LEDGER_EXTRACTS
        ]
        if unmapped := [source for source in required if source not in self._locations]:
            raise SchemaError(
                f"{name} cannot be read, as the map lacks {', '.join(unmapped)}"
            )
        mapped = (source for source in SOURCES[name] if source in self._locations)
        return [
            SiteTable(self._locations[source], source_table(name, source), source)
            for source in mapped
        ]

    def validate(self, name: str) -> None:
        for part in self.parts(name):
            part.location.validate(part.table)

    def read(self, name: str) -> DataFrame:
        """Read and union the table's sources. ``source_table`` is a literal, so filtering on it prunes other scans."""
        dfs = (part.tagged(part.location.read(part.table)) for part in self.parts(name))
        return union_all(dfs, fill_missing=True).select(*TABLES[name].schema.names)

    def discover(self, name: str) -> DataFrame:
        """Read all of the site's columns with lowercase names: declared columns in schema order, then any extras."""
        source_dfs = (
            part.tagged(part.location.discover(part.table)) for part in self.parts(name)
        )
        df = union_all(
            (src_df.toDF(*map(str.lower, src_df.columns)) for src_df in source_dfs),
            fill_missing=True,
        )
        positions = {
            column: index for index, column in enumerate(TABLES[name].schema.names)
        }
        return df.select(
            *(
                df[f"`{c}`"]
                for c in sorted(
                    df.columns, key=lambda c: positions.get(c, len(positions))
                )
            )
        )

    def layouts(self, name: str) -> list[FileSchema]:
        return [
            schema for part in self.parts(name) for schema in part.location.layouts()
        ]

    def files(self, name: str) -> FileTable:
        raise SchemaError(
            f"This job looks at the files of {name}, so its source must be a folder and not a map"
        )

    def stream(self, name: str, **options: object) -> DataFrame:
        raise SchemaError(
            f"A stream follows the files of {name}, so its source must be a folder and not a map"
        )

    def size(self, name: str) -> int | None:
        return None

    def buckets(self, name: str) -> int | None:
        return None

    def digest(self) -> str:
        """Return a checksum of all tables. Scans every row, as views and remote tables have no files to fingerprint."""
        hash_dfs = (
            self.read(name).selectExpr(
                f"xxhash64('{name}', {', '.join(f'xxhash64({c})' for c in table.schema.names)})"
            )
            for name, table in TABLES.items()
        )
        row_hashes_df = union_all(df.toDF("hash") for df in hash_dfs)
        return str(
            row_hashes_df.selectExpr("sum(CAST(hash AS decimal(38, 0)))").first()[0]
        )
