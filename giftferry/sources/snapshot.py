"""The inputs of a migration: the legacy tables, their code lists and the target's extracts."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from giftferry.functions.columns import quoted, sql_text
from giftferry.operators.lookups import CodeLists
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources import storage
from giftferry.sources.folders import PART, STAGED_MARKER, Folder, StagedFolder
from giftferry.sources.schemas import (
    CODE_LIST_BY_COLUMN,
    TABLES,
    SchemaError,
    get_string_columns,
)
from giftferry.sources.site import Site

# Code lists are broadcast while their files are no larger than this, and joined like any table beyond it.
BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024


def part_of(value: str) -> str:
    """SQL for the partition of a value. Null, blank and odd ones share one, and the rows keep the value itself."""
    return f"if({value} RLIKE r'^[a-z_]{{1,32}}\\z', {value}, 'other-values')"


def trim_text(df: DataFrame) -> DataFrame:
    """Remove the padding spaces from both ends of every text. Blank stays distinct from null."""
    texts = set(get_string_columns(df.schema))
    return df.selectExpr(
        *(
            f"trim({quoted(c)}) AS {quoted(c)}" if c in texts else quoted(c)
            for c in df.columns
        )
    )


class Snapshot:
    """Lazy access to the input tables, and to the plans already built on them.

    ``folder`` holds the tables (see ``Folder``). In its place may stand a map of the places where the site keeps them,
    or the path of a ``.json`` file with such a map (see ``Site``).
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Mapping[str, str],
        options: RunOptions = DEFAULTS,
    ):
        self.spark = spark
        self.folder = folder
        self.settings = options.settings
        self.plans: dict[str, DataFrame] = dict(options.prepared)
        self._files: dict[str, DataFrame] = {}
        self._trimmed: dict[tuple[str, ...], DataFrame] = {}

    @cached_property
    def source(self) -> Folder | Site:
        if isinstance(self.folder, Mapping):
            return Site(self.spark, self.folder)
        if str(self.folder).endswith(".json"):
            if not storage.exists(self.spark, self.folder):
                raise SchemaError(f"There is no map of tables at {self.folder}")
            return Site(
                self.spark, json.loads(storage.read_text(self.spark, self.folder))
            )
        is_staged = storage.exists(
            self.spark, storage.join_path(self.folder, STAGED_MARKER)
        )
        return (StagedFolder if is_staged else Folder)(self.spark, self.folder)

    @property
    def is_staged(self) -> bool:
        return self.source.is_staged

    def has(self, name: str) -> bool:
        return self.source.has(name)

    def _read(self, name: str) -> DataFrame:
        if name not in self._files:
            self._files[name] = self.source.read(name)
        return self._files[name]

    def raw(self, name: str) -> DataFrame:
        """A table as delivered, checked against its declared schema and read with it."""
        return self._read(name).drop(PART)

    def discover(self, name: str) -> DataFrame:
        """A table as delivered, with whatever columns it describes."""
        return self.source.discover(name)

    def validate(self, name: str) -> None:
        """Fail if any file of the table lacks a declared column, which would be read as null, or has retyped one."""
        self.source.validate(name)

    def table(self, name: str, *kinds: str) -> DataFrame:
        """A table with trimmed text; if ``kinds`` are named, only the rows whose ``split_by`` is among them."""
        wanted = (name, *kinds)
        if wanted not in self._trimmed:
            rows = self._read(name)
            column = TABLES[name].split_by
            values = [sql_text(kind) for kind in kinds]
            if kinds and self.is_staged:
                parts = ", ".join(map(part_of, values))
                rows = rows.filter(
                    f"{PART} IN ({parts}) AND {column} IN ({', '.join(values)})"
                )
            elif kinds:
                # Parquet cannot evaluate trim(), but it can skip row groups on the looser contains().
                possible = " OR ".join(
                    f"contains({column}, {value})" for value in values
                )
                rows = rows.filter(
                    f"({possible}) AND trim({column}) IN ({', '.join(values)})"
                )
            self._trimmed[wanted] = (
                rows.drop(PART) if self.is_staged else trim_text(rows)
            )
        return self._trimmed[wanted]

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """A table with trimmed text, as a stream of the files that arrive in it. Those already there are checked."""
        limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return trim_text(self.source.stream(name, **limit))

    @cached_property
    def codes(self) -> CodeLists:
        """The code lists, marked for broadcast if their files are small."""
        size = self.source.size("code_table")
        return CodeLists(
            self.table("code_table"),
            broadcast=size is not None and size <= BROADCAST_LIMIT_BYTES,
        )

    def decode(
        self, df: DataFrame, required: Collection[str] = (), **labels: str
    ) -> DataFrame:
        """Add ``label=coded_column`` pairs, each from the code list declared for its column.

        Rows in which a ``required`` label is unknown are left out.
        """
        lookups = {
            label: (column, CODE_LIST_BY_COLUMN[column])
            for label, column in labels.items()
        }
        return self.codes.decode(df, required, **lookups)


Plan = Callable[[Snapshot], DataFrame]


def shared(plan: Plan) -> Plan:
    """Mark a plan that several others build on.

    It is built once per snapshot, and a written table can take its place (see ``Job.stage``).
    """

    @wraps(plan)
    def once(db: Snapshot) -> DataFrame:
        if plan.__name__ not in db.plans:
            db.plans[plan.__name__] = plan(db)
        return db.plans[plan.__name__]

    return once
