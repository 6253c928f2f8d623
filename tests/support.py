"""Test helpers for building small snapshots and comparing results with their SQL specification."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from giftferry.session import build_session
from giftferry.sources.schemas import TABLES
from giftferry.specs import build_spec_sql


def local_session() -> SparkSession:
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="giftferry-tests-"),
        "spark.driver.memory": "6g",
        # Tests run many short queries, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", config)


def sample_dir(scale: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. Rows may omit columns and give timestamps as ISO strings, decimals as strings or ints."""
    arrow_schema = to_arrow_schema(schema)

    def coerce_value(name: str, value: object) -> object:
        column_type = arrow_schema.field(name).type
        if pa.types.is_timestamp(column_type) and isinstance(value, str):
            return datetime.fromisoformat(value)
        return (
            Decimal(value)
            if pa.types.is_decimal(column_type) and value is not None
            else value
        )

    return pa.Table.from_pylist(
        [{name: coerce_value(name, v) for name, v in row.items()} for row in rows],
        arrow_schema,
    )


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _to_arrow_table(schema, (dict(zip(schema.names, row)) for row in rows)), schema
    )


def write_rows(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(TABLES[table_name].schema, rows), path)


def write_snapshot(folder: Path, **tables: Iterable[dict]) -> str:
    """Write a Parquet snapshot. Tables that are not provided are written empty."""
    for name in TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def read_rows(path: Path | str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def codes(**code_lists: dict[str, str | None]) -> list[dict]:
    return [
        {"list_name": name, "table_code": code, "table_val": label}
        for name, labels in code_lists.items()
        for code, label in labels.items()
    ]


def make_target_extract(
    *records: dict, persons: Iterable[str] = (), organizations: Iterable[str] = ()
) -> list[dict]:
    """Build a target extract: account ``acct-X`` for each ID X, contact ``cont-X`` for persons, then ``records``."""

    def make_account(entity_id: str, contact_id: str | None) -> dict:
        fields = {
            "target_id": f"acct-{entity_id}",
            "external_id": entity_id,
            "record_name": f"Name {entity_id}",
        }
        return {"source_table": "accounts", "contact_id": contact_id, **fields}

    rows = [
        *(make_account(p, f"cont-{p}") for p in persons),
        *(make_account(o, None) for o in organizations),
        *records,
    ]
    return [
        {"rowno": row_number, **row} for row_number, row in enumerate(rows, start=1)
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or sorted scalar values if one column is specified. Nulls sort first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def iter_plan_nodes(df: DataFrame) -> Iterator:
    """Execute ``df`` and return an iterator over its physical plan nodes."""
    df.collect()
    return walk_plan(df._jdf.queryExecution().executedPlan())


def get_child_nodes(node) -> list:
    if node.nodeName() == "AdaptiveSparkPlan":
        return [node.executedPlan()]
    if node.nodeName().endswith("QueryStage"):
        return [node.plan()]
    return [node.children().apply(n) for n in range(node.children().size())]


def walk_plan(node) -> Iterator:
    yield node
    for child in get_child_nodes(node):
        yield from walk_plan(child)


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows in the row groups scanned when ``df`` is collected."""
    scans = (node for node in iter_plan_nodes(df) if node.nodeName().startswith("Scan"))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_shuffled_rows(df: DataFrame) -> int:
    """Count the rows shuffled when ``df`` is collected."""
    shuffles = (node for node in iter_plan_nodes(df) if node.nodeName() == "Exchange")
    return sum(
        shuffle.metrics().apply("shuffleRecordsWritten").value() for shuffle in shuffles
    )


def count_shuffled_bytes(df: DataFrame) -> int:
    """Count the uncompressed bytes shuffled when ``df`` is collected."""
    return sum(
        node.metrics().apply("dataSize").value()
        for node in iter_plan_nodes(df)
        if node.nodeName() == "Exchange"
    )


def run_sql(folder: Path | str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "**/*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    assert (
        not actual - expected and not expected - actual
    ), f"unexpected: {list(actual - expected)[:3]}\nmissing: {list(expected - actual)[:3]}"


def assert_meets_spec(job_name: str, folder: Path | str, result: DataFrame) -> int:
    """Assert that a job's result matches its SQL specification, and return the row count."""
    columns, expected = run_sql(folder, build_spec_sql(job_name))
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)
    return len(expected)


# Synthetic, deliberately corrupted values.
EDGE_CASE_TEXTS = (
    "",
    "  ",
    "\t",
    "default",
    "Y",
    "N",
    "zz",
    "a'b",
    'x,"y"\r\n',
    "\\N",
    "é🎓",
    "0",
    "-",
    "a@b",
    "1999\n",
)
EDGE_CASE_TIMESTAMPS = (
    "1700-01-01",
    "1900-01-01",
    "2020-04-01",
    "2026-07-15",
    "2500-01-01",
    "2999-12-31 23:59:59.999999",
)
EDGE_CASE_AMOUNTS = ("0", "-1", "0.0001", "-250.5", "12345678901.2345")
EDGE_CASE_FOREIGN_KEYS = (-1, 0, 1, 2, 5000, 5001, 10**12)
# Columns to skew by assigning one value to about a third of the rows.
HOT_KEY_COLUMNS = ("addrid", "ownerid", "schlid", "jobsid", "giftid", "paylinkkey")


def corrupt_rows(table_name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    """Return the rows with nulls, edge cases, padding, hot keys and duplicates injected. Only their keys stay valid."""
    table = TABLES[table_name]
    edge_cases = {
        "string": EDGE_CASE_TEXTS,
        "timestamp_ntz": EDGE_CASE_TIMESTAMPS,
        "decimal(19,4)": EDGE_CASE_AMOUNTS,
        "bigint": EDGE_CASE_FOREIGN_KEYS,
    }
    # Rows that share a key must stay identical, so deduplicate first and reintroduce duplicates afterwards.
    corrupted = list(
        {tuple(row[column] for column in table.key): dict(row) for row in rows}.values()
    )
    for column in table.schema:
        dtype = column.dataType.simpleString()
        column_values = [row[column.name] for row in rows]
        hot_key = (
            Counter(filter(None, column_values)).most_common(1)[0][0]
            if column.name in HOT_KEY_COLUMNS
            else None
        )
        for row in corrupted:
            if column.name not in (*table.key, "source_table"):
                if hot_key and rng.random() < 1 / 3:
                    row[column.name] = hot_key
                elif rng.random() < 0.06:
                    row[column.name] = rng.choice(
                        [
                            None,
                            rng.choice(column_values),
                            rng.choice(edge_cases.get(dtype, (True,))),
                        ]
                    )
            if (
                dtype == "string"
                and row[column.name] is not None
                and rng.random() < 0.1
            ):
                row[column.name] = f" {row[column.name]}  "
    if table_name == "gifts":
        corrupted += [
            {**line, "giftkey": key, "giftallkey": key}
            for key, line in enumerate(corrupted[:40], start=10**9)
        ]
    if table.has_copies:
        corrupted += rng.sample(corrupted, len(corrupted) // 10) + [corrupted[0]] * (
            len(corrupted) // 2
        )
    rng.shuffle(corrupted)
    return corrupted
