"""Tests for value-based foreign key and primary key discovery on synthetic tables."""

import random
from dataclasses import replace
from itertools import combinations, product

import pytest

from giftferry.operators import inclusion, unique_keys
from giftferry.operators.inclusion import value_index
from giftferry.operators.unique_keys import find_minimal_keys
from giftferry.plans.audit.keys import (
    column_catalog_report,
    discover_foreign_keys,
    foreign_key_discovery,
    foreign_key_coverage_by_kind,
)
from giftferry.sources.schemas import FOREIGN_KEYS, TABLES
from giftferry.specs import build_spec_sql
from tests.support import (
    assert_same_rows,
    make_df,
    iter_plan_nodes,
    read_rows,
    run_sql,
    values,
    write_rows,
)


def test_foreign_key_coverage_matches_hand_computed_values(spark):
    long_id = "x" * 100
    owners_df = make_df(spark, "id string", [("1",), ("2",), (long_id,)])
    rows = [(n, "1", "a", 0, None) for n in range(1, 9)] + [
        (9, long_id, "A", 1, ""),
        (10, long_id + "y", "", 2, None),
    ]
    tables = {
        "owners": owners_df,
        "items": make_df(
            spark, "key long, owner string, code string, link long, x string", rows
        ),
    }
    codes_df = make_df(
        spark,
        "list_name string, table_code string",
        [("ab", "a"), ("ab", ""), *product("uv", "aA")],
    )
    fk_rows = [
        ("items", "x", "code_table", "ab"),
        ("items", "link", "owners", ""),
        ("items", "code", "code_table", "no"),
    ]
    declared_df = make_df(
        spark,
        FOREIGN_KEYS.schema.toDDL(),
        [*fk_rows, *[("items", "owner", "owners", "")] * 2],
    )

    actual = values(
        discover_foreign_keys(tables, value_index(tables), codes_df, declared_df).drop(
            "table_name"
        )
    )
    assert actual == [
        ("code", "code_table", "ab", 9, 2, 8, 1, False, False, False),
        ("code", "code_table", "u", 9, 2, 9, 2, True, True, False),
        ("code", "code_table", "v", 9, 2, 9, 2, True, True, False),
        ("link", "items", "", 10, 3, 2, 2, False, False, False),
        ("owner", "owners", "", 10, 3, 9, 2, True, True, True),
        ("x", "code_table", "ab", 0, 0, 0, 0, False, False, True),
    ]
    undeclared_df = discover_foreign_keys(
        tables, value_index(tables), codes_df, None
    ).drop("table_name")
    assert values(undeclared_df) == [(*row[:-1], False) for row in actual[:-1]]


def test_coverage_by_kind_detects_polymorphic_foreign_key(spark):
    references = [
        *(("gift", f"p{n}") for n in range(30)),
        ("memo", "none"),
        *[("transfer", "LIB")] * 2,
        (None, "p1"),
    ]
    tables = {
        "people": make_df(spark, "id string", [(f"p{n}",) for n in range(30)]),
        "lines": make_df(
            spark,
            "key long, row_kind string, party string",
            [(n, *ref) for n, ref in enumerate(references)],
        ),
    }
    codes_df = make_df(spark, "list_name string, table_code string", [("funds", "LIB")])
    coverage_df = foreign_key_coverage_by_kind(
        tables, value_index(tables, split_by={"lines": "row_kind"}), codes_df
    )
    assert values(coverage_df.drop("table_name")) == [
        ("party", "gift", "people", "", 30, 30, 30, 30, "holds"),
        ("party", "memo", "people", "", 1, 1, 0, 0, "fails"),
        ("party", "transfer", "code_table", "funds", 2, 1, 2, 1, "conditional"),
        ("party", "transfer", "people", "", 2, 1, 0, 0, "fails"),
    ]


def test_partitions_scale_with_input_and_counts_aggregate_across_chunks(
    spark, monkeypatch
):
    for name, limit in {
        "CHUNK_BYTES": 1,
        "CELLS_PER_TASK": 5_000,
        "ENTRIES_PER_TASK": 2_500,
    }.items():
        monkeypatch.setattr(inclusion, name, limit)

    def get_max_shuffle_partitions(df):
        return max(
            node.numPartitions()
            for node in iter_plan_nodes(df)
            if node.nodeName() == "Exchange"
        )

    tables = {
        "lines": spark.range(25_000, numPartitions=1).selectExpr("id", "id % 3 AS link")
    }
    index_df = value_index(tables)
    fk_df = discover_foreign_keys(
        tables,
        index_df,
        make_df(spark, "list_name string, table_code string", []),
        None,
    )
    assert all(
        get_max_shuffle_partitions(df) >= 10
        for df in (index_df, inclusion.merge_split_index(index_df), fk_df)
    )
    assert values(fk_df) == [
        ("lines", "link", "lines", "", 25_000, 3, 25_000, 3, True, True, False)
    ]


def test_foreign_keys_are_discovered_without_data_dictionary_and_cataloged(
    spark, sample, tmp_path, options, written
):
    code_rows = [
        row
        for row in read_rows(f"{sample}/code_table.parquet")
        if row["list_name"].strip() != "fieldlst"
    ]
    write_rows(tmp_path / "codes.parquet", "code_table", code_rows)
    table_paths = {name: f"{sample}/{name}.parquet" for name in TABLES} | {
        "code_table": str(tmp_path / "codes.parquet")
    }
    _, with_dictionary = run_sql(sample, build_spec_sql("foreign_key_discovery"))

    actual = foreign_key_discovery(spark, table_paths, options).collect()
    assert_same_rows(actual, [(*row[:-1], False) for row in with_dictionary if row[6]])
    declared = [row for row in with_dictionary if row[-1] and row[4]]
    assert sum(row[-2] for row in declared) >= 0.9 * len(declared) > 40

    catalog_options = replace(
        options, foreign_keys=str(written("foreign_key_discovery/foreign_keys"))
    )
    catalog = dict(
        values(
            column_catalog_report(spark, table_paths, catalog_options),
            "column_name",
            "points_at",
        )
    )
    referenced_tables = [
        catalog[column] for column in ("giftid", "paylinkkey", "giftrest", "giftcomm")
    ]
    assert referenced_tables == [
        "corebio",
        "gifts",
        "code_table.chart_of_accounts",
        None,
    ]


def brute_force_candidate_keys(columns, rows):
    rows, keys = set(rows), []
    for size in range(1, len(columns) + 1):
        for candidate in combinations(range(len(columns)), size):
            key_values = {tuple(row[n] for n in candidate) for row in rows}
            is_key = (
                rows
                and len(key_values) == len(rows)
                and all(None not in key_value for key_value in key_values)
            )
            if is_key and not any(set(key) <= set(candidate) for key in keys):
                keys.append(candidate)
    return [
        (",".join(sorted(columns[n] for n in key)), len(key), len(rows)) for key in keys
    ]


def test_minimal_keys_match_brute_force(spark):
    rng = random.Random(5)
    columns = ["part", *"fedcba"]
    rows = [
        (
            f"p{part}",
            *(
                rng.choice([*map(str, range(cardinality)), ""])
                for cardinality in (1, 1, 2, 4, 9, 40)
            ),
        )
        for part, size in enumerate([1, 2, 5, 12, 30, 60])
        for _ in range(size)
    ]
    rows += [
        *rows[:20],
        ("p3", None, *"zzzzz"),
        (None, *"yyyyyy"),
        ("tie", None, *"qqqqq"),
        ("tie", *"qqqqqq"),
    ]
    schema = ", ".join(f"{name} string" for name in columns)
    tables = {
        name: make_df(spark, schema, data)
        for name, data in {"t": rows, "u": rows[:110], "none": []}.items()
    }
    groups = {("t", "table", ""): rows, ("u", "table", ""): rows[:110]}
    groups |= {
        ("t", "part", part): [row for row in rows if row[0] == part]
        for part, *_ in rows
        if part
    }
    expected = [
        (*group, *key)
        for group, data in groups.items()
        for key in brute_force_candidate_keys(columns, data)
    ]
    assert_same_rows(find_minimal_keys(tables, {"t": "part"}).collect(), expected)
    assert len(expected) > 20


@pytest.mark.parametrize(
    "n_rows", [4096, 1500], ids=["every combination", "some combinations"]
)
def test_wide_composite_key_is_found_in_at_most_two_full_scans(
    spark, monkeypatch, n_rows
):
    scans = []
    original_scan = unique_keys._try_on_all_rows
    monkeypatch.setattr(
        unique_keys,
        "_try_on_all_rows",
        lambda *args: scans.append(original_scan(*args)),
    )
    digits_df = spark.range(n_rows).selectExpr(
        *(f"id div {4**n} % 4 AS d{n}" for n in range(6)), "'same' AS other"
    )
    assert values(find_minimal_keys({"t": digits_df}), "key_columns", "row_count") == [
        ("d0,d1,d2,d3,d4,d5", n_rows)
    ]
    assert len(scans) <= 2
