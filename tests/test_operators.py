"""Tests for the lookup, reshape, update, cleansing, quality and profiling operators on small, hand-checked inputs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from giftferry.operators import cleanse, lookups, profile, quality
from giftferry.operators.changes import (
    conform_to_schema,
    update_from,
    update_where,
    upsert,
)
from giftferry.operators.ranking import first_per_group, canonical_codes, flag_primary
from giftferry.operators.reshape import union_by_key, unpivot_slots
from tests.support import make_df, values


def test_null_join_keys_do_not_match(spark):
    df = make_df(spark, "k string, n int", [("a", 1), ("b", 2), (None, 3)])
    lookup_df = make_df(spark, "id string, v string", [("a", "x"), (None, "y")])
    assert values(lookups.lookup(df, lookup_df, {"k": "id"})) == [
        (None, 3, None),
        ("a", 1, "x"),
        ("b", 2, None),
    ]
    assert values(
        lookups.keep_matching(df, lookup_df.union(lookup_df), {"k": "id"}), "n"
    ) == [1]
    assert values(lookups.drop_matching(df, lookup_df, {"k": "id"}), "n") == [2, 3]


def test_reference_filters_match_any_foreign_key_column(spark):
    df = make_df(
        spark,
        "k string, active boolean",
        [("a", False), ("b", None), ("c", True), ("d", None)],
    )
    child_df = make_df(spark, "x string, y string", [("a", None), ("a", "b")])
    assert values(lookups.filter_referenced(df, "k", child_df, ["x", "y"]), "k") == [
        "a",
        "b",
    ]
    assert values(
        lookups.filter_referenced(df, "k", child_df, ["x", "y"], F.col("active")), "k"
    ) == ["a", "b", "c"]
    assert values(lookups.filter_unreferenced(df, "k", child_df, ["x", "y"]), "k") == [
        "c",
        "d",
    ]


def test_lookup_or_default_does_not_duplicate_rows(spark):
    df = make_df(spark, "k string", [("a",), ("b",), (None,)])
    lookup_df = make_df(spark, "m string", [("a",), ("a",), (None,)])
    assert values(
        df.withColumn("v", lookups.lookup_or_default("k", lookup_df, "none")), "v"
    ) == ["a", "none", "none"]


@pytest.mark.parametrize("broadcast", [True, False])
def test_decode_is_case_sensitive_and_scoped_to_code_list(spark, broadcast):
    rows = [("one", "a", "A1"), ("two", "a", "A2"), ("one", "", ""), ("one", "n", None)]
    codes = lookups.CodeLists(
        make_df(spark, "list_name string, table_code string, table_val string", rows),
        broadcast,
    )
    df = make_df(spark, "c string", [("a",), ("A",), ("",), ("n",), (None,)])
    decoded_df = codes.decode(df, ["first"], first=("c", "one"), second=("c", "two"))
    assert values(decoded_df) == [("", "", None), ("a", "A1", "A2")]


def test_first_per_group_and_flag_primary_select_top_ranked_row(spark):
    df = make_df(
        spark,
        "id int, owner string, rank int",
        [(1, "a", 5), (2, "a", 9), (3, "a", None), (4, "b", 1)],
    )
    order_by = [F.desc("rank"), "id"]
    assert values(first_per_group(df.union(df), "owner", order_by), "id") == [2, 4]
    assert values(
        flag_primary(df, "id", "owner", order_by).filter("is_primary"), "id"
    ) == [2, 4]
    flagged_df = flag_primary(
        df, "id", "owner", order_by, among=df.filter("id IN (1, 3)")
    )
    assert values(flagged_df, "id", "is_primary") == [
        (1, True),
        (2, False),
        (3, False),
        (4, False),
    ]


def test_canonical_code_is_lowest_code_per_label(spark):
    df = make_df(
        spark,
        "code string, label string",
        [("BIOL", "Biology"), ("BIO", "Biology"), ("X", "biology")],
    )
    assert values(canonical_codes(df, "label", "code", "lowest"), "lowest") == [
        "BIO",
        "BIO",
        "X",
    ]


def test_unpivot_slots(spark):
    df = make_df(
        spark,
        "id int, a string, b string, x int, y int",
        [(1, "", "b", 1, 2), (2, None, "", 3, 4)],
    )
    slots = {"text": ("a", "b"), "extra": ("x", "y")}
    assert values(unpivot_slots(df, slots)) == [(1, 2, "b", 2)]
    assert values(unpivot_slots(df, slots, keep_empty=True)) == [
        (1, 2, "b", 2),
        (2, None, None, None),
    ]


def test_union_by_key_does_not_deduplicate_within_right_side(spark):
    left_df = make_df(spark, "k string, side int", [("a", 1)])
    right_df = make_df(spark, "k string", [("a",), ("b",), ("b",)])
    assert values(union_by_key(left_df, right_df, "k")) == [
        ("a", 1),
        ("b", None),
        ("b", None),
    ]


def test_update_operators_and_conform_to_schema(spark):
    df = make_df(
        spark,
        "k int, a string, b string",
        [(1, "a", "b"), (2, None, "d"), (3, "e", "f")],
    )
    swapped_df = update_where(df, F.col("a") < "c", a=F.col("b"), b=F.col("a"))
    assert values(swapped_df) == [(1, "b", "a"), (2, None, "d"), (3, "e", "f")]
    source_df = make_df(spark, "k int, a string", [(1, None), (2, "new")])
    assert values(update_from(df, source_df, "k"), "k", "a") == [
        (1, None),
        (2, "new"),
        (3, "e"),
    ]
    assert values(update_from(df, source_df, "k", only_null=True), "k", "a") == [
        (1, "a"),
        (2, "new"),
        (3, "e"),
    ]
    conformed_df = conform_to_schema(
        df.filter("k = 2"), {"k": "string", "a": "string", "z": "int"}, {"a": "?"}
    )
    assert values(conformed_df) == [("2", "?", "d", None)]


def test_upsert(spark):
    target_df = make_df(
        spark, "k int, n int, note string", [(1, 5, "x"), (2, 5, "y"), (3, None, None)]
    )
    source_df = make_df(spark, "k int, n int", [(1, 9), (2, 1), (4, None)])
    assert values(
        upsert(target_df, source_df, "k", {"n": F.greatest}).drop("before")
    ) == [
        (1, 9, "x", "update"),
        (2, 5, "y", "unchanged"),
        (3, None, None, "keep"),
        (4, None, None, "insert"),
    ]


def collect_years(df):
    return [
        tuple(timestamp and timestamp.year for timestamp in row) for row in df.collect()
    ]


def make_timestamps_df(spark, *year_pairs):
    rows = [
        tuple(year and datetime(year, 1, 1) for year in pair) for pair in year_pairs
    ]
    return make_df(spark, "a timestamp_ntz, b timestamp_ntz", rows)


def test_reversed_audit_dates_are_swapped(spark):
    ordered_df = cleanse.order_audit_dates(
        make_timestamps_df(spark, (2020, 2019), (None, 2019), (2019, 2020)), "a", "b"
    )
    assert collect_years(ordered_df) == [(2019, 2020), (None, 2019), (2019, 2020)]


def test_repair_sentinel_dates(spark):
    cases = {
        (2000, 2999): (2000, 2000),
        (None, 2999): (None, 2999),
        (2998, 2999): (None, 2998),
        (2500, 2500): (2500, 2500),
        (2000, 1701): (2000, 2000),
        (2999, 1701): (None, None),
    }
    assert collect_years(
        cleanse.repair_sentinel_dates(make_timestamps_df(spark, *cases), "a", "b")
    ) == list(cases.values())


def test_seasonal_window_from_month_flags(spark):
    cases = {
        "YYYNNNNNNNYY": ("11", "01", "03", "31"),
        "YYNNNNNNNNNN": ("01", "01", "02", "28"),
        "NNNNNNNNNYYY": ("10", "01", "12", "31"),
        "NNNYYY?NNNNN": ("04", "01", None, None),
        "NYNNNYYNNNNN": ("02", "01", "02", "28"),
        "YYYYYYYYYYYY": (None, None, None, None),
        "NNNNNNNNNNNN": (None, None, None, None),
    }
    months = [f"m{index}" for index in range(12)]
    rows = [[None if flag == "?" else flag for flag in flags] for flags in cases]
    seasons_df = cleanse.seasonal_window(
        make_df(spark, ", ".join(f"{m} string" for m in months), rows), months
    )
    assert [tuple(row) for row in seasons_df.drop(*months).collect()] == list(
        cases.values()
    )


def test_corrections_do_not_chain(spark):
    df = make_df(
        spark, "city string, state string", [("a", "s"), ("b", "s"), (None, "s")]
    )
    corrections = {"a": {"city": "b", "state": "t"}, "b": {"city": "c"}}
    assert values(cleanse.apply_corrections(df, "city", corrections)) == [
        (None, "s"),
        ("b", "t"),
        ("c", "s"),
    ]
    assert values(cleanse.apply_corrections(df, "city", {})) == values(df)


def test_each_row_is_either_valid_or_rejected(spark):
    df = make_df(spark, "n int", [(1,), (20,), (-30,), (None,)])
    checked_df = quality.add_reject_reason(
        quality.add_reject_reason(df, negative=F.col("n") < 0), large=F.abs("n") > 9
    )
    assert values(quality.filter_valid(checked_df), "n") == [None, 1]
    assert values(quality.rejected(checked_df, "n")) == [
        (-30, "negative"),
        (20, "large"),
    ]


@pytest.mark.parametrize("keys", [["a", "a"], ["a", None]])
def test_primary_key_error_reports_duplicate_or_null_key(spark, keys):
    with pytest.raises(quality.DataQualityError, match=repr(keys[1])):
        quality.require_primary_key(
            make_df(spark, "k string", [(key,) for key in keys]), "k"
        )


def test_error_classes_end_at_the_first_colon(spark):
    rows = [
        ("1", "BAD_STATE:x: y", "A"),
        ("1", "BAD_STATE:z", "A"),
        (None, "timeout", ""),
        ("2", "timeout", None),
    ]
    errors_df = make_df(spark, "k string, e string, state string", rows)
    assert values(quality.triage_errors(errors_df, "e", "k", ["state"])) == [
        ("", "state", "", 1, 0),
        ("BAD_STATE:", "state", "A", 2, 1),
    ]


def test_profile_counts_empty_strings_as_used_and_false_only_as_non_null(spark):
    tables = {
        "t": make_df(
            spark,
            "`a.b` string, flag boolean",
            [("x", True), ("", False), (None, None)],
        )
    }
    assert values(profile.column_usage(tables)) == [
        ("t", "a.b", "string", 2),
        ("t", "flag", "boolean", 2),
    ]
    assert values(profile.field_usage(tables), "column_name", "used_count") == [
        ("a.b", 2),
        ("flag", 1),
    ]
    assert values(profile.text_cardinality(tables)) == [("t", "a.b", 1, 1)]
    assert values(profile.text_widths(tables, 0)) == [("t", "a.b", 1, 1)]


def test_code_usage_includes_unused_codes_and_excludes_unknown_codes(spark):
    counts_df = profile.value_counts(
        {"t": make_df(spark, "c string", [("O'A",), ("O'A",), ("Z",)])}, {"t": ["c"]}
    )
    columns_df = make_df(
        spark,
        "table_name string, column_name string, lookup_list string",
        [("t", "c", "l")],
    )
    codes_df = make_df(
        spark,
        "lookup_list string, code string, label string",
        [("l", "O'A", "a"), ("l", "B", "b")],
    )
    usage_df = profile.code_usage(
        profile.lookup_domains(columns_df, codes_df), counts_df
    )
    assert values(usage_df, "ordinal", "code", "usage_count") == [
        (1, "B", 0),
        (2, "O'A", 2),
    ]
