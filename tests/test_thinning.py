"""Tests that prefiltering keeps non-matching rows out of shuffles without losing matches. All rows are synthetic."""

import pytest
from pyspark.sql import functions as F

from giftferry.operators import lookups
from giftferry.operators.ranking import deduplicate_by_key, flag_primary
from giftferry.plans.giving import gifts
from giftferry.sources.storage import materialize
from tests.support import (
    count_shuffled_bytes,
    configured,
    make_target_extract,
    make_df,
    count_shuffled_rows,
    values,
)


@pytest.mark.parametrize("slots", [100, lookups.FILTER_SLOTS])
def test_splits_preserve_rows_and_matches_regardless_of_filter_saturation(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(lookups, "FILTER_SLOTS", slots)
    df = make_df(
        spark,
        "id long, key long",
        enumerate([*range(-200, 200), *range(30), None, None]),
    )
    match_split = lookups.split_possibly_matching(df, "key", spark.range(30), "id")
    for (candidate_df, excluded_df), extra_keys in (
        (match_split, []),
        (lookups.split_duplicate_candidates(df, "key"), [None]),
    ):
        assert values(candidate_df.union(excluded_df)) == values(df)
        excluded_keys = set(values(excluded_df, "key"))
        assert len(excluded_keys) > 200 and excluded_keys.isdisjoint(
            [*range(30), *extra_keys]
        )


def test_deduplication_does_not_shuffle_unique_rows(spark):
    keys = [*range(1000), None]
    df = materialize(
        make_df(
            spark,
            "key long, note string",
            [(key, "x" * 1000) for key in [*keys, 7, 7, None]],
        )
    )
    assert count_shuffled_bytes(deduplicate_by_key(df, "key")) < 100_000
    assert values(deduplicate_by_key(df, "key"), "key") == [None, *range(1000)]


def test_flag_primary_ranks_and_joins_group_columns_in_one_shuffle(spark):
    df = materialize(
        spark.range(1000).selectExpr(
            "id", "nullif(id % 4, 3) AS owner", "repeat('x', 1000) AS note"
        )
    )
    groups_df = make_df(
        spark, "owner long, name string", [(0, "a"), (1, "b"), (9, "c")]
    )
    eligible_df = df.filter("owner <> 1")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        flagged_df = flag_primary(
            df, "id", "owner", [F.desc("id")], eligible_df, groups_df
        )
        assert count_shuffled_bytes(flagged_df) < 1_000_000
    assert values(flagged_df.filter("is_primary"), "id", "name") == [(996, "a")]
    expected_df = flag_primary(df, "id", "owner", [F.desc("id")], eligible_df).join(
        groups_df, "owner"
    )
    assert values(flagged_df) == values(expected_df, *flagged_df.columns)


def test_rejected_gift_lines_does_not_shuffle_lines_of_valid_gifts(spark, snapshot):
    line = {"gifttype": "g", "giftjntkey": 0, "giftamount": 5}
    ledger = [
        {**line, "giftkey": n, "giftallkey": n, "giftid": "A" if n > 6000 else "B"}
        for n in range(6000, 7000)
    ]
    db = snapshot(gifts=ledger, target_extract=make_target_extract(persons="A"))
    db.plans["screened_outright_lines"] = materialize(gifts.screened_outright_lines(db))
    db.plans["screened_gifts"] = materialize(gifts.screened_gifts(db))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert count_shuffled_rows(gifts.rejected_gift_lines(db)) < 20
    assert values(gifts.rejected_gift_lines(db), "giftkey", "reason") == [
        (6000, "no_donor_account")
    ]
