"""Tests for the gift ledger, using small gift and pledge examples with hand-computed results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from giftferry.operators.quality import DataQualityError, rejected
from giftferry.plans.common.target import accounts
from giftferry.plans.giving import funds, gifts, pledges, sign_off
from tests.support import codes, make_target_extract, read_rows, values

FUNDS = [
    {"list_name": "chart_of_accounts", "table_code": code, "chart_goal": "g"}
    for code in ("LIB", "")
]
LOOKUP_TABLES = {
    "code_table": [*FUNDS, *codes(campaign_goals={"g": "Goal"})],
    "target_extract": make_target_extract(persons="ABC"),
}


def line(key, kind, amount, donor="A", **overrides):
    defaults = {
        "giftkey": key,
        "giftallkey": key,
        "giftjntkey": 0,
        "giftrest": "LIB",
        "gifteffdat": "2019-12-01",
    }
    return {
        **defaults,
        "gifttype": kind,
        "giftamount": amount,
        "giftid": donor,
        **overrides,
    }


SPLIT_AND_JOINT_GIFT = [
    line(6001, "g", 30),
    line(6002, "g", 20, giftallkey=6001, giftrest=" "),
    line(6003, "g", 30, "B", giftjntkey=6001),
    line(6004, "g", 20, "B", giftallkey=6003, giftjntkey=6002, giftrest=""),
    line(6005, "g", 7, "C", giftjntkey=5000),
    line(6006, "g", 8, "C", giftjntkey=9999),
    line(6007, "g", 9, "nobody"),
    line(6008, "g", 500),
    line(6009, "y", 500, giftplgkey=7001, gifthnrkey=6008),
]


def test_split_joint_gift_loads_as_one_transaction_and_rejects_reconcile(
    spark, source, options, written
):
    load_df = gifts.gift_transaction_load(
        spark, source(gifts=SPLIT_AND_JOINT_GIFT, **LOOKUP_TABLES), options
    )
    assert values(load_df, "external_id", "amount", "gift_name") == [
        ("6001", 100, "Name A 12/01/19 Outright Gift")
    ]
    reasons = {
        row["giftkey"]: row["reason"]
        for row in read_rows(written("gift_transaction_load/rejects"))
    }
    assert reasons == {
        6005: "invalid_joint_key",
        6006: "missing_parent_line",
        6007: "no_donor_account",
    }
    (totals,) = read_rows(written("gift_transaction_load/reports/control_totals"))
    assert list(totals.values()) == [7, 4, 3, 124, 100, 24, True]


def test_control_total_mismatch_blocks_gift_export(
    spark, source, options, out, monkeypatch
):
    original_fn = gifts.gift_transactions
    monkeypatch.setattr(
        gifts, "gift_transactions", lambda db: original_fn(db).union(original_fn(db))
    )
    with pytest.raises(DataQualityError, match="do not add up"):
        gifts.gift_transaction_load(
            spark, source(gifts=SPLIT_AND_JOINT_GIFT, **LOOKUP_TABLES), options
        )
    assert not list(out.rglob("*.csv"))


def test_joint_gift_allocations_and_soft_credit(snapshot):
    db = snapshot(gifts=SPLIT_AND_JOINT_GIFT, **LOOKUP_TABLES)
    allocations = values(
        gifts.gift_allocations(db), "external_id", "amount", "percentage"
    )
    assert allocations == [("6001-LIB", 60, 60), ("6001-default", 40, 40)]
    assert values(gifts.gift_soft_credits(db), "external_id", "amount") == [
        ("6001-B", 100)
    ]


def test_ledger_segments_prefer_credit_account(snapshot):
    cases = [
        ("a", "11111-2", "12345-678901"),
        ("b", " ", "12345-678901"),
        ("c", None, "12345-6789"),
    ]
    rows = [
        {**FUNDS[0], "table_code": code, "chart_cred": credit, "chart_acct": acct}
        for code, credit, acct in cases
    ]
    db = snapshot(code_table=[*rows, *codes(campaign_goals={"g": "Goal"})])
    assert values(
        funds.designations(db), "external_id", "ledger_code_1", "ledger_code_2"
    ) == [
        ("a", "11111", "2"),
        ("b", "12345", "678901"),
        ("c", None, None),
    ]


def test_approx_quantiles_are_input_values_within_rank_tolerance(snapshot):
    amounts = {
        "g": sorted(Decimal(n * n % 99_991).scaleb(-2) - 50 for n in range(30_000)),
        "p": [Decimal("123456789012345.6789"), Decimal("999999999999999.9999")],
    }
    rows = [
        (kind, amount) for kind, group in amounts.items() for amount in [*group, None]
    ]
    estimates = values(
        sign_off.amount_quantiles(
            snapshot(gifts=[line(n, *row) for n, row in enumerate(rows)])
        )
    )
    assert len(estimates) == 10
    for kind, _, percentile, count, estimate in estimates:
        group, tolerance = amounts[kind], 0.005 * count + 1
        min_rank = bisect_left(group, estimate) + 1
        max_rank = bisect_right(group, estimate)
        assert (
            count == len(group)
            and min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )
