"""Tests for read-optimized layouts (bucketed ledger, clustered trace) and control totals that need no extra scan."""

import shutil

import pytest
from pyspark.sql import functions as F

from giftferry import RunOptions
from giftferry.operators import lookups
from giftferry.operators.totals import ControlTotals
from giftferry.plans.delivery.staging import write_staged_copy
from giftferry.plans.giving import gifts, pledges
from giftferry.plans.giving.lines import pointer_targets
from giftferry.plans.job import Job
from giftferry.sources.snapshot import Snapshot
from giftferry.sources.storage import materialize
from tests.support import (
    get_child_nodes,
    configured,
    make_df,
    walk_plan,
    iter_plan_nodes,
    values,
)


@pytest.fixture(scope="module")
def staged(spark, corrupted, tmp_path_factory):
    """Copy a staged snapshot to a path not registered in the catalog, simulating output from another session."""
    with Job("stage", spark, corrupted, RunOptions()) as job:
        staged_dir = write_staged_copy(
            job, ("gifts", "payments", "code_table", "target_extract")
        )
    return str(
        shutil.copytree(staged_dir, tmp_path_factory.mktemp("elsewhere") / "snapshot")
    )


def reads_buckets_in_place(side):
    while side.nodeName() != "Exchange" and len(get_child_nodes(side)) == 1:
        (side,) = get_child_nodes(side)
    return side.nodeName().startswith("Scan") and side.bucketedScan()


@pytest.mark.parametrize(
    ("plan", "parent_and_header_joins"),
    [
        (gifts.outright_lines, 1),
        (gifts.gift_transactions, 3),
        (pledges.commitments, 3),
        (pointer_targets, 1),
    ],
)
def test_bucketed_ledger_avoids_shuffle_in_parent_and_header_joins(
    spark, staged, plan, parent_and_header_joins
):
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 50,
        },
    ):
        nodes = walk_plan(
            plan(Snapshot(spark, staged))._jdf.queryExecution().executedPlan()
        )
        joins = [node for node in nodes if node.nodeName() == "SortMergeJoin"]
    assert (
        sum(any(map(reads_buckets_in_place, get_child_nodes(join))) for join in joins)
        >= parent_and_header_joins
    )


@pytest.mark.parametrize("n_rows", [1000, 0])
def test_observed_totals_trigger_no_spark_job_and_match_scanned_totals(spark, n_rows):
    observed, scanned = (
        ControlTotals(rows=F.count("*"), total=F.sum("id")) for _ in range(2)
    )
    df = materialize(
        observed.watch(spark.range(2000).repartition(3).join(spark.range(n_rows), "id"))
    )
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    job_count_before = get_job_count()
    totals = observed.of(df)
    assert get_job_count() == job_count_before
    assert (
        totals
        == scanned.of(df)
        == {"rows": n_rows, "total": sum(range(n_rows)) or None}
    )


def test_numeric_key_lookup_sorts_on_one_column_and_handles_hash_collisions(spark):
    keys = [(1, "a"), (1, "b"), (2, "a"), (1, ""), (1, None)]
    input_df = make_df(spark, "kind int, key string", [*keys, (1, "a"), (1, "c")])
    lookup_df = make_df(
        spark, "kind int, key string, n int", [(*key, n) for n, key in enumerate(keys)]
    )
    sort_merge_conf = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": 0}
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, **sort_merge_conf}
    ):
        result_df = lookups.lookup_by_numeric_key(
            input_df, lookup_df, ["kind", "key"], F.hash(F.length("key"))
        )
        assert {
            node.sortOrder().size()
            for node in iter_plan_nodes(result_df)
            if node.nodeName() == "Sort"
        } == {1}
    assert values(result_df) == [
        (1, "", 3),
        (1, "a", 0),
        (1, "a", 0),
        (1, "b", 1),
        (2, "a", 2),
    ]
