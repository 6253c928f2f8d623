"""Tests for the physical plan properties that let jobs scale to large, skewed datasets."""

import importlib
import inspect
import pkgutil
import re
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from giftferry import plans
from giftferry.operators.lookups import lookup
from giftferry.operators.profile import column_usage
from giftferry.operators.ranking import first_per_group
from giftferry.plans.common.target import accounts
from giftferry.plans.giving.gifts import (
    gift_transactions,
    loaded_gifts,
    screened_outright_lines,
)
from giftferry.plans.giving.lines import cross_linked_lines
from giftferry.plans.giving.pledges import commitments
from giftferry.plans.people.households import latest_spouse_edges
from giftferry.sources import snapshot as snapshots
from giftferry.sources import storage
from giftferry.sources.snapshot import Snapshot
from tests.support import configured, count_shuffled_rows, values
from tests.test_giving import line

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_functions(module):
    """Yield the public functions defined in ``module`` that require only a snapshot and return a DataFrame."""
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        required = [
            p.name
            for p in signature.parameters.values()
            if p.default is p.empty and p.kind != p.VAR_KEYWORD
        ]
        is_plan = required == ["db"] and signature.return_annotation == "DataFrame"
        if (
            is_plan
            and function.__module__ == module.__name__
            and not name.startswith("_")
        ):
            yield function


MODULES = [
    importlib.import_module(m.name)
    for m in pkgutil.walk_packages(plans.__path__, "giftferry.plans.")
]


@pytest.fixture(scope="module")
def db(spark, sample):
    return Snapshot(spark, sample)


def test_plans_avoid_cartesian_joins_python_udfs_and_unpartitioned_windows(spark, db):
    plan_functions = [plan for module in MODULES for plan in get_plan_functions(module)]
    with configured(spark, NO_BROADCAST), ThreadPoolExecutor(6) as pool:
        plan_texts = list(
            pool.map(lambda plan: get_physical_plan(plan(db)), plan_functions)
        )
    assert len(plan_functions) > 90
    for plan, plan_text in zip(plan_functions, plan_texts):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan_text
        ), plan.__name__
        assert not re.search(
            r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan_text
        ), plan.__name__


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, how):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.shuffle.partitions": 32,
    }
    with configured(spark, NO_BROADCAST | skew_conf):
        skewed_key = "nullif(if(id % 3 = 0, 0, id), 1) AS k"
        fact_df = spark.range(60_000, numPartitions=6).selectExpr(
            skewed_key, "hash(id) AS v"
        )
        dimension_df = (
            spark.range(1_000).selectExpr("nullif(id, 1) AS k").groupBy("k").count()
        )
        joined_df = lookup(fact_df, dimension_df, "k", how)
        aggregated_df = (
            joined_df.groupBy("k")
            .agg(F.max(F.hash(*joined_df.columns)).alias("v"))
            .agg(F.max("v"))
        )
        aggregated_df.collect()
        assert "skew=true" in get_physical_plan(aggregated_df)


def test_first_per_group_applies_window_group_limit_before_shuffle(spark):
    plan_text = get_physical_plan(
        first_per_group(spark.range(100).selectExpr("id", "id % 3 AS k"), "k", ["id"])
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_text)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, db):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 5000}):
        assert "StringContains(source_table,accounts)" in get_physical_plan(
            accounts(db)
        )
        assert "StringContains(relisa,sp)" in get_physical_plan(latest_spouse_edges(db))
        assert not re.search("giftcomm|error_text", get_physical_plan(loaded_gifts(db)))


def count_shuffles_with_column(plan, column):
    """Count the shuffle exchanges in a physical plan whose output includes ``column``."""
    is_shuffle = plan.getClass().getSimpleName() == "ShuffleExchangeExec"
    children = (plan.children().apply(n) for n in range(plan.children().size()))
    return bool(is_shuffle and re.search(column, plan.output().toString())) + sum(
        count_shuffles_with_column(p, column) for p in children
    )


def make_unreferenced_gifts():
    """Build synthetic ledger lines that no other line references."""
    return [line(key, "g", 5) for key in range(6000, 7000)]


@pytest.mark.parametrize(
    ("plan", "rows"), [(screened_outright_lines, 1000), (cross_linked_lines, 1)]
)
def test_unreferenced_ledger_lines_are_not_shuffled(spark, snapshot, plan, rows):
    joint_gift = line(7000, "g", 5, "B", giftjntkey=6000)
    linked_payment = line(
        7001, "y", 5, giftplgkey=8000, gifthnrkey=6001, giftjntkey=6002
    )
    db = snapshot(gifts=[*make_unreferenced_gifts(), joint_gift, linked_payment])
    with configured(spark, NO_BROADCAST):
        assert count_shuffled_rows(plan(db)) < 50
    assert plan(db).count() == rows


def test_column_usage_scans_table_once(db):
    assert (
        get_physical_plan(column_usage({"research": db.table("research")})).count(
            "FileScan"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [(snapshots.BROADCAST_LIMIT_BYTES, True), (100, False)]
)
def test_code_lists_are_broadcast_only_within_size_limit(
    spark, sample, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(snapshots, "BROADCAST_LIMIT_BYTES", limit)
    db = Snapshot(spark, sample)
    with configured(spark, NO_BROADCAST):
        assert (
            "Broadcast"
            in get_physical_plan(db.decode(db.table("gifts"), tender="gifttender"))
        ) == is_broadcast


def test_scratch_paths_use_shared_storage():
    def make_mock_session(conf):
        context = SimpleNamespace(getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": "hdfs:///warehouse", **conf},
            sparkContext=context,
        )

    assert storage.new_scratch_path(
        make_mock_session({"spark.checkpoint.dir": "hdfs:///shared"})
    ).startswith("hdfs:///shared/")
    assert storage.new_scratch_path(make_mock_session({})).startswith(
        "hdfs:///warehouse/"
    )
