"""Assemble outright gifts from ledger lines that arrive out of order.

One streaming query resolves each line's transaction ID, and a second aggregates the resolved lines by gift. Both read
keyed state only for the keys in the current batch, so batch cost does not depend on the size of the history or the age
of the keys. A parent or donor can have any number of lines, so those keys are salted to avoid skew, and only one row
per salt is shuffled to the task that handles the parent or donor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import project, union_all
from giftferry.functions.money import GRAND_TOTAL_TYPE
from giftferry.plans.giving.lines import IS_JOINT, IS_PRIMARY, OUTRIGHT
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.streaming.sink import run_streaming_aggregation_via_log

LINE_COLUMNS = (
    "giftkey",
    "giftallkey",
    "giftjntkey",
    "gifttype",
    "giftid",
    "giftamount",
)
# Maximum number of tasks that one parent's or donor's lines are spread across. Unused salts take up no state.
NUM_SALT_BUCKETS = 1024


def build_line_events(ledger: DataFrame) -> DataFrame:
    """Emit each outright line once its ``xid`` is resolved, plus an ``asks`` event when a joint line arrives."""
    outright_lines = ledger.filter(F.col("gifttype") == OUTRIGHT).selectExpr(
        *LINE_COLUMNS, f"pmod(hash(giftkey), {NUM_SALT_BUCKETS}) AS salt"
    )
    joint_lines = outright_lines.filter(IS_JOINT)
    salted_parent_keys = joint_lines.select("giftjntkey", "salt").dropDuplicates()
    parent_xids = salted_parent_keys.join(
        project(ledger, giftjntkey="giftkey", xid="giftallkey"), "giftjntkey"
    )
    events = [
        outright_lines.filter(IS_PRIMARY).withColumn("xid", F.col("giftallkey")),
        joint_lines.join(parent_xids, ["giftjntkey", "salt"]),
        joint_lines.withColumn("asks", F.lit(True)),
    ]
    return union_all(events, fill_missing=True)


def gift_totals(events: DataFrame) -> DataFrame:
    """Aggregate line events to one row per gift.

    Streaming queries do not support distinct counts, so one deduplicated row per gift and donor is counted instead.
    """
    resolved_lines = events.filter("xid IS NOT NULL")
    distinct_donors = (
        resolved_lines.select("xid", "giftid", "salt")
        .dropna()
        .dropDuplicates()
        .drop("salt")
        .dropDuplicates()
    )
    return (
        union_all([resolved_lines, distinct_donors], fill_missing=True)
        .groupBy("xid")
        .agg(
            F.count("giftkey").alias("line_count"),
            F.expr(f"count_if({IS_JOINT}) AS joint_lines"),
            F.sum("giftamount").cast(GRAND_TOTAL_TYPE).alias("amount"),
            F.expr(f"min(if({IS_PRIMARY}, giftid, NULL)) AS donor_id"),
            F.expr("count_if(giftkey IS NULL) AS donor_count"),
        )
    )


def waiting_lines(events: DataFrame) -> DataFrame:
    """Return the joint lines whose parent has not arrived yet."""
    resolved_joint_lines = events.filter(f"asks IS NULL AND {IS_JOINT}")
    return (
        events.filter("asks")
        .join(resolved_joint_lines, "giftkey", "left_anti")
        .select(*LINE_COLUMNS)
    )


def stream_gift_assembly(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Update outright gift totals as ledger lines arrive, and report joint lines still missing their parent."""
    with Job("stream_gift_assembly", spark, source_dir, options) as job:
        event_stream = build_line_events(
            job.db.stream("gifts", options.files_per_batch)
        )
        events, gifts = run_streaming_aggregation_via_log(
            job, event_stream, gift_totals, "xid"
        )
        job.report("waiting_lines", waiting_lines(events))
        return job.result(gifts)
