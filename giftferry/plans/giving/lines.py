"""Read ledger lines and resolve them to transactions.

The ledger has one line per fund and donor. A donor's lines within a transaction share a ``giftallkey``; a joint
donor's lines reference the primary donor's lines through ``giftjntkey``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import case_when, is_in_codes, project, same, union_all
from giftferry.operators.graph import resolve_pointer_chains
from giftferry.operators.lookups import (
    repartition_to_buckets,
    lookup,
    bucketed_lookup,
    possibly_matching,
)
from giftferry.operators.quality import add_reject_reason
from giftferry.plans.job import Job
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.snapshot import Snapshot, shared

# Ledger line types.
OUTRIGHT = "g"
PLEDGE_TYPES = ("p", "e", "mp")
WRITE_OFF = "w"
PAYMENT_TYPES = ("y", "b", WRITE_OFF)
# Types that count toward a donor's giving: outright gifts and pledge payments.
GIVING_TYPES = (OUTRIGHT, "y")

# In pointer columns, values up to and including this one are sentinels; only larger values are foreign keys.
MAX_SENTINEL_KEY = 5000
SENTINEL_POINTER_COLUMNS = ("giftjntkey", "giftplgkey", "gifthnrkey")
IS_PRIMARY = "giftjntkey IN (0, 1)"
IS_JOINT = f"giftjntkey > {MAX_SENTINEL_KEY}"
IS_PLEDGE_PAYMENT = f"giftplgkey > {MAX_SENTINEL_KEY}"
# The first line of a split is the header and holds the transaction-level attributes.
IS_HEADER = "giftkey = giftallkey"


def get_ledger_lines(db: Snapshot, *line_types: str) -> DataFrame:
    """Return ledger lines of the given types."""
    return db.table("gifts", *line_types)


def ledger_buckets(db: Snapshot) -> int | None:
    """Return the number of ``giftkey`` buckets if the ledger is staged, otherwise ``None``."""
    return db.source.buckets("gifts")


def join_lines(
    db: Snapshot, df: DataFrame, lines: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which must be unique on ``join_key``, to ledger ``lines`` with ``giftkey`` aliased as that key."""
    return repartition_to_buckets(df, join_key, ledger_buckets(db)).join(
        lines, join_key, how
    )


def _join_referenced_line(
    df: DataFrame,
    pointer_column: str,
    lines: DataFrame,
    num_buckets: int | None,
    how: str,
) -> DataFrame:
    """Join the ledger line referenced by ``pointer_column``, avoiding a shuffle of the many unreferenced ``lines``."""
    candidate_lines = (
        lines
        if num_buckets
        else possibly_matching(lines, "giftkey", df, pointer_column)
    )
    return bucketed_lookup(
        df, candidate_lines, {pointer_column: "giftkey"}, num_buckets, how
    )


def lifetime_giving(db: Snapshot) -> DataFrame:
    """Return the total ``given`` per ``entity_id``, including both primary and joint lines."""
    lines_by_donor = get_ledger_lines(db, *GIVING_TYPES).groupBy(
        F.col("giftid").alias("entity_id")
    )
    return lines_by_donor.agg(F.sum("giftamount").alias("given"))


@shared
def cross_linked_lines(db: Snapshot) -> DataFrame:
    """Return the keys of the few lines that may be a pledge or payment header despite being of a different kind."""
    kind_cases = [
        (F.col("gifttype").isin(*PLEDGE_TYPES), "pledge"),
        (F.col("gifttype").isin(*PAYMENT_TYPES), "payment"),
    ]
    lines = db.table("gifts").withColumn("kind", case_when(kind_cases))
    pointers = (
        lines.filter("kind IS NOT NULL")
        .selectExpr(
            "giftkey",
            "kind",
            f"explode(array(giftallkey, if({IS_JOINT}, giftjntkey, NULL))) AS pointer",
        )
        .filter("pointer <> giftkey")
    )
    targets = project(lines, "giftkey", "giftallkey", target_kind="kind")
    joined_df = _join_referenced_line(
        pointers, "pointer", targets, ledger_buckets(db), "inner"
    )
    cross_links = joined_df.filter("kind IS DISTINCT FROM target_kind")
    return cross_links.selectExpr(
        "explode(array(pointer, giftallkey)) AS giftkey"
    ).distinct()


def candidate_primary_lines(
    db: Snapshot, line_types: Sequence[str], extra_keys: DataFrame
) -> DataFrame:
    """Prefilter the ledger, keeping all lines of ``line_types`` and the few others with a ``giftkey`` in ``extra_keys``.

    Joining to this subset instead of the full ledger avoids shuffling the long text columns of the remaining lines.
    A bucketed ledger needs no shuffle and is returned unfiltered.
    """
    if ledger_buckets(db):
        return db.table("gifts")
    other_lines = db.table("gifts").filter(~is_in_codes("gifttype", *line_types))
    return get_ledger_lines(db, *line_types).unionByName(
        possibly_matching(other_lines, "giftkey", extra_keys, "giftkey")
    )


def resolve_transactions(
    lines: DataFrame, ledger: DataFrame, num_buckets: int | None = None
) -> DataFrame:
    """Add ``is_primary`` and the transaction id ``xid`` to ``lines``, with a reject ``reason`` for unresolved lines.

    A primary line uses its own ``giftallkey``. A joint line uses that of the ``ledger`` line it references,
    regardless of that line's type. Only joint lines are joined, so sentinel values never become hot keys.
    """
    non_joint_lines = lines.filter(f"({IS_JOINT}) IS NOT TRUE").selectExpr(
        "*", f"if({IS_PRIMARY}, giftallkey, NULL) AS xid"
    )
    parent_lines = project(ledger, "giftkey", xid="giftallkey", _has_parent=F.lit(True))
    joint_lines = _join_referenced_line(
        lines.filter(IS_JOINT), "giftjntkey", parent_lines, num_buckets, "left"
    )
    all_lines = non_joint_lines.unionByName(
        joint_lines, allowMissingColumns=True
    ).selectExpr("*", f"({IS_PRIMARY}) IS TRUE AS is_primary")
    reject_conditions = {
        "invalid_joint_key": F.expr(f"NOT is_primary AND ({IS_JOINT}) IS NOT TRUE"),
        "missing_parent_line": F.expr("NOT is_primary AND _has_parent IS NULL"),
        "no_transaction_id": F.expr("xid IS NULL"),
    }
    return add_reject_reason(all_lines, **reject_conditions).drop("_has_parent")


def with_transactions(db: Snapshot, lines: DataFrame) -> DataFrame:
    """Run ``resolve_transactions`` against the snapshot's full ledger."""
    return resolve_transactions(lines, db.table("gifts"), ledger_buckets(db))


def pointer_targets(db: Snapshot) -> DataFrame:
    """Count rows and distinct targets by pointer column, line type and target type, flagging dangling references."""
    key_exprs = {
        name: f"if({name} > {MAX_SENTINEL_KEY}, {name}, NULL)"
        for name in SENTINEL_POINTER_COLUMNS
    } | same("giftallkey")
    structs_sql = ", ".join(
        f"struct('{name}' AS pointer_column, {expr} AS pointer)"
        for name, expr in key_exprs.items()
    )
    line_pointers = db.table("gifts").selectExpr(
        "gifttype AS line_type", f"inline(array({structs_sql}))"
    )
    installment_pointers = db.table("payments").selectExpr(
        "'paylinkkey' AS pointer_column", "paylinkkey AS pointer"
    )
    pointers = union_all(
        [line_pointers, installment_pointers], fill_missing=True
    ).filter("pointer IS NOT NULL")
    pointer_counts = repartition_to_buckets(
        pointers.groupBy(*pointers.columns).count(), "pointer", ledger_buckets(db)
    )
    targets = project(
        db.table("gifts"), pointer="giftkey", target_type="gifttype", found=F.lit(True)
    )
    joined_df = pointer_counts.join(targets, "pointer", "left").withColumn(
        "is_dangling", F.col("found").isNull()
    )
    grouped_pointers = joined_df.groupBy(
        "pointer_column", "line_type", "target_type", "is_dangling"
    )
    return grouped_pointers.agg(
        F.sum("count").alias("row_count"), F.count("*").alias("target_count")
    )


def joint_roots(db: Snapshot) -> DataFrame:
    """Resolve each joint line's pointer chain to its root, regardless of depth."""
    chains = resolve_pointer_chains(
        db.table("gifts").filter(IS_JOINT), "giftkey", "giftjntkey"
    )
    root_candidates = project(
        db.table("gifts"),
        "giftallkey",
        last="giftkey",
        is_primary=F.expr(f"({IS_PRIMARY}) IS TRUE"),
    )
    is_primary = F.col("is_primary")
    outcome_cases = [
        (F.col("last").isNull(), "cycle"),
        (is_primary.isNull(), "dangling"),
        (is_primary, "primary"),
    ]
    return project(
        lookup(chains, root_candidates, "last"),
        giftkey="node",
        outcome=case_when(outcome_cases, default="invalid"),
        root_giftkey=F.when(is_primary, F.col("last")),
        root_xid=F.when(is_primary, F.col("giftallkey")),
        hops=F.when(is_primary, F.col("hops")),
    )


def joint_line_roots(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Resolve joint lines to their roots. Loads follow only one hop, so they assign multi-hop lines to the wrong gift."""
    with Job("joint_line_roots", spark, source_dir, options) as job:
        return job.result(joint_roots(job.db))
