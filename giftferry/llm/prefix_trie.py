"""Build a prefix trie of conversation turns and compute the tokens saved by prefix sharing.

A conversation's turn ids are pivoted into positional columns, and ``ROLLUP`` aggregates all its prefixes at once. A
long conversation spans multiple rows, or *blocks*, each keyed by the last node of the previous block. A node's key is
a cumulative 128-bit hash that is independent of other conversations, so all blocks go through the same aggregation
and the number of passes does not depend on the trie's depth.

A node's *owner* is its member conversation with the lowest id. A conversation owns all its nodes from its branch point
(*fork*) onward, so one rollup finds the branch points, and a second computes each subtree's totals from the branch
points of its members.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftferry.functions.columns import as_column
from giftferry.llm.tasks import Batches, stage, text_or_empty
from giftferry.operators.lookups import drop_matching, lookup
from giftferry.operators.ranking import add_group_row_number

# Maximum blocks of one conversation per window partition (segment). Running totals carry over between segments.
SEGMENT_BLOCKS = 4096
# The ids of conversations ending at the same node are collected in range buckets of 2^16.
_ID_RANGE_BITS = 16
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Trie:
    """A prefix trie: its ``nodes``, and ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    A node's members are the conversations that have its turns as a prefix. ``nodes`` has these columns:

    - ``node``: the node key. ``depth``: its number of turns, 0 for the root.
    - ``conv_id``: the lowest member id. Its turn at ``position = depth`` is the node's last, with ``n_tokens`` words.
    - ``parent_conv_id``: the parent's lowest member id; null for the root.
    - ``n_convs``, ``n_children``, ``n_leaves``: the number of members, children, and leaves in the node's subtree.
    - ``saved_tokens``: the sum of ``n_tokens * (n_convs - 1)`` over the node and its descendants.
    """

    nodes: DataFrame
    ends: DataFrame


def encode_turns(
    turns: DataFrame,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return a materialised table of each turn's ``conv_id``, one-based ``position`` and ``turn_id``, without text.

    The id combines 128 bits of the SHA-256 of the role and full text with the word count (split on ASCII whitespace).
    A null role or text is treated as empty. Turns are ordered nulls first, with ties broken by role, then text.
    Duplicate rows count as separate turns. Rows with a null conversation id are dropped.
    """
    normalized = turns.select(
        as_column(id_column).cast("long").alias("conv_id"),
        as_column(order_column).alias("turn"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column),
    )
    numbered = add_group_row_number(
        normalized.filter("conv_id IS NOT NULL"),
        "conv_id",
        ["turn", "role", "text"],
        "position",
    )
    # XXH64 has seed-independent collisions, so a second seed would not distinguish those texts.
    digest_sql = (
        "sha2(concat(string(octet_length(role)), ':', role, text), 256) AS digest"
    )
    turn_id_sql = r"""struct(bigint(conv(substr(digest, 1, 16), 16, -10)) AS high,
                         bigint(conv(substr(digest, 17, 16), 16, -10)) AS low,
                         bigint(regexp_count(text, r'[^\x20\x09-\x0D]+')) AS tokens) AS turn_id"""
    return stage(
        numbered.selectExpr("*", digest_sql).selectExpr(
            "conv_id", "position", turn_id_sql
        )
    )


def _turn_columns(width: int) -> list[str]:
    return [f"t{position}" for position in range(1, width + 1)]


def _prefix_node_sql(prefix_length: str, width: int, prior: str = "prior") -> str:
    """Build SQL for the node reached from ``prior`` by a block's first ``prefix_length`` turns.

    The node key consists of a hash and the cumulative ``tokens`` along its path.
    """
    prefix_turns = [
        f"if({prefix_length} >= {position}, {name}, NULL)"
        for position, name in enumerate(_turn_columns(width), start=1)
    ]
    # Hashing skips nulls, so the two hashes cancel out for an empty prefix.
    hash_fields = [
        f"{prior}.{field} ^ xxhash64('{field}', block) ^ xxhash64('{field}', block, {', '.join(prefix_turns)}) AS {field}"
        for field in ("high", "low")
    ]
    tokens_sql = " + ".join(f"coalesce({turn}.tokens, 0)" for turn in prefix_turns)
    return f"struct({', '.join(hash_fields)}, {prior}.tokens + {tokens_sql} AS tokens)"


def _build_blocks(turns: DataFrame, width: int) -> DataFrame:
    """Return one row per conversation and ``block``, with turn columns, the ``prior`` node and conversation totals."""
    pivoted = (
        turns.groupBy(
            "conv_id", F.expr(f"greatest(position - 1, 0) div {width} AS block")
        )
        .agg(
            F.expr("map_from_entries(collect_list(struct(position, turn_id))) AS slots")
        )
        .selectExpr(
            "conv_id",
            "block",
            f"block div {SEGMENT_BLOCKS} AS segment",
            *(
                f"try_element_at(slots, block * {width} + {n}) AS {name}"
                for n, name in enumerate(_turn_columns(width), 1)
            ),
        )
    )
    root_sql = "struct(0L AS high, 0L AS low, 0L AS tokens)"
    deltas = pivoted.selectExpr(
        "*", f"{_prefix_node_sql(str(width), width, root_sql)} AS step"
    )

    def aggregate_deltas_sql(window: str = "") -> str:
        agg_funcs = {"high": "bit_xor", "low": "bit_xor", "tokens": "sum"}
        agg_exprs = (
            f"coalesce({func}(step.{field}) {window}, 0L) AS {field}"
            for field, func in agg_funcs.items()
        )
        return f"struct({', '.join(agg_exprs)})"

    preceding_window = "OVER (PARTITION BY conv_id, segment ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    deltas = stage(
        deltas.selectExpr("*", f"{aggregate_deltas_sql(preceding_window)} AS near")
    )
    segments = deltas.groupBy("conv_id", "segment").agg(
        F.expr(f"{aggregate_deltas_sql()} AS step"), F.count("*").alias("size")
    )
    segment_offsets = segments.filter(F.col("size") == SEGMENT_BLOCKS).selectExpr(
        "conv_id",
        "segment + 1 AS next",
        f"{aggregate_deltas_sql('OVER (PARTITION BY conv_id ORDER BY segment)')} AS far",
    )
    totals = turns.groupBy("conv_id").agg(
        F.max("position").alias("n_turns"),
        F.expr("coalesce(sum(turn_id.tokens), 0) AS all_tokens"),
    )
    joined = lookup(
        lookup(deltas, segment_offsets, {"conv_id": "conv_id", "segment": "next"}),
        totals,
        "conv_id",
    )
    combined_sql = "struct(near.high ^ far.high AS high, near.low ^ far.low AS low, near.tokens + far.tokens AS tokens)"
    return joined.selectExpr(
        "* EXCEPT (segment, step, near, far)",
        f"if(far IS NULL, near, {combined_sql}) AS prior",
    )


def _aggregate_nodes(blocks: DataFrame, width: int, *aggregates: str) -> DataFrame:
    """Return each ``node`` with its ``parent``, its ``depth`` and the ``aggregates`` over its members."""
    turn_columns_sql = ", ".join(_turn_columns(width))
    prefixes = blocks.sparkSession.sql(
        f"""SELECT block, prior, {turn_columns_sql}, {width} - bit_count(grouping_id()) AS level, {", ".join(aggregates)}
            FROM {{blocks}} GROUP BY block, prior, ROLLUP({turn_columns_sql})""",
        blocks=blocks,
    )
    # Exclude null padding, and the empty prefix of each later block, which duplicates the previous block's last node.
    non_null_cases = " ".join(
        f"WHEN {n} THEN {name} IS NOT NULL"
        for n, name in enumerate(_turn_columns(width), start=1)
    )
    return prefixes.filter(
        f"CASE level {non_null_cases} ELSE block = 0 END"
    ).selectExpr(
        f"{_prefix_node_sql('level', width)} AS node",
        f"{_prefix_node_sql('level - 1', width)} AS parent",
        f"block * {width} + level AS depth",
        f"* EXCEPT (block, prior, level, {turn_columns_sql})",
    )


def _find_branch_points(blocks: DataFrame, width: int) -> DataFrame:
    """For each owner, return its first owned node's depth, that node's parent's tokens and owner, and ``owns_leaf``."""
    nodes = stage(
        _aggregate_nodes(
            blocks, width, "min(conv_id) AS owner", "max(n_turns) AS deepest"
        )
    )
    branch_points = nodes.groupBy(F.col("owner").alias("conv_id")).agg(
        F.min("depth").alias("fork_depth"),
        F.min_by("parent", "depth").alias("stem"),
        F.expr("bool_or(deepest = depth) AS owns_leaf"),
    )
    internal_nodes = nodes.filter("deepest > depth").selectExpr(
        "node", "owner AS stem_owner"
    )
    return lookup(branch_points, internal_nodes, {"stem": "node"}).selectExpr(
        "* EXCEPT (stem)", "stem.tokens AS stem_tokens"
    )


def build_trie(turns: DataFrame, width: int = 8) -> Trie:
    """Build the trie from ``turns``, which has the output schema of ``encode_turns``, in blocks of ``width`` turns.

    A row at position 0 with a null turn id is a placeholder; a conversation with no other rows ends at the root.
    Duplicate conversations are members of the same nodes. Empty input produces no nodes, not even a root.
    Members are pre-aggregated before each shuffle, and a conversation of any length is distributed across tasks.
    """
    if not 1 <= width <= 32:
        raise ValueError("width must be between 1 and 32")
    blocks = stage(_build_blocks(turns, width))
    # Each token a conversation shares with lower ids, anywhere above its branch point, counts as saved once for it.
    members = lookup(blocks, _find_branch_points(blocks, width), "conv_id").selectExpr(
        "*",
        "coalesce(stem_tokens, all_tokens) AS shared",
        f"fork_depth - block * {width} - 1 AS stem_level",
    )
    node_stats = _aggregate_nodes(
        members,
        width,
        "min(conv_id) AS owner",
        "count(*) AS n_convs",
        "count_if(owns_leaf) AS n_leaves",
        "sum(shared) - min_by(shared, conv_id) AS shared_by_others",
        *(
            f"min_by({name}, conv_id) AS own_{name}"
            for name in ("n_turns", "fork_depth", "stem_owner")
        ),
        f"array({', '.join(f'count_if(stem_level = {level})' for level in range(width + 1))}) AS forks",
        f"min(block) * {width} AS block_depth",
    )
    nodes = node_stats.selectExpr(
        "node",
        "owner AS conv_id",
        "depth",
        "CASE depth WHEN 0 THEN NULL WHEN own_fork_depth THEN own_stem_owner ELSE owner END AS parent_conv_id",
        "n_convs",
        "forks[depth - block_depth] + int(own_n_turns > depth) AS n_children",
        "n_leaves",
        "shared_by_others - (n_convs - 1) * parent.tokens AS saved_tokens",
        "node.tokens - parent.tokens AS n_tokens",
    )
    last_blocks = blocks.filter(f"n_turns <= (block + 1) * {width}")
    return Trie(
        nodes,
        last_blocks.selectExpr(
            f"{_prefix_node_sql(str(width), width)} AS node", "conv_id"
        ),
    )


def drop_prefix_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    width: int = 8,
) -> DataFrame:
    """Filter ``turns`` to the minimal set of conversations that covers the trie, preserving all columns.

    Logging a chat again after every reply creates many redundant prefixes. A conversation is dropped if it is a prefix
    of a longer one, or a duplicate of one with a lower id. Turns are interpreted as in ``encode_turns``. Rows with a
    null conversation id are kept, and empty input gives an empty result.
    """
    if not 1 <= width <= 32:
        raise ValueError("width must be between 1 and 32")
    encoded = encode_turns(turns, id_column, order_column, role_column, text_column)
    nodes = _aggregate_nodes(
        stage(_build_blocks(encoded, width)),
        width,
        "min(conv_id) AS owner",
        "max(n_turns) AS deepest",
    )
    redundant_convs = drop_matching(
        encoded.filter("position = 1"),
        nodes.filter("deepest = depth"),
        {"conv_id": "owner"},
    )
    return drop_matching(turns, redundant_convs, {id_column: "conv_id"})


def end_digests(trie: Trie) -> DataFrame:
    """Compute ``ends_sha256`` per terminal ``node``: the digest of the sorted, comma-separated ids that end there.

    Id ranges are serialised in parallel. Hashing is sequential, so a single task then streams each node's chunks
    through the digest without holding them all in memory.
    """
    id_chunks = trie.ends.groupBy(
        "node", F.shiftright("conv_id", _ID_RANGE_BITS).alias("range")
    ).agg(
        F.expr(
            "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',') AS ids"
        )
    )

    def iter_digests(batches: Batches):
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for node, node_rows in groupby(rows, itemgetter(0, 1, 2)):
            digest = hashlib.sha256(next(node_rows)[3].encode())
            for row in node_rows:
                digest.update(f",{row[3]}".encode())
            yield *node, digest.hexdigest()

    def iter_digest_batches(batches: Batches) -> Batches:
        rows = iter_digests(batches)
        while batch_rows := list(islice(rows, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*batch_rows))),
                ["high", "low", "tokens", "ends_sha256"],
            )

    sorted_chunks = (
        id_chunks.repartition("node")
        .sortWithinPartitions("node", "range")
        .select("node.*", "ids")
    )
    digests = sorted_chunks.mapInArrow(
        iter_digest_batches, "high long, low long, tokens long, ends_sha256 string"
    )
    return digests.select(
        F.struct("high", "low", "tokens").alias("node"), "ends_sha256"
    )
