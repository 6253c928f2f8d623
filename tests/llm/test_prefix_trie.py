"""Compare the conversation trie with a brute-force prefix dictionary. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from giftferry.llm import prefix_trie
from giftferry.llm.prefix_trie import (
    build_trie,
    drop_prefix_conversations,
    encode_turns,
)
from giftferry.llm.queries import trie_report
from tests.llm.support import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, tokenize_words
from tests.support import assert_same_rows, make_df, values

# Two texts constructed to have the same XXH64 hash for any seed.
HASH_COLLISION_TEXTS = (
    "000A}LT0 is the first half, and 0000g0a8 is the second one of them.",
    "D2y!!!!1 is the first half, and 0000!@!! is the second one of them.",
)


def make_turns_df(spark, rows):
    df = make_df(spark, "conv_id long, turn long, role string, text string", rows)
    return df.withColumns(
        dict.fromkeys((*CONFLICTING_COLUMN_NAMES, "block", "t1", "node"), F.lit("kept"))
    )


def group_turns_by_conversation(rows):
    """Return the ordered (role, text) pairs for each conversation."""
    conversations = defaultdict(list)
    for conv_id, *_, role, text in sorted(
        (c, t is not None, t or 0, r or "", x or "") for c, t, r, x in rows
    ):
        conversations[conv_id].append((role, text))
    return conversations


def brute_force_trie(conversations):
    ids_by_prefix = defaultdict(list)
    child_counts = defaultdict(int)
    subtrees = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in ids_by_prefix:
        child_counts[node[:-1]] += bool(node)
        for depth in range(len(node) + 1):
            subtrees[node[:depth]].append(node)
    for node, ids in ids_by_prefix.items():
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        yield (
            *(
                ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(ids),
                child_counts[node],
            ),
            sum(not child_counts[prefix] for prefix in subtrees[node]),
            sum(
                (len(ids_by_prefix[prefix]) - 1) * len(tokenize_words(prefix[-1][1]))
                for prefix in subtrees[node]
                if prefix
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


@pytest.mark.parametrize(("width", "segment_blocks"), [(8, 4096), (3, 2), (1, 5)])
def test_branching_conversations_match_brute_force(
    spark, monkeypatch, width, segment_blocks
):
    rng, conversations = random.Random(width), [[]]
    for _ in range(150):
        base_turns = rng.choice(conversations[-8:])
        new_turns = [
            (rng.choice("ua"), "word " * rng.randrange(4))
            for _ in range(rng.choice([0, 0, 1, 2, 8, 9]))
        ]
        conversations.append(
            base_turns[: rng.choice([None, None, rng.randint(0, len(base_turns))])]
            + new_turns
        )
    ids = rng.sample(range(-(10**6), 10**6), len(conversations))
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in zip(ids, conversations)
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    assert max(map(len, conversations)) > 24

    monkeypatch.setattr(prefix_trie, "SEGMENT_BLOCKS", segment_blocks)
    nodes = build_trie(encode_turns(make_turns_df(spark, rows)), width).nodes
    assert "Expand" in nodes._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        nodes.drop("node", "n_tokens").collect(),
        (row[:-1] for row in brute_force_trie(group_turns_by_conversation(rows))),
    )


def test_handles_edge_case_rows_and_duplicate_conversations(spark):
    rows = [
        (n, 0, "user", text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, "long " * 200_000, "long " * 200_000]
        )
    ]
    rows += [
        (20, None, None, "first"),
        (20, -5, "user", "b"),
        (20, -5, "user", "a"),
        (20, -5, "user", "a"),
    ]
    rows += [
        (21, 1, "", "first"),
        (21, 2, "user", "a"),
        (22, 0, "ab", "c"),
        (23, 0, "a", "bc"),
    ]
    rows += [
        (n * 1009 + 500, turn, "user", "hi there")
        for n in range(-150, 150)
        for turn in range(8)
    ]
    encoded_df = encode_turns(
        make_turns_df(spark, [*rows, (None, 0, "user", "nobody's")])
    )
    placeholder_df = spark.sql("SELECT * FROM VALUES (20L, 0L, NULL), (30L, 0L, NULL)")
    assert_same_rows(
        trie_report(encoded_df.union(placeholder_df)).collect(),
        brute_force_trie({**group_turns_by_conversation(rows), 30: []}),
    )


def test_xxhash64_collisions_do_not_merge_turns(spark):
    first_turns = [("user", text) for text in HASH_COLLISION_TEXTS] + [
        (role, "hello") for role in HASH_COLLISION_TEXTS
    ]
    rows = [
        (n, turn, *message)
        for n, first in enumerate(first_turns)
        for turn, message in enumerate([first, ("bot", "yes")])
    ]
    turns_df = make_turns_df(spark, rows)
    assert (
        turns_df.select(F.xxhash64("role", "text"))
        .filter("turn = 0")
        .distinct()
        .count()
        == 2
    )
    assert_same_rows(
        trie_report(encode_turns(turns_df)).collect(),
        brute_force_trie(group_turns_by_conversation(rows)),
    )
    assert drop_prefix_conversations(turns_df).count() == len(rows)


def test_handles_skewed_conversation_lengths(spark):
    long_conv_df = spark.range(120_000).selectExpr(
        "7L AS conv_id", "id AS turn", "'user' AS role", "'go on' AS text"
    )
    turns_df = long_conv_df.union(
        long_conv_df.filter("turn < 40000").withColumn("conv_id", F.lit(3))
    )
    nodes = build_trie(encode_turns(turns_df)).nodes.drop("node")
    assert values(nodes.filter("depth IN (0, 40000, 40001, 120000, 120001)")) == [
        (3, 0, None, 2, 1, 1, 80_000, 0),
        (3, 40_000, 3, 2, 1, 1, 2, 2),
        (7, 40_001, 3, 1, 1, 1, 0, 2),
        (7, 120_000, 7, 1, 0, 1, 0, 2),
    ]


def test_empty_input_produces_no_nodes(spark):
    assert trie_report(encode_turns(make_turns_df(spark, []))).isEmpty()


def test_drops_prefix_and_duplicate_conversations(spark):
    rng = random.Random(13)
    texts = [None, "", "yes", "no " * 5000]
    chats = [
        [
            (rng.choice(["user", None]), rng.choice(texts))
            for _ in range(rng.randint(1, 10))
        ]
        for _ in range(25)
    ]
    prefixes = [chat[: rng.randint(1, len(chat))] for chat in rng.choices(chats, k=90)]
    rows = [
        (conv_id, n or None, *turn)
        for conv_id, turns in enumerate(prefixes)
        for n, turn in enumerate(turns)
    ]
    rows += rows[:1]
    conversations = group_turns_by_conversation(rows)
    redundant_ids = {
        conv_id
        for conv_id, turns in conversations.items()
        for other_id, other_turns in conversations.items()
        if other_turns[: len(turns)] == turns
        and (len(other_turns) > len(turns) or other_id < conv_id)
    }
    rows.append((None, 0, "user", "yes"))
    turns_df = make_turns_df(spark, rows)
    deduped_df = drop_prefix_conversations(turns_df, width=3)
    assert deduped_df.columns == turns_df.columns and 30 < len(redundant_ids) < 85
    expected = [row for row in rows if row[0] not in redundant_ids]
    assert_same_rows(
        deduped_df.select("conv_id", "turn", "role", "text").collect(), expected
    )
    assert drop_prefix_conversations(make_turns_df(spark, []), width=3).collect() == []
