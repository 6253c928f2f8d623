import random
from collections import defaultdict
from zlib import crc32

import pytest

from giftferry.llm.queries import balanced_shards
from giftferry.llm.sharding import ShardingConfig, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_same_rows, read_rows, sample_dir


def shard_sizes(rows):
    """Assert that each shard's slots are contiguous from zero, and return the shard sizes in bytes."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    return {
        shard_id: sum(row.size for row in shard) for shard_id, shard in shards.items()
    }


def test_splits_hot_group_and_keeps_small_groups_intact(spark):
    rng = random.Random(8)
    texts = [random_text(rng, rng.randint(1, 30)) for _ in range(4000)] * 3 + [
        random_text(rng, 15)
    ] * 6000
    rows = assign_shards(
        documents(spark, enumerate(texts)), ShardingConfig(shards=7)
    ).collect()

    sizes = shard_sizes(rows)
    assert sizes == {
        shard: pytest.approx(sum(sizes.values()) / 7, rel=0.01) for shard in range(7)
    }
    assert (
        len({(row.text, row.shard) for row in rows if row.text != texts[-1]})
        == len(set(texts)) - 1
    )
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    assert all(row.group_is_cut == (row.text == texts[-1]) for row in rows)


def test_shards_match_global_sort_within_tolerance(spark):
    rng = random.Random(9)
    config = ShardingConfig(shards=5)
    docs = documents(
        spark, [(n, random_text(rng, rng.randint(3, 40))) for n in range(6000)]
    )
    rows = (
        assign_shards(docs, config)
        .select(config.key, "size", "shard", "slot")
        .collect()
    )
    assert sorted(rows) == sorted(rows, key=lambda row: row[2:])
    offset = 0
    mean_shard_size = sum(row.size for row in rows) / 5
    for row in sorted(rows):
        assert (
            row.shard - config.tolerance
            <= offset / mean_shard_size
            <= row.shard + 1 + config.tolerance
        )
        offset += row.size


def test_write_preserves_edge_case_rows_and_input_columns(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (4, "one"),
        (None, None),
        (99, "é" * 500_000),
    ]
    write_shards(
        documents(spark, rows), ShardingConfig(shards=5), str(tmp_path / "shards")
    )
    written = spark.read.parquet(str(tmp_path / "shards")).collect()

    assert set(shard_sizes(written)) <= set(range(5))
    expected = [
        (doc_id, text, len((text or "").encode()) + 8, "kept", "kept")
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.size, row.key, row.range) for row in written],
        expected,
    )


def test_result_is_independent_of_input_partitioning(spark):
    docs = documents(
        spark, [(n, random_text(random.Random(n % 150), 5)) for n in range(400)]
    )
    first, second = (
        assign_shards(docs.repartition(n), ShardingConfig(shards=3)).collect()
        for n in (1, 5)
    )
    assert_same_rows(first, second)


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), ShardingConfig(shards=3)).collect() == []


def test_sample_corpus(spark):
    folder = sample_dir("sf0.01")
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_rows(folder / "documents.parquet")
    }
    rows = balanced_shards(spark, str(folder)).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(n, len(text) + 8, crc32(text), "bytes") for n, text in texts.items()],
    )
    sizes = shard_sizes(rows)
    max_row_size = max(row.size for row in rows)
    assert sizes == {
        shard: pytest.approx(sum(sizes.values()) / 24, abs=max_row_size)
        for shard in range(24)
    }
