import random

import pytest

from giftferry.llm.decontamination import (
    build_index,
    compute_contamination,
    find_matches,
)
from giftferry.llm.queries import benchmark_overlap
from giftferry.llm.query_sql import BENCHMARK_OVERLAP
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, tokenize_words
from tests.support import assert_same_rows, make_df, run_sql, sample_dir, values

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def items(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def brute_force_contamination(text, benchmark, window, slop):
    """Return the word count, matched word count and matched item IDs by trying every window at every position."""
    words = tokenize_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in benchmark:
        item = tokenize_words(item, WORD_PATTERN)
        for phrase in (
            item[i : i + window]
            for i in range(max(len(item) - window + 1, min(len(item), 1)))
        ):
            for start in (i for i, word in enumerate(words) if word == phrase[0]):
                remaining_words = enumerate(
                    words[start : start + len(phrase) + slop], start
                )
                positions = [
                    next((i for i, word in remaining_words if word == term), None)
                    for term in phrase
                ]
                if None not in positions:
                    matched_positions.update(range(start, positions[-1] + 1))
                    matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(str(item_id) for item_id in matched_item_ids - {None})),
    )


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 10**6), (2, 300)])
def test_contamination_matches_brute_force(spark, slop, block_bytes):
    rng = random.Random(5)
    benchmark = [
        (n, random_text(rng, rng.randint(4, 12), vocabulary=4)) for n in range(5, 25)
    ]
    benchmark += [
        (1, None),
        (2, "..."),
        (3, "One"),
        (3, "One"),
        (None, "日本語"),
        (4, "w0 " * 30),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "w0 " * 300,
        random_text(rng, 5000, 6),
        *(random_text(rng, rng.randint(1, 60), 4) for _ in range(80)),
    ]
    rows = [*enumerate(texts), (4, "one"), (4, "other"), (None, "one, ONE!")]

    index = build_index(documents(spark, rows))
    report = compute_contamination(
        index,
        find_matches(index, items(spark, benchmark), 6, slop, block_bytes=block_bytes),
    )
    expected = [
        (doc_id, *brute_force_contamination(text, benchmark, 6, slop))
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(*row[:3], tuple(row.item_ids)) for row in report.collect()], expected
    )


def test_persisted_index_returns_phrase_and_proximity_spans(spark, tmp_path):
    rows = [
        (1, "x A, b; c d! x a b c"),
        (2, "a x b c"),
        (3, "c b a"),
        (4, "x a b"),
        (5, "c x"),
    ]
    build_index(documents(spark, rows).coalesce(1), path=str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    matches = find_matches(index, items(spark, [(7, "a b c d")]), window=3, slop=1)
    assert values(matches, "doc_id", "item_id", "start", "end", "exact") == [
        (1, "7", 1, 5, True),
        (1, "7", 6, 9, True),
        (2, "7", 0, 4, False),
    ]


def test_empty_tables(spark):
    empty_index = build_index(documents(spark, []))
    index = build_index(documents(spark, [(1, "a b")]))
    assert (
        compute_contamination(
            empty_index, find_matches(empty_index, items(spark, [(1, "a")]))
        ).collect()
        == []
    )
    assert values(
        compute_contamination(index, find_matches(index, items(spark, [])))
    ) == [(1, 2, 0, [])]


def test_sample_corpus(spark):
    folder = sample_dir("sf0.01")
    columns, expected = run_sql(folder, BENCHMARK_OVERLAP)
    result = benchmark_overlap(spark, str(folder))
    assert result.columns == columns
    assert any(row[-1] for row in expected)
    assert_same_rows(result.collect(), expected)
