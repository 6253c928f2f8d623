import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from giftferry.llm import divide_skip, jaccard
from giftferry.llm.divide_skip import InvertedIndex
from giftferry.llm.jaccard import JaccardConfig, near_duplicate_groups, similar_pairs
from giftferry.llm.queries import near_duplicate_components
from giftferry.llm.query_sql import NEAR_DUPLICATE_COMPONENTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    random_text,
    tokenize_words,
)
from tests.support import assert_same_rows, run_sql, sample_dir, values


def shingles(text, shingle_size):
    words = tokenize_words(text)
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    )


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    pairs = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        (a, b, overlap, union_size)
        for a, b, overlap, union_size in pairs
        if overlap and 100 * overlap >= threshold_percent * union_size
    ]


def find_connected_components(ids, edges):
    component_by_id = {doc_id: doc_id for doc_id in ids}
    for a, b, _, _ in edges:
        min_label, max_label = sorted((component_by_id[a], component_by_id[b]))
        component_by_id = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in component_by_id.items()
        }
    return component_by_id


def make_near_duplicate_corpus():
    """Build a corpus with star-, chain- and tree-shaped near-duplicate clusters.

    It also contains truncated and padded copies, a shared passage and exact duplicates.
    """
    rng = random.Random(3)
    star_center = random_text(rng, 150)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 20_000)
    chain = [random_text(rng, 80)]
    tree = [random_text(rng, 100)]
    for _ in range(50):
        chain.append(edited(rng, chain[-1], 1))
        tree.append(edited(rng, rng.choice(tree), rng.randint(1, 3)))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *tree,
        long_text,
        edited(rng, long_text, 100),
        *[passage] * 30,
    ]
    texts += [edited(rng, star_center, rng.randint(0, 5)) for _ in range(100)]
    texts += [" ".join(star_center.split()[: rng.randint(100, 150)]) for _ in range(20)]
    texts += [f"{passage} {random_text(rng, rng.randint(1, 40))}" for _ in range(50)]
    texts += [random_text(rng, rng.randint(1, 30), vocabulary=2) for _ in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-20))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 25), min_size=1), st.integers(1, 12), st.booleans()
        ),
        min_size=2,
    )
)
def test_divide_skip_matches_brute_force(rows):
    sets, min_overlaps, is_candidate = zip(*rows)
    index = InvertedIndex([np.array(sorted(elements)) for elements in sets])
    actual = index.divide_skip(
        0, np.array(min_overlaps), bytearray((0, *is_candidate[1:]))
    )
    overlaps = [len(sets[0] & other) for other in sets]
    assert list(actual) == [
        (n, overlaps[n])
        for n in range(1, len(sets))
        if is_candidate[n] and overlaps[n] >= min_overlaps[n]
    ]


@pytest.mark.parametrize(
    ("similarity", "sample_one_in"),
    [(JaccardConfig(), 512), (JaccardConfig(4, 85, 3000), 2)],
)
def test_groups_match_brute_force(spark, monkeypatch, similarity, sample_one_in):
    monkeypatch.setattr(jaccard, "SAMPLE_ONE_IN", sample_one_in)
    monkeypatch.setattr(jaccard, "BUCKET_POSTINGS", 20_000)
    rows = make_near_duplicate_corpus()
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words) for doc_id, text in rows
    }
    component_by_id = find_connected_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets, similarity.percent)
    )

    result = near_duplicate_groups(documents(spark, rows), similarity)
    assert_same_rows(
        result.collect(),
        [
            (doc_id, len(shingle_sets[doc_id]), component_by_id[doc_id])
            for doc_id in shingle_sets
        ],
    )


def test_templated_documents_avoid_all_pairs_comparison(monkeypatch):
    rng = random.Random(5)
    push_counts = Counter()
    original_heappush = divide_skip.heappush
    template = random_text(rng, 200, vocabulary=10**6).split()
    texts = [
        " ".join(
            f"{w}-{rng.randrange(4)}" if n % 16 == 8 else w
            for n, w in enumerate(template)
        )
        for _ in range(1600)
    ]

    def find_edges(n_docs):
        monkeypatch.setattr(
            divide_skip,
            "heappush",
            lambda *args: push_counts.update([n_docs]) or original_heappush(*args),
        )
        elements, offsets = jaccard.shingle_sets(pa.array(texts[:n_docs]), 4)
        common_fields = {"head": 0, "reach": 200, "asks": True, "answers": True}
        rows = [
            {"doc": doc, "set": shingle_set, **common_fields}
            for doc, shingle_set in enumerate(np.split(elements, offsets[1:-1]))
        ]
        return [
            (edge["a"], edge["b"], 0, 0)
            for edge in jaccard._search_block(rows, JaccardConfig(4, 85), False)
        ]

    expected = brute_force_similar_pairs(
        {n: shingles(text, 4) for n, text in enumerate(texts[:400])}, 85
    )
    assert expected and find_connected_components(
        range(400), find_edges(400)
    ) == find_connected_components(range(400), expected)
    edges = find_edges(1600)
    assert push_counts[1600] < 40 * len(edges) < 40 * len(texts)


def test_pairs_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    first_id_by_shingles = {}
    expected_membership = [
        (i, first_id_by_shingles.setdefault(s, i) if (s := shingles(text, 3)) else i)
        for i, text in rows
    ]
    pairs, membership = similar_pairs(
        documents(spark, rows), JaccardConfig(3, 70, block_shingles=4000)
    )
    assert_same_rows(membership.collect(), expected_membership)
    assert_same_rows(
        pairs.collect(),
        brute_force_similar_pairs(
            {doc_id: s for s, doc_id in first_id_by_shingles.items()}, 70
        ),
    )


def test_link_counts_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    shingle_sets = {doc_id: shingles(text, 3) for doc_id, text in rows}
    edges = brute_force_similar_pairs(shingle_sets, 70)
    component_by_id = find_connected_components(shingle_sets, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge[:2])
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_by_id[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    ]

    docs = documents(
        spark, [*rows, (None, "one"), (None, "one"), (900, "twice"), (900, "twice")]
    )
    result = near_duplicate_groups(
        docs, JaccardConfig(3, 70, block_shingles=4000), count_links=True
    )
    assert_same_rows(
        result.collect(), expected + [(None, 1, None, 0), (900, 1, 900, 1)] * 2
    )


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_preserved(spark):
    rows = [
        (1, "a b c d e"),
        (2, "A b c d"),
        (3, "p q r s"),
        (4, "p q r"),
        (2, "A b c d"),
        (2, "z"),
        (None, "p q r s"),
    ]
    result = near_duplicate_groups(
        documents(spark, rows), JaccardConfig(shingle_words=1, percent=80)
    )
    assert values(result) == [
        (None, 4, None),
        (1, 5, 1),
        (2, 1, 2),
        (2, 4, 1),
        (2, 4, 1),
        (3, 4, 3),
        (4, 3, 4),
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_corpus(spark):
    folder = sample_dir("sf0.01")
    columns, expected = run_sql(folder, NEAR_DUPLICATE_COMPONENTS)
    result = near_duplicate_components(spark, str(folder))
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)
