import math
import random
from collections import Counter
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest

from giftferry.llm import word_classes
from giftferry.llm.followers import HASH_MULTIPLIER, FilterProbe
from giftferry.llm.lm_scoring import TrainingConfig, score_texts, train_language_model
from giftferry.llm.maxent import CLASS_STRIDE, COMMON_RANKS, END, KINDS, N_GRAMS, MaxEnt
from giftferry.llm.queries import language_model_scores
from giftferry.llm.word_classes import WIDTH, ClassTree, Frequencies
from giftferry.llm.words import hash_sequence
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, tokenize_words
from tests.support import read_rows, sample_dir, values

SMALL_TRAINING_CONFIG = TrainingConfig(hash_bits=12, steps=2)


def tokens(text):
    return [*tokenize_words(text), None]


def reference_unigram_score(text, counts):
    """Return the token count, in-vocabulary token count and add-one smoothed log10 probability."""
    freqs = [counts[token] for token in tokens(text)]
    total = counts.total() + len(counts) + 1
    return (
        len(freqs),
        sum(map(bool, freqs)),
        pytest.approx(sum(math.log10((count + 1) / total) for count in freqs)),
    )


def reference_successors(cells, key):
    key_hash = key * int(HASH_MULTIPLIER) % 2**64 * len(cells) * WIDTH**2 >> 64
    cell = int(cells[key_hash // WIDTH**2])
    high = key_hash // WIDTH % WIDTH
    low = key_hash % WIDTH
    return [
        m
        for m in range(WIDTH)
        if cell >> (m + low) % WIDTH & cell >> WIDTH + (m + high) % WIDTH & 1
    ]


def reference_bigram_score(train_texts, held_out_texts, discount=0.75):
    """Return the log10 probability of ``held_out_texts`` under discounted bigrams mixed with add-one unigrams."""
    bigrams = Counter(
        pair for text in train_texts for pair in pairwise([None, *tokens(text)])
    )
    counts = Counter(t for text in train_texts for t in tokens(text))
    n_successors = Counter(first for first, _ in bigrams)
    denominator = counts.total() + len(counts) + 1
    log_prob = 0
    for a, b in (
        pair for text in held_out_texts for pair in pairwise([None, *tokens(text)])
    ):
        unigram_prob = (counts[b] + 1) / denominator
        smoothed_count = (
            max(bigrams[a, b] - discount, 0) + discount * n_successors[a] * unigram_prob
        )
        log_prob += math.log10(
            smoothed_count / counts[a] if counts[a] else unigram_prob
        )
    return log_prob


def reference_model_score(text, word_ranks, model):
    """Compute the model's log10 probability of ``text``, looping over each token and class."""
    tree = model.tree
    history = [END, END]
    log_prob = 0
    for rank in [
        *(
            word_ranks.get(word.encode(), len(word_ranks) + 1)
            for word in tokenize_words(text)
        ),
        END,
    ]:
        last_common = next(
            prev_rank for prev_rank in reversed(history) if prev_rank < COMMON_RANKS
        )
        contexts = [[history[-1]], [history[-1], history[-2]], [last_common]]
        hashes = [
            int(hash_sequence(*np.array(c)[:, None], seed=n, bits=32)[0])
            for n, c in enumerate(contexts)
        ]
        depth = max(
            level for level, first in enumerate(tree.first_ranks) if first <= rank
        )
        slot = rank - tree.first_ranks[depth]
        for level in range(depth, -1, -1):
            class_id = tree.first_classes[level] + slot // WIDTH
            keys = [context + int(class_id) * CLASS_STRIDE for context in hashes]
            rows = [key % len(model.weights) for key in keys]
            exp_logits = np.exp(
                tree.biases[class_id] + model.weights[rows].sum(axis=0, dtype=float)
            )
            for n, key in enumerate(keys[:N_GRAMS]):
                successors = reference_successors(model.followers, key)
                weight_index = n, level, history[-1].bit_length(), len(successors)
                exp_logits[successors] *= math.exp(
                    model.kind_weights.reshape(KINDS)[weight_index]
                )
            log_prob += math.log10(exp_logits[slot % WIDTH] / exp_logits.sum())
            slot = tree.first_ranks[level] - tree.first_ranks[level - 1] + slot // WIDTH
        history.append(rank)
    return log_prob


@pytest.mark.parametrize("n_words", [2, 16, 17, 300, 70_000])
def test_untrained_model_matches_smoothed_unigram_distribution(monkeypatch, n_words):
    counts = 50_000 // np.arange(1, n_words + 1)
    ranks = np.arange(n_words)
    frequencies = Frequencies(counts, np.arange(n_words + 1))
    probabilities = 10 ** MaxEnt.untrained(
        ClassTree.of(frequencies), 8
    ).log10_probabilities(ranks)
    assert np.allclose(
        probabilities, (counts + 1) / (counts + 1).sum(), rtol=1e-4, atol=0
    )

    monkeypatch.setattr(word_classes, "WEIGHED_CLASSES", 100)
    approx_model = MaxEnt.untrained(ClassTree.of(frequencies), 8)
    assert (10 ** approx_model.log10_probabilities(ranks)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_probabilities_sum_to_one_and_model_learns_rare_words_and_skip_grams():
    rng, n_words = np.random.default_rng(6), 3000
    model = MaxEnt.untrained(
        ClassTree.of(Frequencies(np.array([1]), np.array([0, n_words]))), hash_bits=16
    )
    common = rng.integers(1, 10, 30_000)
    rare = rng.integers(2000, 2100, 30_000)
    fillers = rng.integers(100, 1000, (3, 30_000))
    model.learn(
        [
            np.column_stack(
                [common, *fillers, common + 2900, rare, rare + 500, 0 * rare]
            ).ravel()
        ],
        rng,
    )

    for history, expected in {(9, 101, 202, 303): 2909, (2050,): 2550}.items():
        texts = np.array([[*history, rank, END] for rank in range(n_words)])
        probabilities = (
            10 ** model.log10_probabilities(texts.ravel()).reshape(texts.shape)[:, -2]
        )
        assert probabilities.sum() == pytest.approx(1, abs=1e-5)
        assert probabilities[1:].argmax() + 1 == expected


def test_filter_has_no_false_negatives_and_few_false_positives_despite_collisions():
    rng = np.random.default_rng(5)
    cells = np.zeros(1 << 12, np.uint32)
    keys = rng.integers(0, 2000, 6000) * 7919
    members = rng.integers(0, WIDTH, 6000)
    FilterProbe(cells, keys).add(members)
    probe = FilterProbe(cells, keys)
    assert (
        probe.indicators()[np.arange(6000), members].all() and probe.has(members).all()
    )
    assert (probe.counts() == probe.indicators().sum(axis=1)).all()
    assert (
        FilterProbe(cells, rng.integers(1 << 30, 1 << 40, 6000)).indicators().mean()
        < 0.03
    )


def test_model_with_tiny_weight_table_memorises_passage_seen_once():
    rng, n_words = np.random.default_rng(8), 5000
    model = MaxEnt.untrained(
        ClassTree.of(Frequencies(np.array([1]), np.array([0, n_words]))), hash_bits=2
    )
    *repeated, seen_once, unseen = (
        np.append(rng.integers(1, n_words, 500), END) for _ in range(42)
    )
    model.learn([*(passage for passage in repeated for _ in range(2)), seen_once], rng)
    assert (
        model.log10_probabilities(seen_once).mean()
        > -1
        > -3.5
        > model.log10_probabilities(unseen).mean()
    )


def test_scoring_handles_edge_cases_word_order_and_rare_word_join(spark):
    rng = random.Random(7)
    repeated_text = "red green blue yellow " * 5
    train_texts = [*EDGE_CASE_TEXTS, *[repeated_text] * 300, random_text(rng, 30_000)]
    model = train_language_model(
        documents(spark, [(n or None, text) for n, text in enumerate(train_texts)]),
        SMALL_TRAINING_CONFIG,
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert (model.vocabulary.n_tokens, model.vocabulary.n_types) == (
        counts.total(),
        len(counts),
    )

    texts = [
        repeated_text,
        " ".join(reversed(repeated_text.split())),
        "never seen",
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000, 9000),
    ]
    rows = [(None, "one"), (0, repeated_text), *enumerate(texts)]
    broadcast, joined = (
        values(score_texts(documents(spark, rows), model, common_words=n))
        for n in (10**6, 0)
    )
    assert [row[:4] for row in joined] == [
        (doc_id, *reference_unigram_score(text, counts)) for doc_id, text in rows
    ]
    assert np.allclose([row[1:] for row in broadcast], [row[1:] for row in joined])
    assert all(-math.inf < score < 0 for *_, score, _ in joined)
    assert joined[1] == joined[2]
    assert joined[2][4] > max(joined[3][4], joined[2][3]) + 5
    word_ranks = {bytes(row.word): row.rank for row in model.vocabulary.words.collect()}
    assert [row[4] for row in joined] == pytest.approx(
        [reference_model_score(t, word_ranks, model.maxent) for _, t in rows], 1e-4
    )


def test_empty_input(spark):
    model = train_language_model(documents(spark, []), SMALL_TRAINING_CONFIG)
    assert score_texts(documents(spark, []), model).collect() == []
    scored_df = score_texts(documents(spark, [(1, "a b")]), model)
    assert values(scored_df, "n_tokens", "n_known", "base_score", "perplexity") == [
        (3, 0, 0, pytest.approx(2))
    ]


def test_model_beats_unigram_baseline_on_held_out_texts(spark):
    data_dir = sample_dir("sf0.01")
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_rows(data_dir / "documents.parquet")
    }
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    rows = values(language_model_scores(spark, str(data_dir)))
    n_tokens = counts.total()

    assert [row[:2] for row in rows] == [
        (doc_id, doc_id in held_out_ids) for doc_id in sorted(texts)
    ]
    for doc_id, _, length, n_known, train_tokens, base_score, *_ in rows:
        assert (train_tokens, length, n_known, base_score) == (
            n_tokens,
            *reference_unigram_score(texts[doc_id], counts),
        )
    assert (
        np.mean(
            [
                score > base_score
                for _, is_held_out, *_, base_score, score, _ in rows
                if is_held_out
            ]
        )
        > 0.9
    )


def test_model_beats_discounted_bigram_baseline_on_held_out_texts(spark):
    data_dir = sample_dir("sf0.1")
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_rows(data_dir / "documents.parquet")
    }
    scores = dict(
        values(
            language_model_scores(spark, str(data_dir)).filter("held_out"),
            "doc_id",
            "score",
        )
    )
    train_texts = [text for doc_id, text in texts.items() if doc_id not in scores]
    assert sum(scores.values()) > reference_bigram_score(
        train_texts, map(texts.get, scores)
    )
