import math
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from giftferry.llm import quality
from giftferry.llm.quality import (
    calibrate,
    fit_linear_svm,
    sample_examples,
    score_quality,
    train_quality_model,
)
from giftferry.llm.queries import quality_scores
from giftferry.llm.words import hash_sequence
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import make_df, read_rows, sample_dir, values


def labels(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def test_coordinate_descent_minimizes_hinge_loss(monkeypatch):
    monkeypatch.setattr(quality, "TOLERANCE", 0.01)
    rng = np.random.default_rng(11)
    is_positive = rng.random(80) < 0.6
    features = rng.random((80, 12)) < np.where(
        is_positive[:, None], np.linspace(0.1, 0.6, 12), np.linspace(0.6, 0.1, 12)
    )
    model = fit_linear_svm(
        [np.flatnonzero(row) for row in features], is_positive, cost=1.0
    )
    assert model.ratios[0] < 0 < model.ratios[11]

    scaled = features * model.ratios[:12]
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-12)
    signed = (
        np.column_stack([scaled, np.ones(80)]) * np.where(is_positive, 1, -1)[:, None]
    )
    reference_weights = np.zeros(13)
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights - signed[signed @ reference_weights < 1].sum(axis=0)
        ) / step
    fitted_weights = np.append(model.weights[:12], model.bias)
    fitted_loss, reference_loss = (
        w @ w / 2 + np.maximum(1 - signed @ w, 0).sum()
        for w in (fitted_weights, reference_weights)
    )
    assert fitted_loss == pytest.approx(reference_loss, rel=0.01)


def reference_ngrams(text):
    def hash_parts(*parts, **options):
        return int(hash_sequence(*np.array(parts, np.uint64)[:, None], **options)[0])

    def classify_byte(byte):
        char = bytes([byte])
        return ord(
            "A"
            if char.isupper()
            else "0" if char.isdigit() else "a" if char.islower() else char
        )

    word_hashes = [0]
    shape_hashes = [0, 0]
    feature_ids = set()
    for word in (text or "").encode().split():
        word_hashes.insert(0, xxhash.xxh3_64_intdigest(word.lower()))
        shape = [
            ord("a") if byte > 127 else classify_byte(byte)
            for byte in (word[0], word[:2][-1], word[-2:][0], word[-1])
        ]
        shape_hashes.insert(0, hash_parts(*shape) + (word_hashes[0] == word_hashes[1]))
        ngrams = [
            word_hashes[:1],
            word_hashes[:2],
            shape_hashes[:1],
            shape_hashes[:2],
            shape_hashes[:3],
        ]
        feature_ids |= {
            hash_parts(*parts, seed=seed, bits=quality.HASH_BITS)
            for seed, parts in enumerate(ngrams)
        }
    return sorted(feature_ids)


def test_scores_match_reference_implementation():
    texts = [
        *EDGE_CASE_TEXTS,
        "Buy NOW now, only $9.99!\nÉtion x",
        random_text(random.Random(3), 300, 20),
    ]
    ratios, weights = np.random.default_rng(3).normal(size=(2, 1 << quality.HASH_BITS))
    model = quality.QualityModel(
        ratios, weights, bias=0.2, converged=True, slope=1.5, intercept=-0.1
    )
    for text, score in zip(texts, model.probabilities(pa.array(texts)), strict=True):
        feature_ids = reference_ngrams(text)
        margin = (
            ratios[feature_ids]
            @ weights[feature_ids]
            / (math.hypot(*ratios[feature_ids]) or 1)
            + 0.2
        )
        assert score == pytest.approx(1 / (1 + math.exp(0.1 - 1.5 * margin)))


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(12)
    margins = rng.normal(size=20_000)
    is_positive = rng.random(len(margins)) < 1 / (1 + np.exp(-(2 * margins + 1)))
    assert calibrate(margins, is_positive) == pytest.approx((2, 1), abs=0.1)


def test_handles_edge_case_rows_and_out_of_vocabulary_spam(spark):
    rng = random.Random(13)
    texts = [
        random_text(rng, 40, 300) if n % 4 else f"spam{n} " * 40 for n in range(200)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(200)]
    label_rows += [(1, 1), (2, 0), (3, None), (5, 7), (None, 0), (999, 0), (200, 0)]
    docs = documents(
        spark, [*enumerate(texts), (200, None), (1, texts[1]), (None, "no id")]
    )
    model = train_quality_model(docs, labels(spark, label_rows), max_examples=150)

    unseen_df = documents(
        spark,
        enumerate(
            [
                random_text(rng, 40, 300),
                random_text(rng, 50_000, 300),
                "eggs7 " * 30,
                *EDGE_CASE_TEXTS,
            ]
        ),
    )
    scored_df = score_quality(unseen_df, model)
    assert scored_df.columns == [*unseen_df.columns, "quality"]
    short_score, long_score, spam_score, null_score, empty_score, *other_scores = (
        score for _, score in values(scored_df, "doc_id", "quality")
    )
    assert min(short_score, long_score) > 0.8 and spam_score < 0.2
    assert null_score == empty_score and all(
        0 <= score <= 1 for score in (empty_score, *other_scores)
    )


def test_sample_size_is_bounded_with_duplicate_ids(spark):
    rows = [(n, f"text {n}") for n in range(200)] + [
        (0, f"other {n}") for n in range(100)
    ]
    labels_df = make_df(
        spark, "id long, good boolean", [(n, n % 2 == 0) for n in range(200)]
    )
    ids = values(
        sample_examples(
            make_df(spark, "id long, text string", rows), labels_df, 200, 10**6
        ),
        "id",
    )
    assert len(ids) == 200 and 40 < ids.count(0) < 90


def test_sample_skips_texts_over_budget_without_truncating(spark):
    rows = [(n, "x" * (1000 if n < 20 else 2)) for n in range(40)]
    texts_df = make_df(spark, "id long, text string", rows)
    labels_df = texts_df.selectExpr("id", "true AS good")
    assert (
        sorted(map(len, values(sample_examples(texts_df, labels_df, 40, 3500), "text")))
        == [2] * 20 + [1000] * 3
    )
    assert sample_examples(texts_df, labels_df, 40, 1).collect() == []


@pytest.mark.parametrize(("marks", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_with_fewer_than_two_classes(spark, marks, expected):
    docs = documents(spark, [(1, "a"), (2, "b c")])
    model = train_quality_model(docs, labels(spark, marks))
    assert values(score_quality(docs, model), "quality") == pytest.approx(
        [expected] * 2
    )
    assert score_quality(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark):
    folder = sample_dir("sf0.01")
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(folder / "labels.parquet")
    }
    rows = [
        row
        for row in quality_scores(spark, str(folder)).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if true_labels[row.doc_id] == label
                ]
            )
            > 0.85
        )
