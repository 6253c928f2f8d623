"""Text quality classifier using an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams of words and word *shapes* (case, digits, punctuation, repetition),
which generalise to unseen words. Each binary feature is scaled by its log-count ratio between the two classes, and
a linear model with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008).
"""

from __future__ import annotations

import logging
import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftferry.functions.columns import as_column
from giftferry.llm.ragged import (
    pack,
    row_indices,
    row_sums,
    run_offsets,
    slices_by_size,
    unpack,
)
from giftferry.llm.tasks import (
    Batches,
    select_id_and_text,
    broadcast_value,
    stage,
    text_or_empty,
)
from giftferry.llm.words import byte_lengths, hash_sequence, split_batches, split_words
from giftferry.operators.lookups import lookup

log = logging.getLogger(__name__)

HASH_BITS = 20
BATCH_BYTES = 1 << 20
# Minimum document frequency. Rarer n-grams would only lead to overfitting.
MIN_TEXTS = 3
SMOOTHING = 1.0
FOLDS = 3
MAX_EPOCHS = 1000
# Coordinate descent stops when no example violates its margin optimality condition by more than this.
TOLERANCE = 0.1

# Word shapes map uppercase letters to A, other letters to a and digits to 0. Punctuation is unchanged.
_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(0x80, 0x100)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 0x80),
    ),
    np.uint8,
)


def ngram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed word 1- and 2-grams and shape 1- to 3-grams of each text, as a ragged array."""
    words = split_words(texts, lower=False)
    text_indices = row_indices(words.offsets)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[words.offsets[:-1][np.diff(words.offsets) > 0]] = 0
        return shifted

    data, offsets = unpack(words.distinct)
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    shape_indices = (
        first_idx,
        np.minimum(first_idx + 1, last_idx),
        np.maximum(last_idx - 1, first_idx),
        last_idx,
    )
    word_hashes = words.hashes()[words.codes]
    shape_hashes = hash_sequence(*(_SHAPE_OF_BYTE[data[idx]] for idx in shape_indices))[
        words.codes
    ] + (word_hashes == lag(word_hashes))
    shapes = (shape_hashes, lag(shape_hashes), lag(lag(shape_hashes)))
    ngrams = [
        (word_hashes,),
        (word_hashes, lag(word_hashes)),
        shapes[:1],
        shapes[:2],
        shapes,
    ]

    hashes = (
        hash_sequence(*parts, seed=seed, bits=HASH_BITS).view(np.int64)
        for seed, parts in enumerate(ngrams)
    )
    pairs = np.sort(
        np.concatenate([text_indices << HASH_BITS | features for features in hashes])
    )
    pairs = pairs[run_offsets(pairs)[:-1]]
    return (pairs & ((1 << HASH_BITS) - 1)).astype(np.int32), pairs.searchsorted(
        np.arange(len(texts) + 1) << HASH_BITS
    )


@dataclass(frozen=True)
class QualityModel:
    """Linear model over L2-normalised ``ratios`` features. ``slope`` and ``intercept`` map margins to log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    converged: bool
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values = self.ratios.take(features)
        norms = np.sqrt(row_sums(values * values, offsets))
        return (
            row_sums(values * self.weights.take(features), offsets)
            / np.maximum(norms, 1e-12)
            + self.bias
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.slope * self.margins(*ngram_sets(texts)) + self.intercept)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def log_count_ratios(examples: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Return the log ratio of each n-gram's smoothed document frequency in positive versus negative examples."""
    counts = np.zeros((2, 1 << HASH_BITS), np.float32)
    for features, label in zip(examples, good.astype(int)):
        counts[label][features] += 1
    class_sizes = np.bincount(good, minlength=2)[:, None] + 1
    rates = counts / class_sizes + SMOOTHING / class_sizes.min()
    return np.where(
        counts.sum(axis=0) >= MIN_TEXTS, np.log(rates[1] / rates[0]), 0
    ).astype(np.float32)


def fit_linear_svm(
    examples: list[np.ndarray], good: np.ndarray, cost: float
) -> QualityModel:
    """Minimise ``|w|^2 / 2 + cost * (sum of hinge losses)`` by dual coordinate descent.

    Uses shrinking: examples well clear of the margin are skipped until the active set converges, then rechecked.
    """
    ratios = log_count_ratios(examples, good)
    examples = [features[ratios[features] != 0] for features in examples]
    scaled = [
        ratios[features] / max(np.linalg.norm(ratios[features]), 1e-12)
        for features in examples
    ]
    signs = np.where(good, 1.0, -1.0).tolist()
    weights = np.zeros(len(ratios), np.float32)
    bias = 0.0
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    active = range(len(examples))

    for _ in range(MAX_EPOCHS):
        max_violation, next_active = 0.0, []
        for idx in rng.permutation(active).tolist():
            features, values, sign, dual = (
                examples[idx],
                scaled[idx],
                signs[idx],
                duals[idx],
            )
            gradient = sign * (float(weights.take(features) @ values) + bias) - 1
            # The bias acts as a constant feature of 1, so an example's squared norm is 2, or 1 without n-grams.
            duals[idx] = min(
                max(dual - gradient / (2 if len(features) else 1), 0.0), cost
            )
            if duals[idx] != dual:
                weights[features] += (duals[idx] - dual) * sign * values
                bias += (duals[idx] - dual) * sign
                max_violation = max(max_violation, abs(gradient))
            if duals[idx] != dual or abs(gradient) < TOLERANCE:
                next_active.append(idx)
        if max_violation < TOLERANCE and len(active) == len(examples):
            return QualityModel(ratios, weights, bias, converged=True)
        active = range(len(examples)) if max_violation < TOLERANCE else next_active
    return QualityModel(ratios, weights, bias, converged=False)


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept for Platt scaling. Smoothed targets keep both finite on separable data."""
    n_positive = np.count_nonzero(good)
    n_negative = np.count_nonzero(~good)
    if not n_positive or not n_negative:
        return 0.0, float(np.log((n_positive + 1) / (n_negative + 1)))
    targets = np.where(good, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2))
    design = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(coefs: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    # Newton's method with backtracking line search: halve each step until it no longer increases the loss.
    coefs, improvement = np.zeros(2), np.inf
    while improvement > 1e-9:
        probs = _sigmoid(design @ coefs)
        step = (
            np.linalg.pinv(design.T * probs * (1 - probs) @ design, rcond=1e-9)
            @ design.T
            @ (targets - probs)
        )
        while (improvement := log_loss(coefs) - log_loss(coefs + step)) < 0:
            step /= 2
        coefs += step
    return float(coefs[0]), float(coefs[1])


def _fit_fold(rows: pa.Table, cost: float) -> pa.Table:
    """Fit with fold ``left_out`` held out. Return its out-of-fold margins, or the full model if none is held out."""
    features, offsets = unpack(rows["features"], np.int32)
    examples = [features[start:end] for start, end in pairwise(offsets.tolist())]
    good = rows["good"].to_numpy()
    order = np.argsort(rows["order"].to_numpy())
    is_held_out = (rows["fold"].to_numpy() == rows["left_out"].to_numpy())[order]
    model = fit_linear_svm(
        [examples[idx] for idx in order[~is_held_out]], good[order[~is_held_out]], cost
    )
    margins = [
        model.margins(examples[idx], np.array([0, len(examples[idx])]))[0]
        for idx in order[is_held_out]
    ]
    vectors = (
        np.stack([model.ratios, model.weights])
        if rows["left_out"][0].as_py() == FOLDS
        else np.zeros(0)
    )
    arrays = {
        "vectors": vectors,
        "margins": np.array(margins),
        "good": good[order[is_held_out]],
    }
    packed = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table(
        {
            "left_out": rows["left_out"][:1],
            "bias": [model.bias],
            "converged": [model.converged],
            **packed,
        }
    )


def sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Sample training rows from ``texts``, adding ``text_hash`` and the ``good`` flag from ``labels``.

    Distinct labelled rows are sampled in hash order, skipping any text that exceeds the remaining ``max_bytes`` budget.
    Both limits apply to rows rather than ids, so they hold even when many texts share an id.
    """
    hashed_texts = texts.withColumn("text_hash", F.xxhash64("text"))
    join_keys = ["id", "text_hash"]
    labelled = lookup(
        hashed_texts.select(*join_keys, F.octet_length("text").alias("bytes")),
        labels,
        "id",
        "inner",
    ).distinct()
    candidates = (
        labelled.orderBy(F.xxhash64(*join_keys), "good").limit(max_examples).toArrow()
    )
    remaining_bytes = max_bytes
    keep_mask = np.zeros(len(candidates), bool)
    for idx, size in enumerate(candidates["bytes"].to_pylist()):
        if size <= remaining_bytes:
            remaining_bytes, keep_mask[idx] = remaining_bytes - size, True
    if not keep_mask.any():
        return hashed_texts.withColumn("good", F.lit(False)).limit(0)
    return hashed_texts.join(
        F.broadcast(
            texts.sparkSession.createDataFrame(
                candidates.filter(keep_mask).drop_columns("bytes")
            )
        ),
        join_keys,
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 20_000,
    max_bytes: int = 128 << 20,
    cost: float = 1.0,
) -> QualityModel:
    """Train on the full texts of up to ``max_examples`` labelled rows, totalling at most ``max_bytes``.

    Labels are 1 (good) or 0. Rows with any other label or a null id are ignored, duplicate rows count once, and a
    document with both labels counts in both classes. One task fits the final model while the others cross-validate;
    their out-of-fold margins calibrate the scores. With fewer than two classes, every text gets the smoothed positive
    rate.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    binary_labels = labels.select(
        as_column(id_column).cast("long"), as_column(label_column).try_cast("double")
    )
    binary_labels = (
        binary_labels.toDF("id", "label")
        .filter("label IN (0, 1)")
        .selectExpr("id", "label = 1 AS good")
        .distinct()
    )

    def featurize(batches: Batches) -> Batches:
        for batch in split_batches(batches, limit=BATCH_BYTES):
            yield batch.drop_columns("text").append_column(
                "features", pack(*ngram_sets(batch["text"]))
            )

    def fit(rows: pa.Table) -> pa.Table:
        return _fit_fold(rows, cost)

    # Assign duplicate texts to the same fold to prevent leakage between training and validation.
    sampled = sample_examples(texts, binary_labels, max_examples, max_bytes).selectExpr(
        "xxhash64(id, good, text) AS order",
        f"pmod(text_hash, {FOLDS}) AS fold",
        "good",
        "text",
    )
    examples = sampled.mapInArrow(
        featurize, "order long, fold long, good boolean, features binary"
    )
    held_out_fold = F.explode(F.sequence(F.lit(0), F.lit(FOLDS)))
    fold_groups = (
        examples.dropDuplicates(["order"])
        .withColumn("left_out", held_out_fold)
        .groupBy("left_out")
    )
    schema = "left_out int, bias double, converged boolean, vectors binary, margins binary, good binary"
    fold_results = (
        stage(fold_groups.applyInArrow(fit, schema), large_rows=True)
        .toArrow()
        .sort_by("left_out")
    )
    if not len(fold_results):
        return fit_linear_svm([], np.zeros(0, bool), cost)

    bias = fold_results["bias"][FOLDS].as_py()
    converged = fold_results["converged"][FOLDS].as_py()
    if not converged:
        log.warning(
            "Coordinate descent stopped after %s epochs without converging; try a lower cost",
            MAX_EPOCHS,
        )
    ratios, weights = unpack(fold_results["vectors"], np.float32)[0].reshape(2, -1)
    calibration = calibrate(
        unpack(fold_results["margins"], np.float64)[0],
        unpack(fold_results["good"], bool)[0],
    )
    return QualityModel(ratios, weights, bias, converged, *calibration)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    into: str = "quality",
) -> DataFrame:
    """Add column ``into`` with the probability that the full text is good. Does not shuffle.

    A null or empty text has no n-grams and is scored by the model's bias alone. Identical texts get identical scores.
    """
    broadcast_model = broadcast_value(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        row_slices = slices_by_size(byte_lengths(texts), BATCH_BYTES)
        return pa.array(
            np.concatenate(
                [
                    broadcast_model.value.probabilities(texts[rows])
                    for rows in row_slices
                ]
            )
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return docs.withColumn(into, score.asNondeterministic()(text_or_empty(text_column)))
