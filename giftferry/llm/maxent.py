"""Maximum-entropy language model with feature hashing. Each text is a sequence of word ranks terminated by ``END``.

The model uses a hierarchical softmax over a tree of classes: a word's probability is the product, along its path, of
each member's probability within its class. Each n-gram and skip feature of the history is hashed, together with the
class, to one short row of weights, so the cost per token scales with tree depth rather than vocabulary size (Goodman,
2001; Morin and Bengio, 2005; Mikolov et al., 2011).

Most n-grams are too rare for their own weights, which would be dominated by hash collisions. A Bloom filter therefore
records each n-gram context's followers (the class members observed after it), at a few bits each. Filter membership is
an additional feature, whose weight is shared by all contexts of the same kind.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np

from giftferry.llm.followers import FilterProbe
from giftferry.llm.word_classes import WIDTH, WIDTH_BITS, ClassTree
from giftferry.llm.words import hash_sequence

END = 0
# The skip feature uses only this many top-ranked words. The most recent one is a strong signal of language and syntax.
COMMON_RANKS = 32
# Must be odd, so that the same context maps to different rows in different classes.
CLASS_STRIDE = 0x9E3779B1
MINIBATCH_SIZE = 4096
LEARNING_RATE = 0.5
# Smaller errors are stochastically rounded to this value or zero, which reduces writes and keeps the gradient unbiased.
MIN_ERROR = 0.5
# Maximum second derivative of the pairwise logistic loss, which bounds the safe step size.
CURVATURE = 0.25
# Pseudo-count added to each row's update count, so that a context seen only once or twice has little effect.
PRIOR_UPDATES = 10
# Weights and biases are clipped to this magnitude, so that the product of their exponentials fits in float32.
MAX_WEIGHT = 20
# Number of leading features that are n-grams. Their followers are recorded in the Bloom filter.
N_GRAMS = 2
# Context kinds are indexed by n-gram, class level, bit length of the previous word's rank, and follower count.
KINDS = (N_GRAMS, 32, 64, WIDTH + 1)
# Trainable model fields and their dtypes.
TABLES = {
    "weights": np.float32,
    "updates": np.float64,
    "kind_weights": np.float32,
    "kind_updates": np.float64,
    "followers": np.uint32,
}


def features(ranks: np.ndarray) -> np.ndarray:
    """Hash each token's bigram context, trigram context, and most recent common word at any distance."""
    previous = np.roll(ranks, 1)
    second_previous = np.where(previous == END, END, np.roll(ranks, 2))
    last_common = previous[
        np.maximum.accumulate(
            np.where(previous < COMMON_RANKS, np.arange(len(ranks)), 0)
        )
    ]
    contexts = [(previous,), (previous, second_previous), (last_common,)]
    return np.stack(
        [hash_sequence(*words, seed=n, bits=32) for n, words in enumerate(contexts)]
    ).view(np.int64)


class _LevelBatch(NamedTuple):
    """A minibatch of ``tokens`` at one tree level, with their ``classes``, within-class ``targets`` and features."""

    tokens: np.ndarray
    classes: np.ndarray
    targets: np.ndarray
    rows: np.ndarray
    followed: FilterProbe
    kinds: np.ndarray


def _step_sizes(update_counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Increment the update counts of ``rows`` and return their step sizes, which decay as the counts grow."""
    previous_counts = update_counts.take(rows)
    np.add.at(update_counts, rows.ravel(), 1.0)
    # All updates to a row in one minibatch are computed from the same weights, so damp them to avoid overshooting.
    batch_counts = (update_counts.take(rows) - previous_counts).astype(np.float32)
    return 1 / (
        np.sqrt(previous_counts.astype(np.float32) + PRIOR_UPDATES)
        * (1 / LEARNING_RATE)
        + batch_counts * CURVATURE
    )


def _cache_aligned_copy(table: np.ndarray) -> np.ndarray:
    """Return a copy of ``table`` aligned so that each row fills one cache line instead of straddling two."""
    buffer = np.empty(table.size + WIDTH, np.float32)
    start = -(buffer.ctypes.data // buffer.itemsize) % WIDTH
    aligned = buffer[start : start + table.size].reshape(table.shape)
    aligned[:] = table
    return aligned


def _row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _clipped_exp(table: np.ndarray) -> np.ndarray:
    aligned = _cache_aligned_copy(table)
    return np.exp(aligned.clip(-MAX_WEIGHT, MAX_WEIGHT, out=aligned), out=aligned)


@dataclass(frozen=True)
class MaxEnt:
    """Model parameters. ``weights`` and ``followers`` have power-of-two lengths; ``updates`` counts steps per row."""

    tree: ClassTree
    weights: np.ndarray
    updates: np.ndarray
    kind_weights: np.ndarray
    kind_updates: np.ndarray
    followers: np.ndarray

    @classmethod
    def untrained(
        cls, tree: ClassTree, hash_bits: int, follower_bits: int = 20
    ) -> MaxEnt:
        """Create a zero-initialised model, which ignores context and predicts unigram frequencies."""
        shapes = (
            (1 << hash_bits, WIDTH),
            1 << hash_bits,
            np.prod(KINDS),
            np.prod(KINDS),
            1 << follower_bits,
        )
        return cls(tree, *map(np.zeros, shapes, TABLES.values()))

    def copy(self) -> MaxEnt:
        """Return an independently trainable copy. Arrays get fresh dtypes, as unpickled ones slow ``np.add.at``."""
        other_tables = {
            name: getattr(self, name).astype(dtype)
            for name, dtype in TABLES.items()
            if name != "weights"
        }
        return MaxEnt(self.tree, _cache_aligned_copy(self.weights), **other_tables)

    @cached_property
    def _multipliers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Exponentiated biases and weights, cached so that computing odds needs only multiplication."""
        return (
            _clipped_exp(self.tree.biases),
            _clipped_exp(self.weights),
            _clipped_exp(self.kind_weights),
        )

    def _choices(self, ranks: np.ndarray) -> Iterator[_LevelBatch]:
        contexts = features(ranks)
        rarity_offsets = np.frexp(np.roll(ranks, 1))[1].astype(np.uint16) * KINDS[3]
        kind_offsets = np.arange(0, np.prod(KINDS), np.prod(KINDS[2:])).reshape(
            *KINDS[:2], 1
        )
        for level, path in zip(
            reversed(range(len(self.tree.first_ranks) - 1)), self.tree.paths(ranks)
        ):
            for start in range(0, len(path[0]), MINIBATCH_SIZE):
                tokens, classes, targets = (
                    column[start : start + MINIBATCH_SIZE] for column in path
                )
                keys = contexts.take(tokens, axis=1)
                keys += classes * CLASS_STRIDE
                rows = keys & (len(self.weights) - 1)
                probe = FilterProbe(self.followers, keys[:N_GRAMS])
                kinds = (rarity_offsets.take(tokens) + probe.counts()).astype(np.intp)
                kinds += kind_offsets[:, level]
                yield _LevelBatch(tokens, classes, targets, rows, probe, kinds)

    def log10_probabilities(self, ranks: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability given the preceding tokens in its text. Texts must be complete."""
        log_probs = np.zeros(len(ranks))
        ones = np.ones(WIDTH, np.float32)
        exp_biases, exp_weights, exp_kind_weights = self._multipliers
        for tokens, classes, targets, rows, probe, kinds in self._choices(ranks):
            odds = exp_biases.take(classes, axis=0, mode="clip")
            for feature_rows in rows:
                odds *= exp_weights.take(feature_rows, axis=0)
            boosts = exp_kind_weights.take(kinds) - 1
            target_odds = odds.take(np.arange(0, odds.size, WIDTH) + targets)
            target_odds *= (boosts * probe.has(targets) + 1).prod(axis=0)
            # All followers of a context get the same boost, so the softmax denominator needs only their summed odds.
            bigram_followers, trigram_followers = probe.indicators()
            bigram_followers *= odds
            total_odds = odds @ ones + boosts[0] * (bigram_followers @ ones)
            total_odds += boosts[1] * (
                _row_dots(odds, trigram_followers)
                + boosts[0] * _row_dots(bigram_followers, trigram_followers)
            )
            log_probs[tokens] += np.log10(target_odds / total_odds)
        return log_probs

    def learn(self, batches: Iterable[np.ndarray], rng: np.random.Generator) -> None:
        """Run one pass of stochastic gradient ascent over batches of complete texts, updating the model in place.

        At each level, the target is compared with one negative sample drawn uniformly from its class. Under a softmax,
        the target's pairwise probability is the sigmoid of their logit difference, so this objective has the same
        optimum as the full softmax (Titsias, 2016) but updates two weights per feature instead of a whole row. A token
        is added to the follower filter only after it is predicted, so the follower weights generalise to unseen text.
        """
        vars(self).pop("_multipliers", None)
        weights = self.weights.reshape(-1)
        biases = self.tree.biases
        for _, classes, targets, rows, probe, kinds in chain.from_iterable(
            map(self._choices, batches)
        ):
            random_bits = rng.bit_generator.random_raw(len(targets))
            # XORing a target's index with its mask gives the index of the negative sample.
            xor_masks = random_bits.view(np.int64) & (WIDTH - 1)
            rounding_draws = (random_bits >> 40).astype(np.int32).astype(np.float32)
            weight_indices = rows << WIDTH_BITS | targets
            bias_indices = np.minimum(classes, len(biases) - 1) << WIDTH_BITS | targets
            follower_diff = probe.has(targets) - probe.has(targets ^ xor_masks)
            probe.add(targets)
            margin = biases.take(bias_indices) - biases.take(bias_indices ^ xor_masks)
            for indices in weight_indices:
                margin += weights.take(indices) - weights.take(indices ^ xor_masks)
            margin += (self.kind_weights.take(kinds) * follower_diff).sum(axis=0)
            error = 0.5 - 0.5 * np.tanh(0.5 * margin)

            selected = np.flatnonzero(rounding_draws * (MIN_ERROR / 2**24) < error)
            error = np.maximum(error.take(selected), MIN_ERROR)
            weight_indices = weight_indices.take(selected, axis=1)
            steps = (
                _step_sizes(self.updates, weight_indices >> WIDTH_BITS) * error
            ).ravel()
            np.add.at(weights, weight_indices.ravel(), steps)
            np.subtract.at(
                weights, (weight_indices ^ xor_masks.take(selected)).ravel(), steps
            )
            gradient = follower_diff.take(selected, axis=1) * error
            nonzero = np.flatnonzero(gradient != 0)
            kinds = kinds.take(selected, axis=1).take(nonzero)
            np.add.at(
                self.kind_weights,
                kinds,
                _step_sizes(self.kind_updates, kinds) * gradient.take(nonzero),
            )
