"""A word class hierarchy with one leaf per word, for vocabularies of any size.

Words are identified by *rank*, in descending order of frequency. At each level, the first slots hold the next words by
rank and the rest hold classes with ``WIDTH`` child slots each. Frequent words are therefore near the root, as in a
Huffman code, and a word's path can be computed from its rank. Building the tree only requires a histogram of word
counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from giftferry.llm.ragged import lengths_to_offsets

WIDTH_BITS = 4
WIDTH = 1 << WIDTH_BITS
# A word becomes a leaf if it has at least this fraction of the level's mean slot mass, which keeps paths short.
LEAF_SHARE = 1 / 3
# Number of classes, from the root down, that store per-child biases. Deeper classes are roughly uniform anyway.
WEIGHED_CLASSES = 1 << 16


@dataclass(frozen=True)
class Frequencies:
    """Run-length encoded word counts: ranks in ``[offsets[i], offsets[i + 1])`` have the count ``counts[i]``.

    A corpus of N tokens has at most sqrt(2N) distinct counts. A word's *mass* is its count plus one.
    """

    counts: np.ndarray
    offsets: np.ndarray

    @property
    def n_ranks(self) -> int:
        return int(self.offsets[-1])

    def count_of(self, ranks: np.ndarray) -> np.ndarray:
        return self.counts[self.offsets.searchsorted(ranks, "right") - 1]

    def mass_between(
        self, first: np.ndarray | int, stop: np.ndarray | int
    ) -> np.ndarray:
        cum_mass = lengths_to_offsets((self.counts + 1) * np.diff(self.offsets))
        return np.interp(stop, self.offsets, cum_mass) - np.interp(
            first, self.offsets, cum_mass
        )


@dataclass(frozen=True)
class ClassTree:
    """A word class tree in which level ``l`` starts at rank ``first_ranks[l]`` and class id ``first_classes[l]``.

    ``biases`` holds the log prior of each child of the top classes, plus a final row of zeros for all other classes.
    """

    first_ranks: np.ndarray
    first_classes: np.ndarray
    biases: np.ndarray

    @classmethod
    def of(cls, freqs: Frequencies) -> ClassTree:
        leaf_counts, class_counts = [], [1]
        while n_remaining := freqs.n_ranks - sum(leaf_counts):
            n_slots = class_counts[-1] * WIDTH
            start = sum(leaf_counts)
            if n_remaining <= n_slots * WIDTH:
                leaf_counts.append(
                    min(n_remaining, (n_slots * WIDTH - n_remaining) // (WIDTH - 1))
                )
            else:
                is_frequent = (
                    freqs.counts + 1
                    >= LEAF_SHARE * freqs.mass_between(start, freqs.n_ranks) / n_slots
                )
                leaf_counts.append(
                    min(
                        int(freqs.offsets[1:][is_frequent].max(initial=start)) - start,
                        n_slots * 3 // 4,
                    )
                )
            class_counts.append(n_slots - leaf_counts[-1])
        first_ranks = lengths_to_offsets(leaf_counts)
        first_classes = lengths_to_offsets(class_counts[:-1])

        masses = []
        for level in range(len(leaf_counts)):
            bounds = np.arange(
                np.clip(WEIGHED_CLASSES - first_classes[level], 0, class_counts[level])
                * WIDTH
                + 1
            )
            mass = np.full(len(bounds) - 1, 1e-30)
            for first_rank, n_leaves in zip(first_ranks[level:], leaf_counts[level:]):
                ranks = first_rank + np.minimum(bounds, n_leaves)
                mass += freqs.mass_between(ranks[:-1], ranks[1:])
                bounds = np.maximum(bounds - n_leaves, 0) * WIDTH
            masses.append(mass.reshape(-1, WIDTH))
        mass = np.concatenate(masses)
        biases = np.vstack(
            [np.log(mass / mass.sum(axis=1, keepdims=True)), np.zeros(WIDTH)]
        )
        return cls(first_ranks, first_classes, biases.astype(np.float32))

    def paths(
        self, ranks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per level bottom-up, the indices of the ``ranks`` that reach it, their class ids and child indices."""
        depths = self.first_ranks.searchsorted(ranks, "right") - 1
        slots = ranks - self.first_ranks[depths]
        leaf_counts = np.diff(self.first_ranks)
        for level in reversed(range(len(leaf_counts))):
            token_indices = np.flatnonzero(depths >= level)
            level_slots = slots[token_indices]
            yield token_indices, self.first_classes[level] + (
                level_slots >> WIDTH_BITS
            ), level_slots & (WIDTH - 1)
            slots[token_indices] = leaf_counts[level - 1] + (level_slots >> WIDTH_BITS)
