"""T-occurrence search over the posting lists of one block of sets.

Implements MergeSkip and DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches" (ICDE 2008). Before each merge, a vectorized bitmap filter (Sandes, Teodoro and Melo, 2020) prunes sets
that cannot reach the required overlap. For documents generated from one template, whose posting lists are all long,
this prunes nearly every set.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

from giftferry.llm.ragged import lengths_to_offsets, row_indices

# Cost of probing a posting list relative to merging it. Lower values classify more lists as long.
PROBE_COST = 0.0085
# Bitmap size, in bits per element of an average-sized set.
BITS_PER_ELEMENT = 2


def merge_skip(
    postings: Sequence[int],
    list_bounds: Iterable[tuple[int, int]],
    threshold: int,
    candidate_mask: bytearray,
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` for each candidate in at least ``threshold`` of the sorted lists ``postings[start:end]``.

    The caller may clear entries of ``candidate_mask`` between results; the merge then skips those ids.
    """
    heap, popped, target = [], list(list_bounds), 0
    while (target := candidate_mask.find(1, target)) >= 0:
        while heap and heap[0][0] < target:
            popped.append(heappop(heap)[1:])
        for start, end in popped:
            if (start := bisect_left(postings, target, start, end)) < end:
                heappush(heap, (postings[start], start, end))
        if len(heap) < threshold:
            return
        # No id below the threshold-th smallest list head can occur in enough lists.
        min_id = heap[0][0]
        popped = [heappop(heap)[1:] for _ in range(threshold - 1)]
        target = heap[0][0]
        if target == min_id:
            while heap and heap[0][0] == min_id:
                popped.append(heappop(heap)[1:])
            if candidate_mask[min_id]:
                yield min_id, len(popped)
            target += 1


class InvertedIndex:
    """Maps each element to the sorted ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._count = len(sets)
        self._set_offsets = lengths_to_offsets([len(elements) for elements in sets])
        _, self._lists, self._lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self._list_offsets = lengths_to_offsets(self._lengths)
        self._entries = np.sort(
            self._lists * self._count + row_indices(self._set_offsets)
        )
        self._postings = memoryview(self._entries % self._count)

        self._sizes = np.diff(self._set_offsets)
        self._bitmaps = np.zeros(
            (self._count, math.ceil(BITS_PER_ELEMENT * self._sizes.mean() / 64)),
            np.uint64,
        )
        word_idx = (
            row_indices(self._set_offsets),
            (self._lists >> 6) % self._bitmaps.shape[1],
        )
        bits = np.uint64(1) << (self._lists & 63).astype(np.uint64)
        np.bitwise_xor.at(
            self._bitmaps.reshape(-1),
            np.ravel_multi_index(word_idx, self._bitmaps.shape),
            bits,
        )

    def _most_shared(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the overlap between set ``query`` and each candidate.

        Each element flips one bit, so the Hamming distance between two bitmaps never exceeds the size of the sets'
        symmetric difference.
        """
        hamming = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[query]
        ).sum(axis=1, dtype=np.int64)
        return (self._sizes[candidates] + self._sizes[query] - hamming) // 2

    def divide_skip(
        self, query: int, min_overlap: np.ndarray, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(s, overlap)`` for each candidate set sharing at least ``min_overlap[s]`` elements with ``query``.

        The query's short posting lists are merged. Only sets that occur often enough in them are looked up in the
        long lists.
        """
        lists = self._lists[self._set_offsets[query] : self._set_offsets[query + 1]]
        lists = lists[self._lengths[lists] > 1]
        is_candidate = np.frombuffer(candidate_mask, bool)
        candidates = np.flatnonzero(is_candidate)
        is_candidate[candidates] = (
            self._most_shared(query, candidates) >= min_overlap[candidates]
        )
        threshold = int(min_overlap[is_candidate].min(initial=len(lists) + 1))
        if len(lists) < threshold:
            return
        lists = lists[np.argsort(self._lengths[lists], kind="stable")]
        n_long = min(
            threshold - 1,
            int(threshold / (PROBE_COST * math.log2(self._lengths[lists[-1]]) + 1)),
        )
        short_lists = lists[: len(lists) - n_long]
        long_lists = lists[len(lists) - n_long :]

        bounds = zip(
            self._list_offsets[short_lists].tolist(),
            self._list_offsets[short_lists + 1].tolist(),
        )
        for candidate, overlap in merge_skip(
            self._postings, bounds, threshold - n_long, candidate_mask
        ):
            if overlap + n_long >= min_overlap[candidate]:
                probes = long_lists * self._count + candidate
                nearest = self._entries.take(
                    self._entries.searchsorted(probes), mode="clip"
                )
                overlap += np.count_nonzero(nearest == probes)
                if overlap >= min_overlap[candidate]:
                    yield candidate, overlap
