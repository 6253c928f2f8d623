"""Re-Pair grammar construction and exact word-level substring comparison for a batch of texts.

Positions are word offsets from the start of the batch. A *cut* is a split point, identified by the position of the
first word to its right.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from giftferry.llm.ragged import lengths_to_offsets, row_indices, run_offsets
from giftferry.llm.words import TokenizedTexts

# Odd, so it permutes 32-bit integers. Breaks frequency ties pseudo-randomly so one round can replace many pairs.
_HASH_MULTIPLIER = 0x9E3779B1


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct ``(left, right)`` pair as a dense, zero-based id."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def encode_terminals(words: TokenizedTexts) -> np.ndarray:
    """Assign word ids unique to each text, so the batch can be treated as one sequence with no cross-text repeats."""
    return _factorize_pairs(row_indices(words.offsets), words.codes)


@dataclass(frozen=True)
class Grammar:
    """A grammar of binary rules. The first use of rule ``r`` spans ``starts[r]:ends[r]`` and splits at ``cuts[r]``.

    ``uses[use_offsets[r]:use_offsets[r + 1]]`` holds the split points of all its uses in the derivation.
    """

    starts: np.ndarray
    cuts: np.ndarray
    ends: np.ndarray
    uses: np.ndarray
    use_offsets: np.ndarray


def _select_replacements(
    pairs: np.ndarray, overlaps_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over pair occurrences: those to replace in this round, and those whose pair repeats.

    ``overlaps_next`` marks occurrences that share a symbol with the next one. Where two overlap, the more frequent
    pair takes priority.
    """
    index = np.arange(len(pairs))
    continues_run = np.concatenate([[False], overlaps_next & (pairs[1:] == pairs[:-1])])
    # In a run of identical symbols, only every other pair can be replaced.
    eligible = (
        index - np.maximum.accumulate(np.where(continues_run, 0, index))
    ) & 1 == 0
    counts = np.bincount(pairs[eligible])[pairs]
    repeated = counts > 1
    selected = eligible & repeated
    priority = np.where(
        selected,
        counts << 32 | (pairs.astype(np.int64) * _HASH_MULTIPLIER & 0xFFFFFFFF),
        0,
    )
    selected[1:] &= ~overlaps_next | (priority[1:] > priority[:-1])
    selected[:-1] &= ~overlaps_next | (priority[:-1] > priority[1:])
    selected[selected] = np.bincount(pairs[selected])[pairs[selected]] > 1
    return selected, repeated


def _build_start_rules(
    cuts: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Combine each text's remaining symbols, delimited by ``cuts``, into a balanced tree of single-use rules."""
    bounds = np.searchsorted(cuts, text_offsets)
    text_ids = row_indices(bounds)
    local_idx = np.arange(len(text_ids)) - bounds[text_ids]
    inner = np.flatnonzero(local_idx)
    half_span = local_idx[inner] & -local_idx[inner]
    ends = cuts[np.minimum(inner + half_span, bounds[text_ids[inner] + 1])]
    return (
        cuts[inner - half_span],
        cuts[inner],
        ends,
        cuts[inner],
        np.ones(len(inner), np.int64),
    )


def re_pair(symbols: np.ndarray, text_offsets: np.ndarray) -> Grammar:
    """Replace repeated pairs of adjacent symbols with new symbols, most frequent first, until no pair repeats.

    Non-overlapping pairs are independent, so each round replaces all pairs that outrank their neighbours. A round only
    examines pairs that were still repeated in the previous round.
    """
    n = len(symbols)
    starting_at = np.append(symbols, 0)
    ending_at = np.append(0, symbols)
    lengths, next_symbol = np.ones(2 * n, np.int64), n
    is_cut = np.ones(n + 1, bool)
    cuts = np.arange(1, n)
    rules = []
    while len(cuts):
        left, right = ending_at[cuts], starting_at[cuts]
        pairs = _factorize_pairs(left, right)
        selected, repeated = _select_replacements(
            pairs, np.diff(cuts) == lengths[right[:-1]]
        )
        selected_idx = np.flatnonzero(selected)[
            np.argsort(pairs[selected], kind="stable")
        ]
        uses = cuts[selected_idx]
        group_offsets = run_offsets(pairs[selected_idx])
        starts = uses - lengths[left[selected_idx]]
        ends = uses + lengths[right[selected_idx]]
        first = group_offsets[:-1]
        rules.append(
            (starts[first], uses[first], ends[first], uses, np.diff(group_offsets))
        )

        new_ids = next_symbol + row_indices(group_offsets)
        starting_at[starts], ending_at[ends], lengths[new_ids], is_cut[uses] = (
            new_ids,
            new_ids,
            ends - starts,
            False,
        )
        next_symbol += len(first)
        cuts = cuts[repeated & ~selected]
    *spans, uses, use_counts = map(
        np.concatenate,
        zip(*rules, _build_start_rules(np.flatnonzero(is_cut), text_offsets)),
    )
    return Grammar(*spans, uses, lengths_to_offsets(use_counts))


class SubstringIndex:
    """Prefix-doubling index for exact substring comparison. Assigns ids to repeated substrings of length ``2**k``."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        starts, ids = np.arange(len(symbols)), symbols
        while (repeated := np.bincount(ids)[ids] > 1).any():
            level = np.full(len(symbols) + 1, -1, np.int32)
            starts = starts[repeated]
            size = 1 << len(self._levels)
            level[starts] = ids[repeated]
            self._levels.append(level)
            starts = starts[level[starts + size] >= 0]
            ids = _factorize_pairs(level[starts], level[starts + size])

    def common_length(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, backwards: bool = False
    ) -> np.ndarray:
        """Return the length of the longest common prefix at distinct positions ``a`` and ``b``, capped at ``limit``.

        With ``backwards``, measure the longest common suffix ending just before those positions instead.
        """
        matched = np.zeros(len(a), np.int64)

        def filter_matching(rows: np.ndarray, power: int) -> np.ndarray:
            rows = rows[matched[rows] + (1 << power) <= limit[rows]]
            shift = -matched[rows] - (1 << power) if backwards else matched[rows]
            ids = self._levels[power][a[rows] + shift]
            return rows[(ids >= 0) & (ids == self._levels[power][b[rows] + shift])]

        rows_by_level = [np.arange(len(a))]
        for power in range(len(self._levels)):
            rows_by_level.append(filter_matching(rows_by_level[-1], power))
        for power in reversed(range(len(self._levels))):
            matched[filter_matching(rows_by_level[power + 1], power)] += 1 << power
        return matched
