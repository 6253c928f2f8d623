"""Detect and collapse consecutive repetitions in text, such as those from looping generators and templates.

A *run* is a maximal repetition: a span of words that is at least twice as long as its smallest period and cannot be
extended in either direction. Each text is compressed into a grammar. Every run crosses the split point of the lowest
rule that contains it, so each rule only needs to be searched once, however often it occurs. Matches are then mapped to
all occurrences of the rule, and fragments truncated at rule boundaries are merged into maximal runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftferry.functions.columns import as_column
from giftferry.llm.grammar import Grammar, SubstringIndex, re_pair, encode_terminals
from giftferry.llm.ragged import (
    as_lists,
    lengths_to_offsets,
    pack,
    concat_ranges,
    run_offsets,
    slices_by_size,
    unpack,
)
from giftferry.llm.tasks import Batches, select_id_and_text, text_or_empty
from giftferry.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    bytes_isin,
    byte_lengths,
    token_boundaries,
    split_batches,
    split_words,
)

# Small enough for a batch's pair tables to fit in the CPU cache.
BATCH_BYTES = 512 << 10
# Maximum number of candidate periods per batch, unless a single rule has more.
BATCH_PERIODS = 1 << 20

_RESULT_SCHEMA = "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Runs(NamedTuple):
    """Periodic runs, as word spans ``starts[i]:ends[i]`` within a batch."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray


def find_crossing_runs(
    symbols: np.ndarray, grammar: Grammar, min_words: int
) -> tuple[np.ndarray, Runs]:
    """Return the rules with runs crossing their split point, and those runs within each rule's first occurrence.

    A crossing run repeats the word at the split point one period earlier or later, so only other occurrences of that
    word are candidates.
    """
    rules = np.flatnonzero(grammar.ends - grammar.starts >= min_words)
    starts = grammar.starts[rules]
    cuts = grammar.cuts[rules]
    ends = grammar.ends[rules]
    position_keys = np.sort(symbols.astype(np.int64) << 32 | np.arange(len(symbols)))
    word_keys = symbols[cuts].astype(np.int64) << 32
    max_periods = (ends - starts) // 2
    lower_bounds = np.searchsorted(
        position_keys, word_keys | np.maximum(starts, cuts - max_periods)
    )
    counts = (
        np.searchsorted(
            position_keys, word_keys | np.minimum(ends, cuts + max_periods + 1)
        )
        - lower_bounds
    )

    substring_index = SubstringIndex(symbols)
    results = [np.zeros((4, 0), np.int64)]
    for chunk in slices_by_size(counts, BATCH_PERIODS):
        rule_idx = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        candidates = (
            position_keys[concat_ranges(lower_bounds[chunk], counts[chunk])]
            & 0xFFFFFFFF
        )
        rule_idx, candidates = (
            rule_idx[candidates != cuts[rule_idx]],
            candidates[candidates != cuts[rule_idx]],
        )
        left = np.minimum(candidates, cuts[rule_idx])
        right = np.maximum(candidates, cuts[rule_idx])
        start = left - substring_index.common_length(
            left, right, left - starts[rule_idx], backwards=True
        )
        end = right + substring_index.common_length(left, right, ends[rule_idx] - right)
        runs = np.stack([rules[rule_idx], start, end, right - left])[
            :, end - start >= np.maximum(min_words, 2 * (right - left))
        ]
        # Multiples of a period produce the same span, so deduplicate and keep the smallest period.
        runs = runs[:, np.lexsort(runs[::-1])]
        results.append(runs[:, run_offsets(*runs[:3])[:-1]])
    rule_ids, *runs = np.concatenate(results, axis=1)
    return rule_ids, Runs(*runs)


def _expand_to_occurrences(grammar: Grammar, rules: np.ndarray, runs: Runs) -> Runs:
    counts = np.diff(grammar.use_offsets)[rules]
    shifts = grammar.uses[
        concat_ranges(grammar.use_offsets[rules], counts)
    ] - np.repeat(grammar.cuts[rules], counts)
    starts, ends, periods = (np.repeat(column, counts) for column in runs)
    return Runs(starts + shifts, ends + shifts, periods)


def _merge_runs(fragments: Runs) -> Runs:
    """Merge fragments that share a period and overlap by at least one period. Sort by start, then period."""
    order = np.lexsort([fragments.starts, fragments.periods])
    starts, ends, periods = (column[order] for column in fragments)
    is_new_run = np.ones(len(starts), bool)
    is_new_run[1:] = (periods << 32 | starts + periods)[1:] > np.maximum.accumulate(
        periods << 32 | ends
    )[:-1]
    merged = Runs(
        starts[is_new_run],
        np.maximum.reduceat(ends, np.flatnonzero(is_new_run)),
        periods[is_new_run],
    )
    order = np.lexsort([merged.periods, merged.starts])
    return Runs(*(column[order] for column in merged))


def detect_runs(words: TokenizedTexts, min_words: int) -> Runs:
    symbols = encode_terminals(words)
    grammar = re_pair(symbols, words.offsets)
    return _merge_runs(
        _expand_to_occurrences(
            grammar, *find_crossing_runs(symbols, grammar, min_words)
        )
    )


def _group_runs_by_text(words: TokenizedTexts, runs: Runs) -> pa.ListArray:
    offsets = np.searchsorted(runs.starts, words.offsets)
    fields = [
        runs.starts - np.repeat(words.offsets[:-1], np.diff(offsets)),
        runs.ends - runs.starts,
        runs.periods,
    ]
    return as_lists(
        pa.StructArray.from_arrays(fields, ["start", "length", "period"]), offsets
    )


def _build_collapsed_texts(words: TokenizedTexts, runs: Runs) -> pa.StringArray:
    size = len(words.codes) + 1
    coverage_deltas = np.bincount(
        runs.starts + runs.periods, minlength=size
    ) - np.bincount(runs.ends, minlength=size)
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    word_lists = as_lists(
        words.distinct.take(words.codes[keep_mask]),
        lengths_to_offsets(keep_mask)[words.offsets],
    )
    return pc.binary_join(word_lists, b" ").view(pa.string())


def find_runs(
    docs: DataFrame,
    min_words: int = 12,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, ``runs`` of at least ``min_words`` words, and ``collapsed`` text.

    Words are split on ASCII whitespace and matched exactly (case-sensitive). A run has a ``start`` (a zero-based word
    index), a ``length`` and a ``period``; runs may overlap, and are sorted by start, then period. The collapsed text
    drops every word of a run after its first period and joins the remaining words with single spaces.

    A null or blank text has no words, no runs and an empty collapsed text. Rows are processed independently with no
    shuffle, so null ids and duplicate rows pass through, and empty input gives an empty result. Each text is searched
    in full, for all periods, in a single task: n words take roughly O(n log n) time and a few hundred bytes per word.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")

    def find_runs_in_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, limit=BATCH_BYTES):
            words = split_words(batch["text"], lower=False)
            runs = detect_runs(words, min_words)
            columns = [
                batch["id"],
                pa.array(np.diff(words.offsets)),
                _group_runs_by_text(words, runs),
                _build_collapsed_texts(words, runs),
            ]
            yield pa.record_batch(columns, ["id", "n_words", "runs", "collapsed"])

    return (
        select_id_and_text(docs, id_column, text_column)
        .mapInArrow(find_runs_in_batches, _RESULT_SCHEMA)
        .withColumnRenamed("id", id_column)
    )


def _remove_repeats(texts: pa.Array, min_words: int) -> pa.StringArray:
    runs, (data, offsets) = detect_runs(
        split_words(texts, lower=False), min_words
    ), unpack(texts)
    is_whitespace = bytes_isin(data, WHITE_SPACE)
    boundaries = token_boundaries(is_whitespace, offsets)
    word_ends = boundaries[1:][~is_whitespace[boundaries[:-1]]]
    size = len(data) + 1
    starts = word_ends[runs.starts + runs.periods - 1]
    ends = word_ends[runs.ends - 1]
    keep_mask = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )[:-1]
        == 0
    )
    return pack(data[keep_mask], lengths_to_offsets(keep_mask)[offsets]).view(
        pa.string()
    )


def collapse_runs(
    docs: DataFrame, min_words: int = 12, text_column: str = "text"
) -> DataFrame:
    """Remove the same repeated words as ``find_runs`` from the text column, preserving all rows and other columns.

    Each word is removed with its preceding whitespace. All other bytes are preserved, including lines, paragraphs and
    indentation, so null, blank and other texts without a run are unchanged. Rows are processed independently, so
    duplicates and empty input pass through. The cost for very long texts is the same as in ``find_runs``.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")

    @F.arrow_udf("string")
    def collapse(texts: pa.Array) -> pa.Array:
        chunks = (
            _remove_repeats(texts[row_slice], min_words)
            for row_slice in slices_by_size(byte_lengths(texts), BATCH_BYTES)
        )
        return pa.concat_arrays([pa.array([], pa.string()), *chunks])

    return docs.withColumn(
        text_column,
        F.when(
            as_column(text_column).isNotNull(), collapse(text_or_empty(text_column))
        ),
    )
