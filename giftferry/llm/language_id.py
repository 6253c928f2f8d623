"""Span-level language identification for mixed-language text.

A word is a run of letters in one script, and its candidate languages are those that use that script in the training
data. Each candidate scores the word by its character n-grams. Viterbi decoding then finds the best labelling of the
whole text, with a penalty for each language switch.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftferry.functions.columns import as_column
from giftferry.llm.ragged import (
    as_lists,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    row_sums,
    slices_by_size,
    unpack,
)
from giftferry.llm.tasks import (
    Batches,
    broadcast_value,
    sum_over_partitions,
    text_or_empty,
)
from giftferry.llm.words import (
    TokenizedTexts,
    byte_lengths,
    hash_sequence,
    token_boundaries,
    split_batches,
)

UNDETERMINED = "und"
# Code point ranges per script. Letters outside these ranges are assigned to one catch-all script.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x036F),
        (0x1D00, 0x1EFF),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF), (0xFB1D, 0xFB4F)),
    "Arabic": (
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
# Script ids start at 1; 0 is reserved for non-letters.
N_SCRIPTS = len(SCRIPT_RANGES) + 2
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.01
# The model takes half a megabyte per language and is broadcast.
MAX_LANGUAGES = 256
HASH_BITS = 17
MAX_ORDER = 4
UNSEEN_PROBABILITY = 1e-7
# Cap the penalty per word and candidate, so that a single foreign name does not start a new span.
MAX_WORD_COST = 8.0
NO_CANDIDATE = -1e6
BATCH_BYTES = 2 << 20

_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables by code point: script id (0 unless a letter or mark), letter flag and lowercase mapping."""

    script: np.ndarray
    is_letter: np.ndarray
    lower: np.ndarray

    def split(self, texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
        """Split texts into UTF-32 words and return them with each word's start position in its text."""
        decoded = [
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
        offsets = lengths_to_offsets([len(text) for text in decoded])
        scripts = self.script.take(code_points)
        boundaries = token_boundaries(scripts, offsets)
        is_word = scripts[boundaries[:-1]] > 0
        words = TokenizedTexts.between(code_points, boundaries, offsets, is_word)
        return words, boundaries[:-1][is_word] - np.repeat(
            offsets[:-1], np.diff(words.offsets)
        )

    def ngrams(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each n-gram order, yield the hashed n-grams ending at each word's letters and trailing space."""
        lengths, padding = np.diff(offsets), MAX_ORDER - 1
        starts = offsets[:-1] + padding * np.arange(1, len(offsets))
        padded = np.zeros(len(code_points) + padding * len(offsets), np.uint64)
        padded[concat_ranges(starts, lengths)] = self.lower.take(code_points)
        end_positions = concat_ranges(starts, lengths + 1)
        hashes = np.zeros(len(end_positions), np.uint64)
        for order in range(MAX_ORDER):
            hashes = hash_sequence(hashes + padded.take(end_positions - order))
            yield (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)


@cache
def _build_alphabet() -> Alphabet:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    script = np.zeros(len(code_points), np.uint8)
    for script_id, script_ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in script_ranges:
            script[
                [
                    cp
                    for cp in range(first, last + 1)
                    if unicodedata.category(chr(cp))[0] in "LM"
                ]
            ] = script_id
    is_letter = np.strings.isalpha(code_points.view("U1"))
    script[is_letter & (script == 0)] = N_SCRIPTS - 1
    uppercase = np.flatnonzero(np.strings.isupper(code_points.view("U1")))
    code_points[uppercase] = [ord(chr(cp).lower()[0]) for cp in uppercase]
    return Alphabet(script, is_letter, code_points)


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashed n-gram log probabilities and script usage per language, ordered from most to least frequent language."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray
    alphabet: Alphabet

    def word_scores(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score each word per language, relative to the best one. An extra last row covers words with no candidates."""
        candidates = self.uses_script[
            :, self.alphabet.script[code_points[offsets[:-1]]]
        ]
        ngrams = list(self.alphabet.ngrams(code_points, offsets))
        ngram_offsets = offsets + np.arange(len(offsets))
        scores = np.full(candidates.shape, NO_CANDIDATE, np.float32)
        for language in np.flatnonzero(candidates.any(axis=1)):
            letter_scores = (
                sum(self.log_probabilities[language].take(hashes) for hashes in ngrams)
                / MAX_ORDER
            )
            scores[language] = row_sums(letter_scores, ngram_offsets, np.float32)
        best_scores = scores.max(axis=0, where=candidates, initial=-np.inf)
        scores = np.where(
            candidates, np.maximum(scores - best_scores, -MAX_WORD_COST), NO_CANDIDATE
        )
        return np.vstack(
            [scores, np.where(candidates.any(axis=0), NO_CANDIDATE, 0)],
            dtype=np.float32,
        )


def train_language_profiles(
    docs: DataFrame, lang_column: str = "lang", text_column: str = "text"
) -> LanguageProfiles:
    """Train language profiles from the n-gram and script counts of texts whose label is neither null nor ``und``.

    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels. With no labels, the profiles always predict ``und``.
    """
    labelled = docs.select(
        as_column(lang_column).cast("string").alias("lang"), text_or_empty(text_column)
    )
    labelled = labelled.filter(F.col("lang") != UNDETERMINED)
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{lang_column} holds more than {MAX_LANGUAGES} languages")
    alphabet = broadcast_value(docs.sparkSession, _build_alphabet())
    shape = (len(languages), N_SCRIPTS + (1 << HASH_BITS))

    def count_features(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape)
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                script_counts, ngram_counts = np.split(
                    counts[languages.index(language)], [N_SCRIPTS]
                )
                for texts in split_batches(
                    [batch.filter(pc.equal(batch["lang"], language))]
                ):
                    words, _ = alphabet.value.split(texts["text"])
                    (code_points, offsets), word_counts = (
                        unpack(words.distinct, np.uint32),
                        words.counts(),
                    )
                    script_counts += np.bincount(
                        alphabet.value.script[code_points[offsets[:-1]]],
                        word_counts,
                        N_SCRIPTS,
                    )
                    weights = np.repeat(
                        word_counts.astype(np.float64), np.diff(offsets) + 1
                    )
                    for hashes in alphabet.value.ngrams(code_points, offsets):
                        ngram_counts += np.bincount(hashes, weights, len(ngram_counts))
        return counts

    counts = sum_over_partitions(labelled, count_features, shape)
    order = np.argsort(-counts[:, :N_SCRIPTS].sum(axis=1), kind="stable")
    scripts, ngrams = (
        c / np.maximum(c.sum(axis=1, keepdims=True), 1)
        for c in np.hsplit(counts[order], [N_SCRIPTS])
    )
    log_probabilities = np.log(ngrams + UNSEEN_PROBABILITY).astype(np.float32)
    return LanguageProfiles(
        [languages[i] for i in order],
        log_probabilities,
        scripts >= MIN_SCRIPT_SHARE,
        _build_alphabet(),
    )


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's state on the highest-scoring path through its text, given ``scores[state, word]``.

    Decoding is vectorised across texts: words are ordered by position, then by descending text length.
    """
    text_ids = row_indices(offsets)
    position = np.arange(len(text_ids)) - offsets[text_ids]
    step_offsets = lengths_to_offsets(np.bincount(position))
    lattice_indices = (
        step_offsets[position]
        + np.argsort(np.argsort(-np.diff(offsets), kind="stable"))[text_ids]
    )
    by_position = np.empty(len(lattice_indices), np.int64)
    by_position[lattice_indices] = np.arange(len(lattice_indices))
    lattice = scores.take(by_position, axis=1)
    steps = list(pairwise(step_offsets.tolist()))

    # Forward pass: store each state's path score relative to the best state at that step.
    previous = np.zeros((len(scores), len(offsets)), scores.dtype)
    for start, end in steps:
        current = lattice[:, start:end]
        current += np.maximum(previous[:, : end - start], -switch_penalty)
        current -= np.maximum.reduce(current)
        previous = current

    states = lattice.argmax(axis=0)
    keeps_state = lattice >= -switch_penalty
    columns = np.arange(len(lattice_indices))
    for (prev_start, _), (start, end) in reversed(list(pairwise(steps))):
        prev_step = slice(prev_start, prev_start + end - start)
        np.copyto(
            states[prev_step],
            states[start:end],
            where=keeps_state[states[start:end], columns[prev_step]],
        )
    return states[lattice_indices]


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, switch_penalty: float
) -> pa.StructArray:
    words, starts = profiles.alphabet.split(texts)
    code_points, offsets = unpack(words.distinct, np.uint32)
    scores = profiles.word_scores(code_points, offsets).take(words.codes, axis=1)
    states = viterbi(scores, words.offsets, switch_penalty)

    boundaries = token_boundaries(states, words.offsets)
    first_idx = boundaries[:-1]
    last_idx = boundaries[1:] - 1
    span_offsets = np.searchsorted(boundaries, words.offsets)
    span_scores = row_sums(scores, boundaries)
    likelihoods = np.exp(span_scores - span_scores.max(axis=0))
    confidence = likelihoods[
        states[first_idx], np.arange(len(first_idx))
    ] / likelihoods.sum(axis=0)
    letter_counts = row_sums(
        row_sums(profiles.alphabet.is_letter[code_points], offsets)[words.codes],
        boundaries,
    )

    support = np.zeros((len(texts), len(scores)))
    np.add.at(
        support,
        (row_indices(span_offsets), states[first_idx]),
        letter_counts * confidence,
    )
    support[:, -1], total_letters = 0, row_sums(letter_counts, span_offsets)
    labels = pa.array([*profiles.languages, UNDETERMINED])
    languages = labels.take(
        np.where(total_letters > 0, support.argmax(axis=1), len(labels) - 1)
    )
    ends = starts[last_idx] + np.diff(offsets)[words.codes[last_idx]]
    spans = pa.StructArray.from_arrays(
        [starts[first_idx], ends, labels.take(states[first_idx])],
        ["start", "end", "lang"],
    )
    text_scores = np.minimum(support.max(axis=1) / np.maximum(total_letters, 1), 1)
    return pa.StructArray.from_arrays(
        [languages, text_scores, as_lists(spans, span_offsets)],
        ["lang", "score", "spans"],
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_column: str = "text",
    into: str = "language",
    switch_penalty: float = 10.0,
) -> DataFrame:
    """Add a struct column ``into`` with the main ``lang``, a ``score`` from 0 to 1 and ``spans``, without a shuffle.

    A span covers the characters ``[start, end)`` and is labelled ``und`` if no language uses its script. The score is
    the fraction of the text's letters in spans of the main language, weighted by span confidence. Ties go to the
    language with the most training text, which is also assigned, with score 0, to texts entirely in unknown scripts.
    Null texts and texts with no letters get ``und`` with score 0. Empty input gives an empty result. Very long texts
    are not truncated and take one Viterbi step per word.
    """
    broadcast_profiles = broadcast_value(docs.sparkSession, profiles)
    batch_bytes = BATCH_BYTES // (len(profiles.languages) // 16 + 1)

    @F.arrow_udf(_RESULT_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        # Batch texts by length, since Viterbi takes one step per word of the longest text in a batch.
        order = np.argsort(byte_lengths(texts), kind="stable")
        batches = (
            texts.take(order[rows])
            for rows in slices_by_size(byte_lengths(texts)[order], batch_bytes)
        )
        results = [
            _identify_batch(batch, broadcast_profiles.value, switch_penalty)
            for batch in batches
        ]
        return pa.concat_arrays(results).take(order.argsort())

    # Mark the UDF nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return docs.withColumn(
        into, identify.asNondeterministic()(text_or_empty(text_column))
    )
