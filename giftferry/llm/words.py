"""Vectorized word tokenization for batches of texts, and corpus-level word counts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftferry.llm.ragged import pack, slices_by_size, unpack
from giftferry.llm.tasks import Batches

# Maximum bytes of text that a task processes per batch. A longer text gets its own batch.
BATCH_BYTES = 4 << 20
# A task aggregates and flushes its buffered word counts once they reach this many entries.
MAX_BUFFERED_WORDS = 1 << 20
# Longer words are never broadcast, so limiting the number of words also bounds the broadcast size.
MAX_COMMON_WORD_BYTES = 48

WHITE_SPACE = b" \t\n\v\f\r"
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch: text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between(
        cls,
        symbols: np.ndarray,
        bounds: np.ndarray,
        text_offsets: np.ndarray,
        mask: np.ndarray,
    ) -> TokenizedTexts:
        """Encode the spans between ``bounds`` selected by ``mask``. ``bounds`` must include every text boundary."""
        encoded = pack(symbols, bounds).filter(mask).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(bounds[:-1][mask], text_offsets),
        )

    def counts(self) -> np.ndarray:
        return np.bincount(self.codes, minlength=len(self.distinct))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word after ASCII lowercasing."""
        lowercased = map(bytes.lower, self.distinct.to_numpy(zero_copy_only=False))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(self.distinct)
        )


def vocabulary_indices(vocabulary: pa.Array, distinct_words: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if missing. The hash table is built on the smaller side."""
    codes = pc.index_in(vocabulary, distinct_words).fill_null(-1).to_numpy()
    indices = np.full(len(distinct_words), -1, np.int32)
    indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
    return indices


def bytes_isin(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a mask of the bytes in ``data`` that occur in ``byte_set``."""
    return np.frombuffer(
        bytearray(data).translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def token_boundaries(char_classes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the positions where a text starts or ends, or the character class changes."""
    is_boundary = np.ones(len(char_classes) + 1, bool)
    np.not_equal(char_classes[1:], char_classes[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> TokenizedTexts:
    """Split texts on the ASCII ``separators``, lowercasing A-Z if ``lower`` is set. A null text has no words."""
    data, offsets = unpack(texts)
    if lower:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    is_separator = bytes_isin(data, separators)
    bounds = token_boundaries(is_separator, offsets)
    return TokenizedTexts.between(data, bounds, offsets, ~is_separator[bounds[:-1]])


def hash_sequence(*parts: np.ndarray, seed: int = 0, bits: int = 64) -> np.ndarray:
    """Hash each sequence ``parts[0][i], parts[1][i], ...`` to ``bits`` bits. The arrays must have equal length."""
    hashes = np.full(len(parts[0]), seed + 1, np.uint64) * _GOLDEN_RATIO
    for part in parts:
        hashes ^= hashes >> np.uint64(29)
        hashes += part.astype(np.uint64, copy=False)
        hashes *= _GOLDEN_RATIO
    return hashes >> np.uint64(64 - bits)


def byte_lengths(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy()


def split_batches(
    batches: Batches, column: str = "text", limit: int = BATCH_BYTES
) -> Batches:
    """Split batches so each holds at most ``limit`` bytes of ``column``. An oversized row gets its own batch."""
    for batch in batches:
        for rows in slices_by_size(byte_lengths(batch[column]), limit):
            yield batch[rows]
        # Otherwise Arrow's pool retains freed memory for the worker's lifetime, and NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()


def count_words(
    texts: DataFrame, tokenize: Callable[[pa.Array], TokenizedTexts] = split_words
) -> DataFrame:
    """Return one row per distinct ``word`` (binary) in the ``text`` column, with its ``count``.

    Counts are pre-aggregated map-side, so even the most frequent word shuffles only about one row per task.
    """

    def merge_counts(buffered: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(buffered)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return pa.table({"word": sums["word"], "count": sums["count_sum"]}).to_batches()

    def count_partition(batches: Batches) -> Batches:
        buffered = []
        for batch in split_batches(batches):
            words = tokenize(batch["text"])
            buffered.append(
                pa.record_batch({"word": words.distinct, "count": words.counts()})
            )
            if sum(map(len, buffered)) >= MAX_BUFFERED_WORDS:
                yield from merge_counts(buffered)
                buffered = []
        if buffered:
            yield from merge_counts(buffered)

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word binary, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def most_common(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` short words from a staged word count table, most frequent first, keeping all columns.

    Tied words are included or excluded together, so the result is independent of partitioning. The cutoff comes from
    a histogram of word counts, which has at most sqrt(2N) rows for a corpus of N tokens.
    """
    short_words = counts.filter(F.length("word") <= MAX_COMMON_WORD_BYTES)
    cutoff, total_words = 0, 0
    for count, n_words in sorted(
        short_words.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        total_words += n_words
        if total_words > limit:
            cutoff = count
            break
    top_words = short_words.filter(F.col("count") > cutoff).toArrow()
    return top_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).combine_chunks()
