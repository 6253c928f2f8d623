"""Detect benchmark contamination in a training corpus using a positional inverted index.

The index is partitioned by document: each *segment* holds the postings for a few megabytes of text. Building it
requires no shuffle, posting lists fit in one task even for frequent terms, and the index can be reused for any number
of benchmarks without rescanning the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text has no words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftferry.functions.columns import as_column, union_all
from giftferry.llm.ragged import (
    as_lists,
    lengths_to_offsets,
    pack,
    concat_ranges,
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
from giftferry.llm.words import split_batches, split_words

SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
# Limit on candidates (postings of each phrase's rarest term) checked per search batch.
MAX_CANDIDATES = 1 << 20

_SEGMENT_SCHEMA = "ids array<long>, n_words array<long>, terms binary, term_lengths binary, list_lengths binary, positions binary"


def build_index(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    path: str | None = None,
) -> DataFrame:
    """Build an inverted index of all words and write its segments to ``path`` or the scratch directory.

    Word positions are numbered consecutively across a segment's documents. ``positions`` stores them grouped by term.
    """

    def build_segments(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = split_words(batch["text"], SEPARATORS)
            batch_offsets = np.array([0, len(batch)])
            terms, term_offsets = unpack(words.distinct)
            postings = np.sort(
                words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
            )
            int_columns = {
                "term_lengths": np.diff(term_offsets),
                "list_lengths": words.counts(),
                "positions": postings,
            }
            yield pa.record_batch(
                {
                    "ids": as_lists(batch["id"], batch_offsets),
                    "n_words": as_lists(np.diff(words.offsets), batch_offsets),
                    "terms": [terms.tobytes()],
                    **{
                        name: [values.astype(np.uint32).tobytes()]
                        for name, values in int_columns.items()
                    },
                }
            )

    segments = select_id_and_text(docs, id_column, text_column).mapInArrow(
        build_segments, _SEGMENT_SCHEMA
    )
    return stage(
        segments.withColumn("segment", F.monotonically_increasing_id()),
        path,
        large_rows=True,
    )


@dataclass(frozen=True)
class _QueryWindows:
    """Sliding-window phrase queries: window ``w`` of item ``items[w]`` is ``terms[codes[starts[w]:][:widths[w]]]``."""

    item_ids: pa.Array
    terms: pa.Array
    codes: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, benchmark: pa.Table, window: int) -> _QueryWindows:
        words = split_words(benchmark["text"], SEPARATORS)
        lengths = np.diff(words.offsets)
        counts = np.maximum(lengths - window + 1, np.minimum(lengths, 1))
        items = np.repeat(np.arange(len(counts)), counts)
        starts = concat_ranges(words.offsets[:-1], counts)
        item_ids = benchmark["item_id"].combine_chunks()
        return cls(
            item_ids,
            words.distinct,
            words.codes,
            items,
            starts,
            np.minimum(lengths, window)[items],
        )


class _Segment:
    """A searchable segment, deserialized from one row of the index."""

    def __init__(self, row: pa.RecordBatch):
        self.terms = pack(
            unpack(row["terms"])[0],
            lengths_to_offsets(unpack(row["term_lengths"], np.uint32)[0]),
        )
        self.text_offsets = lengths_to_offsets(row["n_words"].flatten().to_numpy())
        self._lengths = unpack(row["list_lengths"], np.uint32)[0].astype(np.int64)
        self._offsets = lengths_to_offsets(self._lengths)
        self._positions = unpack(row["positions"], np.uint32)[0].astype(np.int64)
        # Flatten the posting lists into one sorted array. Terms are spaced far enough apart that a probe never
        # matches the next term's list or the end sentinel.
        bases = np.arange(len(self.terms) + 1) << 33
        self._postings = np.append(
            np.repeat(bases[:-1], self._lengths) + self._positions, bases[-1]
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return self.text_offsets.searchsorted(positions, "right") - 1

    def _distance(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the distance to each term's first occurrence at or after its position; very large if there is none."""
        probes = (terms << 33) + positions
        return self._postings[self._postings.searchsorted(probes)] - probes

    def occurrences(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield batches of matches for equal-length ``phrases``, as arrays with rows ``phrase, start, end, gap size``.

        Candidates are the postings of a phrase's rarest term. They are intersected with the other terms' posting
        lists, rarest first, each shifted by the term's offset in the phrase.
        """
        width = phrases.shape[1]
        term_order = np.argsort(self._lengths[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), term_order[:, 0]]
        for chunk in slices_by_size(
            self._lengths[rarest_terms] * (slop + 1), MAX_CANDIDATES
        ):
            lengths = self._lengths[rarest_terms[chunk]]
            phrase = np.repeat(np.arange(chunk.start, chunk.stop), lengths)
            start = (
                self._positions[
                    concat_ranges(self._offsets[rarest_terms[chunk]], lengths)
                ]
                - term_order[phrase, 0]
            )
            for offsets in term_order.T[1:]:
                offset = offsets[phrase]
                within_slop = (
                    self._distance(phrases[phrase, offset], start + offset - slop)
                    <= 2 * slop
                )
                phrase, start = phrase[within_slop], start[within_slop]

            # Gaps before the rarest term shift the start earlier. From each possible start, match terms greedily.
            phrase, start = (
                np.repeat(phrase, slop + 1),
                (start[:, None] - np.arange(slop + 1)).ravel(),
            )
            is_start = self._distance(phrases[phrase, 0], start) == 0
            phrase, start, gap_size = (
                phrase[is_start],
                start[is_start],
                np.zeros(np.count_nonzero(is_start), np.int64),
            )
            for offset in range(1, width):
                gap_size += self._distance(
                    phrases[phrase, offset], start + offset + gap_size
                )
                phrase, start, gap_size = (
                    values[gap_size <= slop] for values in (phrase, start, gap_size)
                )
            end = start + width + gap_size
            yield np.stack([phrase, start, end, gap_size])[
                :, self.text_at(start) == self.text_at(end - 1)
            ]


def _merge_overlapping_spans(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge overlapping spans with the same key and return an array with rows ``key, start, end``."""
    order = np.lexsort((starts, keys))
    starts = (keys << 32 | starts)[order]
    ends = np.maximum.accumulate((keys << 32 | ends)[order])
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return np.stack([starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF])


def _find_segment_matches(
    row: pa.RecordBatch, windows: _QueryWindows, slop: int
) -> pa.RecordBatch:
    segment = _Segment(row)
    terms = (
        pc.index_in(windows.terms, segment.terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)[windows.codes]
    )
    missing_cumsum = lengths_to_offsets(terms < 0)
    has_all_terms = (
        missing_cumsum[windows.starts + windows.widths]
        == missing_cumsum[windows.starts]
    )

    spans = [np.zeros((3, 0), np.int64)]
    for width in np.unique(windows.widths[has_all_terms]):
        window_ids = np.flatnonzero(has_all_terms & (windows.widths == width))
        phrases = terms[windows.starts[window_ids, None] + np.arange(width)]
        for phrase, starts, ends, gap_size in segment.occurrences(phrases, slop):
            spans.append(
                _merge_overlapping_spans(
                    windows.items[window_ids[phrase]] * 2 + (gap_size == 0),
                    starts,
                    ends,
                )
            )
    keys, starts, ends = _merge_overlapping_spans(*np.hstack(spans))
    doc_indices = segment.text_at(starts)
    return pa.record_batch(
        {
            "segment": np.full(len(doc_indices), row["segment"][0].as_py()),
            "ordinal": doc_indices,
            "id": row["ids"].flatten().take(doc_indices),
            "item_id": windows.item_ids.take(keys // 2),
            "start": starts - segment.text_offsets[doc_indices],
            "end": ends - segment.text_offsets[doc_indices],
            "exact": keys % 2 == 1,
        }
    )


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    item_column: str = "item_id",
    text_column: str = "text",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return benchmark matches as ``doc_id``, ``item_id`` (a string), the word span ``[start, end)`` and ``exact``.

    A match is any ``window`` consecutive words of an item, or a shorter non-empty item in full. It is either exact or
    a proximity match: the same words in order with at most ``slop`` intervening words. Overlapping matches of the same
    item and match type are merged. ``segment`` and ``ordinal`` distinguish documents with null or duplicate ids.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one index scan per block. Null or empty items
    produce no matches, nor does an empty index or benchmark. Long items cost one search per window.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be positive and slop must not be negative")
    items = benchmark.select(
        as_column(item_column).cast("string").alias("item_id"),
        text_or_empty(text_column),
    )
    items = items.filter("text <> ''").distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)

    def search_block(block: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()
        windows_bc = broadcast_value(
            index.sparkSession, _QueryWindows.of(block_items, window)
        )

        def search_segments(batches: Batches) -> Batches:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield _find_segment_matches(
                        batch.slice(row_index, 1), windows_bc.value, slop
                    )

        schema = "segment long, ordinal long, id long, item_id string, start long, end long, exact boolean"
        matches = stage(index.mapInArrow(search_segments, schema))
        windows_bc.destroy()
        return matches

    return union_all(map(search_block, range(n_blocks))).withColumnRenamed(
        "id", "doc_id"
    )


def compute_contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match) and sorted ``item_ids`` per indexed row.

    Rows with null or duplicate ids are reported separately. Items with a null id count toward ``n_hit`` but are
    omitted from ``item_ids``.
    """
    coverage_expr = (
        "aggregate(sort_array(collect_set(struct(start, end))), struct(0L AS words, 0L AS reached), (sum, span) -> "
        "struct(sum.words + greatest(span.end - greatest(span.start, sum.reached), 0) AS words, "
        "greatest(span.end, sum.reached) AS reached)).words"
    )
    hits = matches.groupBy("segment", "ordinal").agg(
        F.expr(coverage_expr).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    docs = index.select(
        "segment", F.posexplode(F.arrays_zip("ids", "n_words")).alias("ordinal", "text")
    )
    return docs.join(hits, ["segment", "ordinal"], "left").selectExpr(
        "text.ids AS doc_id",
        "text.n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
    )
