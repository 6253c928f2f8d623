"""Distributed training of a maximum-entropy language model, and text scoring with it.

Texts are tokenised on ASCII whitespace, with A-Z lowercased and one end token appended; null text is treated as empty.
Every training word is a distinct target and context, and all out-of-vocabulary words share one unknown token. The
vocabulary is never collected in full: ranks of the most frequent words are broadcast, and the rest are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftferry.llm.maxent import END, TABLES, MaxEnt
from giftferry.llm.ragged import as_lists, lengths_to_offsets, pack, row_sums, unpack
from giftferry.llm.tasks import (
    Batches,
    select_id_and_text,
    broadcast_value,
    stage,
    text_or_empty,
)
from giftferry.llm.word_classes import ClassTree, Frequencies
from giftferry.llm.words import (
    count_words,
    most_common,
    vocabulary_indices,
    split_batches,
    split_words,
)
from giftferry.operators.lookups import lookup
from giftferry.operators.ranking import assign_ordinals

# Maximum number of words whose ranks are broadcast. Does not affect results.
COMMON_WORDS = 1 << 19
# Bytes of encoded text per model batch. A text that exceeds this is processed on its own.
SEQUENCE_BYTES = 1 << 18
# Entries per chunk of a learner's parameter deltas. Chunks are merged in parallel.
CHUNK_SIZE = 1 << 15

_DELTA_SCHEMA = "name string, start long, change binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and parallelism settings for a single training epoch."""

    hash_bits: int = 18
    # The follower Bloom filter grows with the corpus, at two to four cells per token, up to 2**max_follower_bits cells.
    # Beyond that, it gets less weight as it saturates. Each Python worker holds two copies, at four bytes per cell.
    max_follower_bits: int = 24
    # In each step, learners start from the same weights and train on their own partition. Their deltas are averaged.
    steps: int = 3
    learner_tokens: int = 4_000_000
    min_learners: int = 2
    max_learners: int = 4096

    def __post_init__(self):
        if (
            min(self.hash_bits, self.max_follower_bits, self.steps, self.min_learners)
            < 1
        ):
            raise ValueError(f"{self} needs positive sizes")


@dataclass(frozen=True)
class Vocabulary:
    """``words`` is a staged table of ``word``, ``count`` and ``rank``, ranked between the end and unknown tokens."""

    words: DataFrame
    frequencies: Frequencies

    @property
    def n_tokens(self) -> int:
        return int(self.frequencies.counts @ np.diff(self.frequencies.offsets))

    @property
    def n_types(self) -> int:
        return int((self.frequencies.counts > 0) @ np.diff(self.frequencies.offsets))

    @property
    def dtype(self) -> type:
        return np.int32 if self.frequencies.n_ranks < 2**31 else np.int64


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    maxent: MaxEnt


def build_vocabulary(docs: DataFrame, text_column: str = "text") -> Vocabulary:
    """Rank all words by frequency. Ties sort lexicographically, grouping words with a common prefix into one class."""
    texts = docs.select(text_or_empty(text_column))
    words = assign_ordinals(
        stage(count_words(texts)), [F.desc("count"), "word"], "rank"
    )
    histogram = sorted(words.groupBy("count").agg(F.count("*")).collect(), reverse=True)
    counts, sizes = np.array([(texts.count(), 1), *histogram, (0, 1)]).T
    return Vocabulary(words, Frequencies(counts, lengths_to_offsets(sizes)))


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Return a staged table with each row's ``doc_id`` and the packed ``ranks`` of its tokens."""
    unknown_rank = vocabulary.frequencies.n_ranks - 1
    dtype = vocabulary.dtype
    common_vocab = most_common(vocabulary.words, common_words)
    # The last rank is a placeholder for every word outside the broadcast vocabulary.
    common_ranks = np.append(common_vocab["rank"].to_numpy(), unknown_rank).astype(
        dtype
    )
    broadcast_vocab = broadcast_value(
        docs.sparkSession, (common_vocab["word"].combine_chunks(), common_ranks)
    )

    def encode_common_words(batches: Batches) -> Batches:
        vocab_words, vocab_ranks = broadcast_vocab.value
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            ranks = vocab_ranks[vocabulary_indices(vocab_words, words.distinct)][
                words.codes
            ]
            rare_positions = np.flatnonzero(ranks == unknown_rank)
            packed_ranks = pack(
                np.insert(ranks, words.offsets[1:], END),
                words.offsets + np.arange(len(words.offsets)),
            )
            rare_words = as_lists(
                words.distinct.take(words.codes[rare_positions]),
                np.searchsorted(rare_positions, words.offsets),
            )
            yield pa.record_batch(
                {"doc_id": batch["id"], "ranks": packed_ranks, "rare": rare_words}
            )

    def fill_rare_ranks(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ranks"):
            (ranks, offsets), matches = (
                unpack(batch["ranks"], dtype),
                batch["found"].flatten(),
            )
            ranks, rare_positions = ranks.copy(), np.flatnonzero(ranks == unknown_rank)
            rare_offsets = np.repeat(
                rare_positions.searchsorted(offsets[:-1]),
                batch["found"].value_lengths().fill_null(0),
            )
            ranks[rare_positions[rare_offsets + matches.field("gap").to_numpy()]] = (
                matches.field("rank").to_numpy()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ranks": pack(ranks, offsets)}
            )

    texts = select_id_and_text(docs, id_column, text_column)
    partially_encoded = texts.mapInArrow(
        encode_common_words, "doc_id long, ranks binary, rare array<binary>"
    )
    partially_encoded = stage(
        partially_encoded.withColumn("row", F.monotonically_increasing_id())
    )
    broadcast_vocab.destroy()
    rare_matches = lookup(
        partially_encoded.selectExpr("row", "posexplode(rare) AS (gap, word)"),
        vocabulary.words,
        "word",
        "inner",
    )
    matches_by_row = rare_matches.groupBy("row").agg(
        F.collect_list(F.struct("gap", "rank")).alias("found")
    )
    return stage(
        partially_encoded.drop("rare")
        .join(matches_by_row, "row", "left")
        .mapInArrow(fill_rare_ranks, "doc_id long, ranks binary")
    )


def _serialize_delta(name: str, start: int, delta: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "name": [name],
            "start": [start],
            "change": [delta.astype(TABLES[name]).tobytes()],
        }
    )


def _read_deltas(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, np.ndarray]]:
    for batch in batches:
        for name, start, delta in zip(
            batch["name"].to_pylist(), batch["start"].to_pylist(), batch["change"]
        ):
            yield name, start, np.frombuffer(delta.as_py(), TABLES[name])


def _merge_deltas(batches: Batches) -> Batches:
    """Merge the learners' deltas into one per chunk, using bitwise OR for the follower filter and a sum otherwise."""
    merged = {}
    for name, start, delta in _read_deltas(batches):
        if name == "followers":
            merged[name, start] = merged.get((name, start), 0) | delta
        else:
            merged[name, start] = merged.get((name, start), 0) + delta.astype(
                np.float64
            )
    return (_serialize_delta(*chunk_key, delta) for chunk_key, delta in merged.items())


def _train_step(
    sequences: DataFrame, maxent: MaxEnt, dtype: type, n_learners: int, seed: int
) -> None:
    """Train one learner on each of ``n_learners`` partitions, in hash order, and update ``maxent`` in place."""
    broadcast_model = broadcast_value(sequences.sparkSession, maxent)

    def train_partition(batches: Batches) -> Batches:
        local_model = broadcast_model.value.copy()
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        local_model.learn(
            (
                unpack(batch["ranks"], dtype)[0]
                for batch in split_batches(batches, "ranks", SEQUENCE_BYTES)
            ),
            rng,
        )
        for name in TABLES:
            # Bloom filter bits are never cleared, so subtracting the original filter gives the newly set bits.
            delta = getattr(local_model, name).reshape(-1)
            delta -= getattr(broadcast_model.value, name).reshape(-1)
            chunks = (
                (start, delta[start : start + CHUNK_SIZE])
                for start in range(0, len(delta), CHUNK_SIZE)
            )
            yield from (
                _serialize_delta(name, start, chunk)
                for start, chunk in chunks
                if chunk.any()
            )

    partitioned = sequences.repartitionById(
        n_learners, F.pmod(F.hash("order"), F.lit(n_learners))
    ).sortWithinPartitions("order")
    merged = stage(
        partitioned.mapInArrow(train_partition, _DELTA_SCHEMA)
        .repartition("name", "start")
        .mapInArrow(_merge_deltas, _DELTA_SCHEMA)
    )
    broadcast_model.destroy()
    for name, start, packed in merged.toLocalIterator():
        chunk, delta = getattr(maxent, name).reshape(-1)[
            start : start + CHUNK_SIZE
        ], np.frombuffer(packed, TABLES[name])
        chunk += delta if name == "followers" else delta / n_learners


def train_on_encoded(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train on every token of the ``encoded`` texts that the ``vocabulary`` was built from."""
    sequences = encoded.select(F.xxhash64("doc_id", "ranks").alias("order"), "ranks")
    n_learners = math.ceil(vocabulary.n_tokens / (config.steps * config.learner_tokens))
    n_learners = min(max(n_learners, config.min_learners), config.max_learners)
    follower_bits = min(vocabulary.n_tokens.bit_length() + 1, config.max_follower_bits)
    maxent = MaxEnt.untrained(
        ClassTree.of(vocabulary.frequencies), config.hash_bits, follower_bits
    )
    for step in range(config.steps):
        step_sequences = sequences.filter(F.pmod("order", F.lit(config.steps)) == step)
        _train_step(step_sequences, maxent, vocabulary.dtype, n_learners, step)
    return LanguageModel(vocabulary, maxent)


def score_encoded(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts already encoded with the model's vocabulary, without a shuffle. See ``score_texts``."""
    frequencies = model.vocabulary.frequencies
    dtype = model.vocabulary.dtype
    broadcast_model = broadcast_value(encoded.sparkSession, model.maxent)
    smoothed_total = model.vocabulary.n_tokens + model.vocabulary.n_types

    def score_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ranks", SEQUENCE_BYTES):
            ranks, offsets = unpack(batch["ranks"], dtype)
            counts = frequencies.count_of(ranks)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": row_sums(counts > 0, offsets, np.int64),
                    "base_score": row_sums(
                        np.log10((counts + 1) / (smoothed_total + 1)), offsets
                    ),
                    "score": row_sums(
                        broadcast_model.value.log10_probabilities(ranks), offsets
                    ),
                }
            )

    scored = encoded.mapInArrow(
        score_partition,
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


def train_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Build a vocabulary and train on every token. IDs only randomise the row order and may be null or duplicated.

    Empty input gives an empty vocabulary and a model that assigns equal probability to the end and unknown tokens.
    """
    vocabulary = build_vocabulary(docs, text_column)
    return train_on_encoded(
        encode_texts(docs, vocabulary, id_column, text_column), vocabulary, config
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Return each row's ID, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is that of a unigram baseline with
    add-one smoothing. ``n_known`` counts tokens seen in training. Null or empty text is scored as just the end token.
    Rows with null or duplicate IDs are scored separately, and empty input gives empty output. Each text, however long,
    is scored by a single task, using about 100 bytes of memory per word.
    """
    encoded = encode_texts(docs, model.vocabulary, id_column, text_column, common_words)
    return score_encoded(encoded, model).withColumnRenamed("doc_id", id_column)
