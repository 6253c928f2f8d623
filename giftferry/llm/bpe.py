"""Byte-level BPE using a lookup table of distinct words, so merges are computed only once per word.

Token ids are joined back in two parts. The most frequent words are broadcast to avoid skew on hot keys such as "the".
The remaining words use a shuffle join and are reassembled by document and position.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from giftferry.functions.columns import as_column
from giftferry.llm.ragged import (
    as_lists,
    lengths_to_offsets,
    pack,
    concat_ranges,
    unpack,
)
from giftferry.llm.tasks import (
    Batches,
    select_id_and_text,
    broadcast_value,
    stage,
    unique_column_name,
)
from giftferry.llm.words import (
    TokenizedTexts,
    bytes_isin,
    count_words,
    most_common,
    vocabulary_indices,
    split_batches,
)
from giftferry.operators.lookups import lookup

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
COMMON_WORDS = 1 << 19
# A common word's rank is encoded as a varint of at most three 7-bit groups.
MAX_COMMON_WORDS = (1 << 21) - 1
# The vocabulary is broadcast, so larger files are rejected.
MAX_VOCABULARY_BYTES = 64 << 20


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load the tokenizer at ``path`` (default: the one in ``$TOKENIZER_DIR``) with truncation and padding disabled.

    Raises ``ValueError`` unless it is a plain byte-level BPE tokenizer, which can encode each word independently.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        (config["model"]["type"], config["model"].get("dropout"), config["normalizer"])
        != ("BPE", None, None)
        or [pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")]
        != ["ByteLevel", True, False]
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        or any(
            character.isspace()
            for token in config["added_tokens"]
            for character in token["content"]
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return tokenizer


def _split_at_token_boundaries(
    texts: pa.Array, special_tokens: list[bytes]
) -> TokenizedTexts:
    """Split texts losslessly, only at token boundaries that hold regardless of the tokenizer's Unicode version.

    Splits occur before a space or newline followed by a visible character, and between an ASCII letter and ASCII
    punctuation. Potential special tokens are never split or separated from their preceding whitespace.
    """
    # In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
    ambiguous_lead_bytes = b"\xc2\xe1\xe2\xe3" + b"".join(
        token[:1] for token in special_tokens
    )
    visible = bytes([*range(0x21, 0x7F), *range(0xC2, 0xF5)]).translate(
        None, ambiguous_lead_bytes
    )
    punctuation = string.punctuation.encode().translate(None, b"".join(special_tokens))

    data, offsets = unpack(texts)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    split_mask = is_text_boundary.copy()
    split_mask[:-2] |= (
        bytes_isin(data[:-1], b" \n")
        & bytes_isin(data[1:], visible)
        & ~is_text_boundary[1:-1]
    )
    split_mask[1:-1] |= bytes_isin(
        data[:-1], string.ascii_letters.encode()
    ) & bytes_isin(data[1:], punctuation)
    split_offsets = np.flatnonzero(split_mask)
    return TokenizedTexts.between(
        data, split_offsets, offsets, np.ones(len(split_offsets) - 1, bool)
    )


def make_word_splitter(tokenizer: Tokenizer) -> Callable[[pa.Array], TokenizedTexts]:
    """Return a function that splits texts into words whose concatenated encodings equal the full text's encoding."""
    special_tokens = [
        token.content.encode()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return partial(_split_at_token_boundaries, special_tokens=special_tokens)


def build_word_table(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per distinct ``word`` in the ``text`` column, with its ``count`` and token ``ids``."""
    tokenizer_bc = broadcast_value(texts.sparkSession, tokenizer)

    def encode_words(batches: Batches) -> Batches:
        for batch in split_batches(batches, "word", 1 << 16):
            words = [
                word.decode(errors="replace")
                for word in batch["word"].to_numpy(zero_copy_only=False)
            ]
            encoding = tokenizer_bc.value.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            yield batch.append_column(
                "ids", as_lists(np.array(encoding.ids, np.int32), offsets)
            )

    counts = count_words(texts, make_word_splitter(tokenizer))
    return counts.mapInArrow(encode_words, "word binary, count long, ids array<int>")


def _pack_ranks(ranks: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode each text's ranks as varints of one to three bytes, with the high bit marking the last byte."""
    widths = 1 + (ranks >= 1 << 7).astype(np.int8) + (ranks >= 1 << 14)
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    data[byte_offsets[1:] - 1] = ranks & 0x7F | 0x80
    for byte_index in (1, 2):
        multibyte_indices = np.flatnonzero(widths > byte_index)
        data[byte_offsets[multibyte_indices + 1] - 1 - byte_index] = (
            ranks[multibyte_indices] >> 7 * byte_index & 0x7F
        )
    return pack(data, byte_offsets[offsets])


def _unpack_ranks(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack(column)
    end_positions = np.flatnonzero(data >= 0x80)
    ranks = (data[end_positions] & 0x7F).astype(np.int32)
    widths = np.diff(end_positions, prepend=-1)
    for byte_index in (1, 2):
        multibyte_indices = np.flatnonzero(widths > byte_index)
        ranks[multibyte_indices] |= (
            data[end_positions[multibyte_indices] - byte_index].astype(np.int32)
            << 7 * byte_index
        )
    return ranks, np.searchsorted(end_positions, offsets)


def _encode_word_ranks(
    texts: DataFrame, tokenizer: Tokenizer, common_words_bc: Broadcast[pa.Array]
) -> DataFrame:
    """Return each ``doc`` with its word frequency ``ranks`` (0 if not a common word) and the unranked ``rare`` words.

    Ranks are half the size of compressed text, which reduces the shuffle when joining with the rare words' token ids.
    """
    splitter = make_word_splitter(tokenizer)

    def rank_words(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = splitter(batch["text"])
            ranks = (vocabulary_indices(common_words_bc.value, words.distinct) + 1)[
                words.codes
            ]
            rare_indices = np.flatnonzero(ranks == 0)
            rare = as_lists(
                words.distinct.take(words.codes[rare_indices]),
                np.searchsorted(rare_indices, words.offsets),
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "ranks": _pack_ranks(ranks, words.offsets),
                    "rare": rare,
                }
            )

    keyed_df = texts.select(
        F.struct("id", F.xxhash64("text").alias("text_hash")).alias("doc"), "text"
    )
    return keyed_df.mapInArrow(
        rank_words,
        "doc struct<id: long, text_hash: long>, ranks binary, rare array<binary>",
    )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Return each row's id and ``token_ids``, equivalent to tokenizing the full text without adding special tokens.

    Null or empty text produces no tokens. Rows with null or duplicate ids are encoded independently. ``common_words``
    limits how much of the word table is broadcast and does not affect the result. Empty input returns an empty result.
    Long documents are not chunked, so memory use is proportional to document length.
    """
    if not 0 <= common_words <= MAX_COMMON_WORDS:
        raise ValueError(f"common_words must be between 0 and {MAX_COMMON_WORDS}")
    spark = docs.sparkSession
    texts = select_id_and_text(docs, id_column, text_column)
    word_table = stage(build_word_table(texts, tokenizer))
    top_words = most_common(word_table, common_words)
    common_ids_bc = broadcast_value(spark, top_words["ids"].combine_chunks())
    ranked_df = _encode_word_ranks(
        texts, tokenizer, broadcast_value(spark, top_words["word"].combine_chunks())
    )

    rare_words = ranked_df.select("doc", F.posexplode("rare").alias("position", "word"))
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"].alias(
        "rare_ids"
    )
    rare_ids = stage(
        lookup(rare_words, word_table.drop("count"), "word", "inner")
        .groupBy("doc")
        .agg(ordered_ids)
    )

    def assemble_token_ids(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ranks", 1 << 20):
            ranks, offsets = _unpack_ranks(batch["ranks"])
            rare_encodings = batch["rare_ids"].flatten()
            encodings = pa.concat_arrays(
                [common_ids_bc.value, rare_encodings.cast(common_ids_bc.value.type)]
            )
            indices = ranks - 1
            indices[ranks == 0] = np.arange(len(common_ids_bc.value), len(encodings))
            lengths = encodings.value_lengths().to_numpy()[indices]
            ids = encodings.values.to_numpy()[
                concat_ranges(encodings.offsets.to_numpy()[indices], lengths)
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "token_ids": as_lists(ids, lengths_to_offsets(lengths)[offsets]),
                }
            )

    # Use a sort-merge join: a broadcast join would run both Python steps in one task, doubling workers per executor.
    joined_df = lookup(ranked_df.drop("rare"), rare_ids.hint("merge"), "doc").select(
        "doc.id", "ranks", "rare_ids"
    )
    return joined_df.mapInArrow(
        assemble_token_ids, "id long, token_ids array<int>"
    ).toDF(id_column, "token_ids")


def build_piece_table(spark: SparkSession, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per ``token_id`` from 0 to the maximum, with its ``piece`` bytes (empty for unused ids)."""
    # Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest, in order, to U+0100 onward.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(0x100)) - set(printable))
    char_to_byte = {chr(b): b for b in printable} | {
        chr(0x100 + n): b for n, b in enumerate(unprintable)
    }

    vocabulary = tokenizer.get_vocab()
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        pieces[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    return spark.createDataFrame(
        pa.table({"token_id": np.arange(len(pieces), dtype=np.int32), "piece": pieces})
    )


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_column: str = "token_ids",
    into: str = "text",
) -> DataFrame:
    """Replace token ids with the decoded text, including special tokens, and preserve all other columns.

    Null or empty arrays decode to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes are
    replaced with U+FFFD.

    Uses a map-side join: every task receives the pieces as an array sorted by token id and looks up each id by index.
    Exploding to one row per token would cost four times as much and require a shuffle to regroup.
    """
    pieces_expr = (
        "sort_array(collect_list(struct(token_id, string(piece) AS piece))).piece"
    )
    temp_column = unique_column_name(df, "pieces")
    with_pieces = df.withColumn(
        temp_column,
        build_piece_table(df.sparkSession, tokenizer).selectExpr(pieces_expr).scalar(),
    )
    text = F.array_join(
        F.transform(
            as_column(ids_column), lambda token_id: F.get(temp_column, token_id)
        ),
        "",
    )
    decoded_df = with_pieces.withColumn(
        temp_column, F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )
    return decoded_df.drop(ids_column, into).withColumnRenamed(temp_column, into)
