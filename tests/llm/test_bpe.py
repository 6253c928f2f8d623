import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from giftferry.llm import bpe
from giftferry.llm.queries import bpe_round_trip
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_same_rows, make_df, read_rows, sample_dir, values

FRAGMENTS = [
    *" \n\t\r'.,|<>sa1é日🎓\x1c\x85  　\U00031350",
    "  ",
    "\n\n",
    "'ll",
    "<|endoftext|>",
    "The",
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


def encode_unsplit(tokenizer, text):
    return tuple(tokenizer.encode(text or "", add_special_tokens=False).ids)


@settings(max_examples=500, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    words = bpe.make_word_splitter(tokenizer)(pa.array(texts))
    encoded = [
        encode_unsplit(tokenizer, word.decode()) for word in words.distinct.to_pylist()
    ]
    for text, codes in zip(texts, np.split(words.codes, words.offsets[1:-1])):
        assert sum((encoded[code] for code in codes), ()) == encode_unsplit(
            tokenizer, text
        )


@pytest.mark.parametrize("common_words", [0, 20, bpe.COMMON_WORDS])
def test_edge_case_rows_match_tokenizer_and_round_trip(spark, tokenizer, common_words):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a  <|endoftext|>\n\nb\n\n",
        "x" * 50_000,
        random_text(rng, 40_000, vocabulary=30_000),
    ]
    rows = [
        *enumerate(texts),
        (4, "one"),
        (4, "the same id"),
        (None, "no id"),
        (None, "no id"),
    ]
    encoded = bpe.encode(documents(spark, rows), tokenizer, common_words=common_words)

    assert_same_rows(
        [(i, tuple(ids)) for i, ids in encoded.collect()],
        [(i, encode_unsplit(tokenizer, t)) for i, t in rows],
    )
    assert_same_rows(
        bpe.decode(encoded, tokenizer).collect(), [(i, text or "") for i, text in rows]
    )


def test_word_table_has_one_row_per_word(spark, tokenizer):
    table = bpe.build_word_table(
        make_df(spark, "text string", [("a dog, a dog",), ("a dog",)]), tokenizer
    )
    assert values(table, "word", "count") == [
        (b" a", 1),
        (b" dog", 3),
        (b",", 1),
        (b"a", 2),
    ]


def test_decoding_arbitrary_ids_matches_tokenizer_without_shuffle(spark, tokenizer):
    rng = random.Random(2)
    token_id_lists = [[rng.randrange(300) for _ in range(20)] for _ in range(50)] + [
        list(range(50_257)),
        [],
        [60_000, 32],
    ]
    rows = [
        *((n, "kept", ids) for n, ids in enumerate(token_id_lists)),
        (-1, "kept", None),
        (-2, None, [None, 32]),
    ]
    decoded = bpe.decode(
        make_df(spark, "row int, piece string, token_ids array<int>", rows), tokenizer
    )

    expected = [
        (n, "kept", tokenizer.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(token_id_lists)
    ]
    assert_same_rows(decoded.collect(), [*expected, (-1, "kept", ""), (-2, None, "A")])
    assert (
        "Exchange hashpartitioning"
        not in decoded._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_table(spark, tokenizer):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_sample_corpus(spark, tokenizer):
    folder, expected = sample_dir("sf0.001"), []
    for doc in read_rows(folder / "documents.parquet"):
        ids = encode_unsplit(tokenizer, doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(bpe_round_trip(spark, str(folder)).collect(), expected)
