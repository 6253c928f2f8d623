import math
import random
from collections import Counter
from functools import cache
from itertools import pairwise, product

import numpy as np
import pytest

from giftferry.llm import language_id
from giftferry.llm.language_id import (
    MAX_LANGUAGES,
    identify_languages,
    train_language_profiles,
    viterbi,
)
from giftferry.llm.queries import predicted_languages
from giftferry.llm.ragged import lengths_to_offsets
from giftferry.llm.words import hash_sequence
from tests.llm.support import documents
from tests.support import make_df, read_rows, sample_dir

ENGLISH = (
    "the weather is nice and the children are playing with their friends in the garden"
)
GERMAN = "das wetter ist schön und die kinder spielen mit ihren freunden im garten"
RUSSIAN = "погода хорошая и дети играют со своими друзьями"


def make_labelled_df(spark, rows):
    return make_df(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def identify(spark):
    rows = [
        ("en", ENGLISH),
        ("en", ENGLISH),
        ("de", GERMAN),
        ("ru", RUSSIAN),
        ("de", None),
        (None, "καλημέρα"),
    ]
    profiles = train_language_profiles(make_labelled_df(spark, rows))

    def identify_texts(*texts):
        docs = documents(spark, enumerate(texts))
        identified_df = identify_languages(docs, profiles)
        assert identified_df.columns == [*docs.columns, "language"]
        return [row.language for row in sorted(identified_df.collect())]

    return identify_texts


def test_viterbi_finds_optimal_path_for_each_text():
    rng = np.random.default_rng(9)
    offsets = lengths_to_offsets(rng.integers(0, 7, 60))
    scores = -rng.random((3, offsets[-1])) * 4
    states = viterbi(scores, offsets, 1.5)
    for start, end in pairwise(offsets):
        paths = np.array(list(product(range(3), repeat=end - start)), int)
        totals = scores[paths, np.arange(start, end)].sum(axis=1) - 1.5 * (
            paths[:, 1:] != paths[:, :-1]
        ).sum(axis=1)
        assert states[start:end].tolist() == paths[totals.argmax()].tolist()


def test_mixed_language_text_is_segmented_into_spans(identify):
    text = f"🎓 {ENGLISH.upper()}! {GERMAN}, {RUSSIAN} 123 καλημέρα {ENGLISH}."
    (result,) = identify(text)
    assert [(text[span.start : span.end], span.lang) for span in result.spans] == [
        (ENGLISH.upper(), "en"),
        (GERMAN, "de"),
        (RUSSIAN, "ru"),
        ("καλημέρα", "und"),
        (ENGLISH, "en"),
    ]
    assert result.lang == "en" and 0.5 < result.score < 0.6


def test_spans_are_optimal_under_reference_ngram_model(identify):
    def hash_ngram(ngram):
        state = np.zeros(1, np.uint64)
        for letter in reversed(ngram):
            state = hash_sequence(state + np.uint64(ord(letter)))
        return int(state[0]) >> 64 - language_id.HASH_BITS

    @cache
    def ngrams(text):
        padded = [f"\0\0\0{word}\0" for word in text.split()]
        return [
            hash_ngram(word[end - n : end])
            for word in padded
            for end in range(4, len(word) + 1)
            for n in (1, 2, 3, 4)
        ]

    counts = {"en": Counter(ngrams(ENGLISH)), "de": Counter(ngrams(GERMAN))}

    def score_word(word, language):
        probs = {
            lang: [freqs[ngram] / freqs.total() for ngram in ngrams(word)]
            for lang, freqs in counts.items()
        }
        log_probs = {
            lang: sum(math.log(p + language_id.UNSEEN_PROBABILITY) for p in probs[lang])
            / 4
            for lang in counts
        }
        return max(
            log_probs[language] - max(log_probs.values()), -language_id.MAX_WORD_COST
        )

    def score_path(words, path):
        return sum(map(score_word, words, path)) - 10 * sum(
            a != b for a, b in pairwise(path)
        )

    rng = random.Random(10)
    texts = [
        " ".join(rng.choices(f"{ENGLISH} {GERMAN} winter finger".split(), k=7))
        for _ in range(20)
    ]
    for text, result in zip(texts, identify(*texts)):
        predicted_path = [
            span.lang
            for span in result.spans
            for _ in text[span.start : span.end].split()
        ]
        best_score = max(
            score_path(text.split(), path) for path in product(counts, repeat=7)
        )
        assert score_path(text.split(), predicted_path) == pytest.approx(
            best_score, abs=1e-3
        )


def test_tie_break_prefers_language_with_more_training_text(spark):
    profiles = train_language_profiles(
        make_labelled_df(spark, [("aa", ENGLISH), ("zz", ENGLISH), ("zz", ENGLISH)])
    )
    assert identify_languages(
        documents(spark, [(1, "nice garden")]), profiles
    ).first().language[:2] == ("zz", 0.5)


def test_single_foreign_word_does_not_switch_language(identify):
    (result,) = identify("the children are schön and playing")
    assert [span.lang for span in result.spans] == ["en"]


def test_edge_case_texts(identify):
    results = identify(
        None, "", "12 ?! 🎓 ×", "́", "日本語", "и", f"{GERMAN} " * 3000, GERMAN, GERMAN
    )
    assert [(result.lang, round(result.score, 3)) for result in results] == [
        *[("und", 0)] * 4,
        ("en", 0),
        ("ru", 1),
        *[("de", 1)] * 3,
    ]


def test_empty_input(spark, identify):
    assert identify() == []
    identified_df = identify_languages(
        documents(spark, [(1, ENGLISH)]),
        train_language_profiles(make_labelled_df(spark, [])),
    )
    assert identified_df.first().language[:2] == ("und", 0)


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        train_language_profiles(
            make_labelled_df(spark, [(str(n), "a") for n in range(MAX_LANGUAGES + 1)])
        )


def test_held_out_accuracy(spark):
    data_dir = sample_dir("sf0.01")
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(data_dir / "documents.parquet")
    }
    rows = predicted_languages(spark, str(data_dir)).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
