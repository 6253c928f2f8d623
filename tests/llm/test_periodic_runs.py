"""Test periodic run detection against a brute-force search over all periods. All texts are synthetic."""

import hashlib
import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from giftferry.llm.grammar import re_pair, encode_terminals
from giftferry.llm.periodic_runs import (
    collapse_runs,
    find_crossing_runs,
    find_runs,
    detect_runs,
)
from giftferry.llm.queries import run_report
from giftferry.llm.words import split_words
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import values


def brute_force_periodic_runs(words, min_words=12):
    """Return all runs as (start, length, period) tuples, along with the collapsed text."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_words, 2 * period):
                periods.setdefault((start, size + period), period)
            start += size
    runs = sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, " ".join(word for pos, word in enumerate(words) if pos not in dropped)


def make_fibonacci_text(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return " ".join(b[:n])


def repeated(fragments):
    return st.lists(st.tuples(fragments, st.integers(1, 4)), max_size=4).map(
        lambda pairs: "".join(s * n for s, n in pairs)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(repeated(repeated(st.text("abc", max_size=3))), max_size=4),
    st.sampled_from([2, 5, 12]),
)
def test_nested_repeats_in_a_batch_match_brute_force(texts, min_words):
    words = split_words(
        pa.array([" ".join(text) for text in texts], pa.string()), lower=False
    )
    expected = [
        (offset + start, offset + start + length, period)
        for text, offset in zip(texts, words.offsets)
        for start, length, period in brute_force_periodic_runs(text, min_words)[0]
    ]
    assert list(zip(*detect_runs(words, min_words))) == expected


def test_each_grammar_rule_is_searched_once_regardless_of_use_count():
    words = split_words(pa.array([make_fibonacci_text(50_000)]))
    symbols = encode_terminals(words)
    grammar = re_pair(symbols, words.offsets)
    assert sorted(grammar.uses) == list(range(1, 50_000))
    for rule, (start, split_pos, end) in enumerate(
        zip(grammar.starts, grammar.cuts, grammar.ends)
    ):
        shift = grammar.uses[grammar.use_offsets[rule + 1] - 1] - split_pos
        assert np.array_equal(symbols[start:end], symbols[start + shift : end + shift])
    assert len(grammar.cuts) < 100
    assert (
        len(find_crossing_runs(symbols, grammar, 12)[0])
        < 500
        < 10_000
        < len(detect_runs(words, 12).starts)
    )


def test_adversarial_and_edge_case_texts_match_brute_force(spark):
    rng = random.Random(3)
    passage = random_text(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        make_fibonacci_text(700),
        " ".join("ab"[n.bit_count() % 2] for n in range(2100)),
        random_text(rng, 900, vocabulary=2),
        f"{passage}\n{passage}",
        f"{passage} gap {passage}",
        "x " * 11,
        "x\t" * 12,
        "é É " * 6,
    ]
    rows = [*enumerate(texts), (None, "y " * 13), (0, None)]
    for (doc_id, text), row in zip(
        rows, find_runs(documents(spark, rows)).collect(), strict=True
    ):
        words = [word.decode() for word in (text or "").encode().split()]
        assert (*row[:2], list(map(tuple, row.runs)), row.collapsed) == (
            doc_id,
            len(words),
            *brute_force_periodic_runs(words),
        )


def test_very_long_texts_are_searched_without_truncation(spark):
    half = " ".join(f"w{n}" for n in range(150_000))
    rows = find_runs(
        documents(
            spark, [(1, f"first {half} {half}"), (2, "stuck " * 400_000 + "last")]
        )
    ).collect()
    assert [(list(map(tuple, row.runs)), row.collapsed) for row in rows] == [
        ([(1, 300_000, 150_000)], f"first {half}"),
        ([(0, 400_000, 1)], "stuck last"),
    ]


def test_report_selects_earliest_longest_run(spark):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    text = "x " * 12 + "a b c " * 4 + "a b " + "y " * 14
    assert values(run_report(documents(spark, [(1, text), (2, None)]))) == [
        (
            1,
            3,
            12,
            14,
            3,
            4666,
            sha256_hex("0,12,1\n12,14,3\n26,14,1\n"),
            sha256_hex("x a b c y"),
        ),
        (2, 0, None, None, None, None, sha256_hex(""), sha256_hex("")),
    ]
    assert run_report(documents(spark, [])).isEmpty()


def test_collapse_runs_preserves_whitespace_and_columns(spark):
    def reference_collapse(text):
        tokens = re.findall(r"\s*\S+|\s+", text, re.ASCII)
        runs = brute_force_periodic_runs(
            re.findall(r"\S+", text, re.ASCII), min_words=5
        )[0]
        dropped = {
            pos
            for start, length, period in runs
            for pos in range(start + period, start + length)
        }
        return "".join(token for pos, token in enumerate(tokens) if pos not in dropped)

    rng = random.Random(12)
    separators = [" ", "  ", "\n", "\r\n\t"]
    random_texts = [
        "".join(
            rng.choice(separators) + rng.choice("aé") for _ in range(rng.randrange(60))
        )
        + " "
        for _ in range(150)
    ]
    cases = [(text, text) for text in EDGE_CASE_TEXTS * 2] + [
        (text, reference_collapse(text)) for text in random_texts
    ]
    cases.append(
        (
            "Title\n\n" + "  buy now\n" * 100_000 + "\nEnd.\n",
            "Title\n\n  buy now\n\nEnd.\n",
        )
    )
    docs = documents(spark, [(n or None, text) for n, (text, _) in enumerate(cases)])
    collapsed_df = collapse_runs(docs, min_words=5)
    assert collapsed_df.columns == docs.columns
    assert {row.doc_id or 0: row.text for row in collapsed_df.collect()} == {
        n: text for n, (_, text) in enumerate(cases)
    }
    assert collapse_runs(documents(spark, [])).collect() == []
    assert [
        row.text for row in collapse_runs(documents(spark, [(1, None)])).collect()
    ] == [None]
