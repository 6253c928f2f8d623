"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n",
    "one",
    "ONE",
    "one two",
    "a\x00b",
    "É é x y",
    "日本語 🎓",
    "1 2 3 4 5 6",
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "doc",
    "key",
    "range",
    "row",
    "word",
    "count",
    "size",
    "position",
    "head",
    "found",
    "order",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to expose name collisions."""
    return make_df(spark, "doc_id long, text string", rows).withColumns(
        {name: F.lit("kept") for name in CONFLICTING_COLUMN_NAMES}
    )


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())
