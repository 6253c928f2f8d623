"""Corpus preparation pipeline: filter by language and quality, deduplicate, decontaminate and tokenize.

The corpus directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last
filters rows and preserves the input schema. All stages accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.llm import bpe, decontamination
from giftferry.llm.jaccard import JaccardConfig, near_duplicate_groups
from giftferry.llm.language_id import identify_languages, train_language_profiles
from giftferry.llm.quality import score_quality, train_quality_model
from giftferry.llm.queries import MIN_QUALITY, read_table
from giftferry.llm.tasks import stage, unique_column_name
from giftferry.operators.lookups import drop_matching, keep_matching
from giftferry.operators.ranking import assign_ordinals

# Minimum fraction of a document that must be in its dominant language.
MIN_LANGUAGE_SCORE = 0.5


def _with_unique_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a unique row key that follows ``doc_id`` order, and return the DataFrame and the key column name.

    Uses ``doc_id`` if it is unique and non-null. Otherwise, numbers the rows by id (nulls last), then by content hash.
    """
    key = unique_column_name(docs, "row_key")
    doc_id = F.col("doc_id")
    n_rows, n_ids = docs.agg(F.count("*"), F.count_distinct(doc_id)).first()
    if n_rows == n_ids:
        return docs.withColumn(key, doc_id), key
    hashed_df = docs.select(
        doc_id,
        F.xxhash64(F.to_json(F.struct("*"))).alias("content"),
        F.struct("*").alias("row"),
    )
    return (
        assign_ordinals(hashed_df, [doc_id.asc_nulls_last(), "content"], key).select(
            "row.*", key
        ),
        key,
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or is not mostly in a language from the ``lang`` column.

    If ``lang`` has no labels, no language profiles can be trained and all rows are kept.
    """
    language_column = unique_column_name(docs, "language")
    profiles = train_language_profiles(docs)
    if not profiles.languages:
        return docs
    scored_df = identify_languages(docs, profiles, into=language_column)
    return scored_df.filter(F.col(language_column)["score"] >= MIN_LANGUAGE_SCORE).drop(
        language_column
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels``. Null text is scored as empty.

    If there are no labels, all rows are kept.
    """
    score_column = unique_column_name(docs, "quality")
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(docs, model, into=score_column)
        .filter(F.col(score_column) >= MIN_QUALITY)
        .drop(score_column)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    Rows with duplicate or null ids are evaluated independently, and null ids sort last. Documents with no words are
    never treated as duplicates.
    """
    keyed_df, key = _with_unique_row_key(docs)
    groups = near_duplicate_groups(
        keyed_df, JaccardConfig(shingle_words=5, percent=80), id_column=key
    )
    return keep_matching(
        keyed_df, groups.filter(F.col(key) == F.col("component_id")), key
    ).drop(key)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Rows with duplicate or null ids are evaluated independently. Rows with null or empty text are kept.
    """
    keyed_df, key = _with_unique_row_key(docs)
    index = decontamination.build_index(
        keyed_df.select(F.col(key).alias("doc_id"), "text")
    )
    matches = decontamination.find_matches(
        index, read_table(spark, sf_dir, "benchmark")
    )
    return drop_matching(keyed_df, matches, {key: "doc_id"}).drop(key)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row. Null text produces no tokens."""
    return bpe.encode(docs, bpe.load_tokenizer()).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
