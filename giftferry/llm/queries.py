"""Apply each operator to a corpus: a directory of ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables.

Queries that train a model exclude one fold of the documents and flag it as ``held_out`` for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import literal_table
from giftferry.llm import bpe, decontamination, neighbours
from giftferry.llm.embedding_dedup import CosineSearchConfig, near_duplicate_vectors
from giftferry.llm.jaccard import JaccardConfig, near_duplicate_groups
from giftferry.llm.language_id import identify_languages, train_language_profiles
from giftferry.llm.licenses import scan_licenses
from giftferry.llm.lm_scoring import (
    build_vocabulary,
    encode_texts,
    score_encoded,
    train_on_encoded,
)
from giftferry.llm.periodic_runs import find_runs
from giftferry.llm.prefix_trie import build_trie, end_digests
from giftferry.llm.quality import score_quality, train_quality_model
from giftferry.llm.sharding import ShardingConfig, assign_shards
from giftferry.llm.url_filter import ALLOW, BLOCK, filter_urls
from giftferry.sources.storage import join_path

# Minimum score for a text to be classified as good.
MIN_QUALITY = 0.3

# URL filter rules for pages, as (host, path, verdict).
SITE_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(corpus_dir, f"{name}.parquet"))


def _in_fold(fold: int, folds: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer = bpe.load_tokenizer()
    encoded = bpe.encode(
        read_table(spark, corpus_dir, "documents"), tokenizer
    ).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "ids_sha256": F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256),
        }
    )
    return (
        bpe.decode(encoded, tokenizer)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the lowest id in each document's connected component (Jaccard similarity >= 0.85 on 4-word shingles)."""
    return near_duplicate_groups(
        read_table(spark, corpus_dir, "documents"),
        JaccardConfig(shingle_words=4, percent=85),
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every twentieth vector, with measured recall."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    queries = embeddings.filter("vec_id % 20 = 0")
    search_params = neighbours.tune_search_params(index, queries, k=20)
    return neighbours.search_index(
        index, queries, k=20, effort=search_params
    ).withColumn("recall", F.lit(search_params.recall))


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    index = decontamination.build_index(read_table(spark, corpus_dir, "documents"))
    matches = decontamination.find_matches(
        index, read_table(spark, corpus_dir, "benchmark"), window=10
    )
    return decontamination.compute_contamination(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a unigram model and under the maximum-entropy model."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _in_fold(2, folds=7)
    vocabulary = build_vocabulary(docs.filter(~held_out))
    encoded = encode_texts(docs, vocabulary)
    train_tokens = F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens")
    return score_encoded(
        encoded, train_on_encoded(encoded.filter(~held_out), vocabulary)
    ).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size. The 25-shard assignment (``grown_shard``) is left null."""
    docs = read_table(spark, corpus_dir, "documents").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    return assign_shards(docs, ShardingConfig(shards=24)).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "group_is_cut",
    )


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's dominant language, the fraction of text in that language, and the span count."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _in_fold(2, folds=4)
    return identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out,
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        F.size("language.spans").alias("n_spans"),
    )


def page_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return each page's rule and verdict from ``SITE_RULES``, falling back to a ``url`` lookup in ``blocklist``."""
    rules = literal_table(
        pages.sparkSession, "host string, path string, verdict string", SITE_RULES
    )
    verdicts = filter_urls(pages.select("page_id", "url"), rules, blocklist)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "listed")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being labelled good, and whether it meets ``MIN_QUALITY``."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _in_fold(0, folds=5)
    model = train_quality_model(
        docs, read_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model, into="score").select(
        "doc_id", held_out, "score", predicted
    )


def license_findings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's declared licences, their most restrictive terms and the supporting sentences."""
    return scan_licenses(read_table(spark, corpus_dir, "documents")).select(
        "doc_id", "license.*"
    )


def near_duplicate_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's edge count at cosine >= 0.95, its component's lowest id, and whether it has that id."""
    return near_duplicate_vectors(
        read_table(spark, corpus_dir, "embeddings"), CosineSearchConfig(min_cosine=0.95)
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of all runs and of the collapsed text.

    Ties for the longest run are broken by start, then period. Its four columns are null if there are no runs.
    """
    longest_run_sql = "array_min(transform(runs, run -> struct(-run.length AS shortness, run))).run AS longest"
    run_lines_sql = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    return (
        find_runs(docs, min_words=12)
        .selectExpr("*", longest_run_sql)
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length div longest.period AS exponent_milli",
            f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def trie_report(turns: DataFrame) -> DataFrame:
    """Build a trie from encoded turns and return each node's counts and a digest of the conversations ending there."""
    trie = build_trie(turns)
    return trie.nodes.join(end_digests(trie), "node", "left").selectExpr(
        "* EXCEPT (node, n_tokens, ends_sha256)",
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )
