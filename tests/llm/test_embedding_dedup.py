"""Test embedding near-duplicate detection against a brute-force reference. All vectors are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from giftferry.llm import embedding_dedup
from giftferry.llm.embedding_dedup import (
    CosineSearchConfig,
    drop_near_duplicate_vectors,
    near_duplicate_vectors,
)
from giftferry.llm.queries import near_duplicate_embeddings
from giftferry.llm.query_sql import NEAR_DUPLICATE_EMBEDDINGS
from giftferry.llm.spherical_kmeans import l2_normalize
from tests.llm.support import CONFLICTING_COLUMN_NAMES
from tests.support import assert_same_rows, make_df, run_sql, values


def embeddings(spark, rows):
    extra_columns = dict.fromkeys(
        (*CONFLICTING_COLUMN_NAMES, "vector", "high", "home", "kept"), F.lit("kept")
    )
    return make_df(spark, "vec_id long, embedding array<double>", rows).withColumns(
        extra_columns
    )


def make_vectors_at_cosines(rng, unit_vectors, cosines):
    """Generate random vectors with the given cosine similarities to ``unit_vectors``."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return (
        cosines[:, None] * unit_vectors
        + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal
    )


def brute_force_dedup(matrix, min_cosine=0.95):
    adjacency, labels = l2_normalize(matrix) @ l2_normalize(
        matrix
    ).T >= min_cosine, np.arange(len(matrix))
    while (
        (min_labels := np.where(adjacency, labels, len(matrix)).min(axis=1)) != labels
    ).any():
        labels = min_labels[min_labels]
    return [
        (n, int(adjacency[n].sum()) - 1, int(labels[n]), bool(labels[n] == n))
        for n in range(len(matrix))
    ]


@pytest.mark.parametrize(("width", "block_rows"), [(5, 16), (48, 8192)])
def test_full_recall_finds_every_pair_exactly_once(spark, width, block_rows):
    rng = np.random.default_rng(width)
    base = l2_normalize(rng.standard_normal((500, width)))
    near_threshold = make_vectors_at_cosines(
        rng, base[:200], rng.uniform(0.93, 0.97, 200)
    )
    loose_cluster = make_vectors_at_cosines(
        rng, base[[0] * 300], rng.uniform(0.94, 1, 300)
    )
    matrix = rng.permutation(
        np.concatenate(
            [base, near_threshold, loose_cluster, base[[1] * 40], 3 * base[:20]]
        )
    )
    config = CosineSearchConfig(recall=1, block_rows=block_rows)
    assert values(
        near_duplicate_vectors(embeddings(spark, enumerate(matrix.tolist())), config)
    ) == brute_force_dedup(matrix)


@pytest.mark.parametrize("spanned", [12, 256], ids=["flat", "isotropic"])
def test_meets_target_recall_at_threshold_without_false_positives(spark, spanned):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((1200, spanned)))
    matrix = np.concatenate(
        [
            base,
            make_vectors_at_cosines(
                rng, base, np.repeat([0.9501, 0.9499], [1000, 200])
            ),
        ]
    )
    matrix = np.pad(matrix, [(0, 0), (0, 256 - spanned)])
    result = near_duplicate_vectors(embeddings(spark, enumerate(matrix.tolist())))
    actual, expected = (
        np.array([row[1] for row in rows])
        for rows in (values(result), brute_force_dedup(matrix))
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.94 * expected.sum()


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(2)
    captured_tiles = []
    original_deal_tiles = embedding_dedup.deal_tiles
    base = l2_normalize(rng.standard_normal((1500, 64)))
    matrix = np.concatenate(
        [base, make_vectors_at_cosines(rng, base[[0] * 1500], np.full(1500, 0.995))]
    )
    monkeypatch.setattr(
        embedding_dedup,
        "deal_tiles",
        lambda *args: captured_tiles.append(original_deal_tiles(*args))
        or captured_tiles[0],
    )
    result = near_duplicate_vectors(
        embeddings(spark, enumerate(matrix.tolist())),
        CosineSearchConfig(block_rows=100),
    )
    assert values(result) == brute_force_dedup(matrix)
    assert captured_tiles[0].filter("id >= 1500").count() <= 1500


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 0.0],
    ]
    parallel = [
        (10, [1.0]),
        (11, [1e300, 0.0]),
        (12, [1e-300, 0.0]),
        (12, [1e-300, 0.0]),
        (None, [1.0]),
    ]
    # Cosine similarity is 380 / 400, exactly the threshold.
    at_threshold = [(20, [0, 20, 0, 0, 0, 0]), (21, [0, 19, 6, 1, 1, 1])]
    df = embeddings(
        spark,
        [*enumerate(invalid_vectors), *parallel, (13, [-1.0, 0.0]), *at_threshold],
    )
    assert values(near_duplicate_vectors(df, CosineSearchConfig(recall=1))) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *((n, 3, 10, n == 10) for n in (10, 11, 12, 12)),
        (13, 0, 13, True),
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    deduplicated_df = drop_near_duplicate_vectors(
        df.filter("vec_id IS NULL OR vec_id BETWEEN 7 AND 13")
    )
    assert deduplicated_df.columns == df.columns
    assert values(deduplicated_df, "vec_id") == [None, 7, 10, 13]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [2.0])]], ids=["empty", "unusable", "one number"]
)
def test_empty_and_single_row_tables(spark, rows):
    assert values(near_duplicate_vectors(embeddings(spark, rows))) == [
        (1, 0, 1, True)
    ] * len(rows)


def test_query_matches_reference_sql(spark, sample, tmp_path):
    source_df = spark.read.parquet(f"{sample}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    near_duplicates_df = source_df.filter("vec_id % 3 = 0").selectExpr(
        "-vec_id - 1", "transform(embedding, x -> float(x + 0.01))"
    )
    source_df.union(near_duplicates_df).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result = near_duplicate_embeddings(spark, str(tmp_path))
    columns, expected = run_sql(tmp_path, NEAR_DUPLICATE_EMBEDDINGS)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)
    assert not all(row[3] for row in expected)


def test_keeps_highest_scoring_row_per_cluster(spark):
    chain = [(1, [1.0, 0.0], 0.2), (2, [1.0, 0.25], None), (3, [1.0, 0.55], 0.9)]
    tied_scores = [(5, [-1.0, 0.0], 0.5), (4, [-2.0, 0.0], 0.5), (4, [-2.0, 0.0], 0.5)]
    null_scores = [(7, [0.0, -1.0], None), (6, [0.0, -1.0], None)]
    singletons = [(8, None, 0.1), (9, [0.0, 1.0], None), (None, [1.0, 0.0], 1.0)]
    df = make_df(
        spark,
        "vec_id long, embedding array<float>, group double",
        chain + tied_scores + null_scores + singletons,
    )
    deduplicated_df = drop_near_duplicate_vectors(
        df, CosineSearchConfig(recall=1), merit_column="group"
    )
    assert deduplicated_df.columns == df.columns
    assert values(deduplicated_df, "vec_id") == [None, 3, 4, 4, 6, 8, 9]
