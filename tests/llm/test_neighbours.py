import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from giftferry.llm import hnsw, neighbours
from giftferry.llm.hnsw import build_graph, search_graph
from giftferry.llm.neighbours import (
    BRUTE_FORCE,
    SearchParams,
    build_index,
    tune_search_params,
    recall,
    search_index,
)
from giftferry.llm.queries import nearest_embeddings
from tests.support import make_df, read_rows, sample_dir, values


def vectors(spark, rows):
    colliding_columns = {
        name: F.lit("kept") for name in ("id", "vector", "dims", "shard", "score")
    }
    return make_df(spark, "vec_id long, embedding array<float>", rows).withColumns(
        colliding_columns
    )


def make_point_cloud(shape, n=2000, dims=32):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(n, dims))
    if shape == "tight cluster":
        points[rng.random(n) < 1 / 3] *= 0.01
        points[np.linalg.norm(points, axis=1) < 1] += rng.normal(size=dims)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return (
        points * rng.lognormal(0, 0.7, (n, 1)) if shape == "uneven lengths" else points
    )


@pytest.mark.parametrize("shape", ["uniform", "tight cluster", "uneven lengths"])
def test_hnsw_recall_is_at_least_90_percent(shape):
    points = make_point_cloud(shape)
    layers = build_graph(points, links=16, beam=64)
    assert [layer.shape for layer in layers] == [(2000, 32), (125, 32), (7, 32)]
    actual = search_graph(points, layers, points[:200], 128)
    expected = np.argsort(-points[:200] @ points.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected_ids, row).mean()
                for expected_ids, row in zip(expected, actual)
            ]
        )
        >= 0.9
    )


def test_small_visited_cache_does_not_change_search_results(monkeypatch):
    points = make_point_cloud("uniform")
    layers = build_graph(points, links=8, beam=32)
    baseline = search_graph(points, layers, points[:100], 32)
    monkeypatch.setattr(hnsw, "SEEN_PER_BEAM", 1)
    assert np.array_equal(search_graph(points, layers, points[:100], 32), baseline)
    assert all(len(set(row)) == 32 for row in baseline)


@pytest.mark.parametrize("precision, row_bytes", [("float", 272), ("double", 400)])
def test_shards_are_sized_by_bytes_and_scores_are_exact_in_either_precision(
    spark, monkeypatch, precision, row_bytes
):
    monkeypatch.setattr(neighbours, "SHARD_BYTES", 60_000)
    query_points = make_point_cloud("uniform", n=900)
    points = query_points.astype({"float": np.float32, "double": np.float64}[precision])
    index = build_index(
        make_df(
            spark,
            f"vec_id long, embedding array<{precision}>",
            enumerate(points.tolist()),
        )
    )
    sizes = values(index.selectExpr("length(ids) div 8", "length(vectors)"))
    assert sum(size for _, size in sizes) == points.nbytes
    assert max(n_rows for n_rows, _ in sizes) * row_bytes < 1.25 * 60_000

    queries = make_df(
        spark,
        "vec_id long, embedding array<double>",
        enumerate(query_points[:5].tolist()),
    )
    actual = values(search_index(index, queries, k=3, effort=BRUTE_FORCE))
    scores = query_points[:5] @ points.T
    assert [row[2] for row in actual] == np.argsort(-scores)[:, 1:4].ravel().tolist()
    assert all(
        score == pytest.approx(scores[query, neighbour], abs=1e-14)
        for query, _, neighbour, score in actual
    )


def test_invalid_vectors_are_excluded_and_ties_break_by_lowest_id(spark):
    valid_rows = [
        (1, [1, 0]),
        (5, [2, 0]),
        (5, [2, 0]),
        (3, [2, 0]),
        (4, [-1, 1]),
        (20, [1, 1, 1]),
        (21, [0, 0, 3]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [None, 1],
        [math.nan, 1],
        [math.inf, 1],
        [-math.inf, 1],
    ]
    df = vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=30), (None, [9, 9])]
    )
    result_df = search_index(
        build_index(df), df.filter("vec_id IN (1, 5, 20) OR vec_id >= 30"), k=20
    )
    assert values(result_df) == [
        *[(1, 1, 3, 2.0), (1, 2, 5, 2.0), (1, 3, 4, -1.0)],
        *[(5, 1, 3, 4.0), (5, 2, 1, 2.0), (5, 3, 4, -2.0)],
        (20, 1, 21, 3.0),
    ]


def test_duplicate_vectors_keep_shards_balanced_and_recall_high(spark, tmp_path):
    points = make_point_cloud("uniform", n=900)
    points[::3] = points[0]
    df = vectors(spark, enumerate(points.tolist()))
    build_index(df, shard_rows=200, path=str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    queries = df.filter("vec_id < 40")
    result_df = search_index(index, queries, k=5, block_rows=15)
    sizes = values(index.selectExpr("length(ids) div 8 AS n_rows"), "n_rows")
    assert sum(sizes) == 900 and len(sizes) >= 5 and max(sizes) < 250
    assert values(result_df.filter("query_id = 6"), "vec_id") == [0, 3, 9, 12, 15]
    assert (
        recall(result_df, search_index(index, queries, k=5, effort=BRUTE_FORCE)) >= 0.9
    )


@pytest.mark.parametrize("same_vector, n_distinct", [(False, 900), (True, 601)])
def test_duplicate_ids_do_not_skew_shards(spark, same_vector, n_distinct):
    points = make_point_cloud("uniform", n=900)
    if same_vector:
        points[::3] = points[0]
    df = vectors(
        spark, [(i if i % 3 else 0, point) for i, point in enumerate(points.tolist())]
    )
    sizes = values(
        build_index(df, shard_rows=100).selectExpr("length(ids) div 8 AS n_rows"),
        "n_rows",
    )
    assert sum(sizes) == n_distinct
    assert max(sizes) < 150


def test_tuning_widens_beam_to_reach_target_recall_on_sparse_graph(spark):
    df = vectors(
        spark, enumerate(make_point_cloud("uniform", n=3000, dims=256).tolist())
    )
    index = build_index(df, min_cells=1, links=4, beam=8)
    queries = df.filter("vec_id < 200")
    exact_df = search_index(index, queries, k=10, effort=BRUTE_FORCE)
    tuned_params = tune_search_params(index, queries, k=10)
    default_recall, tuned_recall = (
        recall(search_index(index, queries, k=10, effort=p), exact_df)
        for p in (SearchParams(), tuned_params)
    )
    assert (
        default_recall
        < 0.9
        <= tuned_recall
        == pytest.approx(tuned_params.recall, abs=0.03)
    )


def test_fraction_of_cells_probed_decreases_with_index_size(spark):
    def get_probed_fraction(n):
        df = vectors(spark, enumerate(make_point_cloud("uniform", n, dims=6).tolist()))
        index = build_index(df, shard_rows=150, links=4, beam=8)
        return (
            tune_search_params(index, df, k=5).cells
            / index.select("cell").distinct().count()
        )

    assert get_probed_fraction(8000) < get_probed_fraction(1000) / 2


def test_empty_input(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1.0])])
    assert search_index(build_index(empty_df), single_row_df, k=3).collect() == []
    assert search_index(build_index(single_row_df), empty_df, k=3).collect() == []


def test_recall_scores_and_ordering_on_sample_corpus(spark):
    data_dir = sample_dir("sf0.1")
    points = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_rows(data_dir / "embeddings.parquet")
    }
    actual = values(
        nearest_embeddings(spark, str(data_dir)).filter("recall >= 0.9").drop("recall")
    )
    expected_pairs = set()
    for query in (vec_id for vec_id in points if vec_id % 20 == 0):
        nearest = sorted(
            (-points[query] @ point, neighbour)
            for neighbour, point in points.items()
            if neighbour != query
        )
        expected_pairs |= {(query, neighbour) for _, neighbour in nearest[:20]}
    assert len(actual) == len(expected_pairs)
    assert len(
        expected_pairs & {(query, neighbour) for query, _, neighbour, _ in actual}
    ) >= 0.9 * len(expected_pairs)
    assert all(
        score == pytest.approx(points[query] @ points[neighbour], abs=1e-14)
        for query, _, neighbour, score in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
