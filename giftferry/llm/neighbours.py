"""Approximate nearest-neighbour search by inner product, using one HNSW graph per shard and merging the results.

Vectors are clustered into cells by direction, and each cell is split into as many shards as it needs. A query probes
only its nearest cells. The number of cells to probe and the beam width are tuned against brute-force search.

Rows with a null ID are dropped, as are vectors that are null, empty, all zero, or contain a null or non-finite
component. Vectors of different dimensions are never compared. Rows are deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftferry.functions.columns import as_column
from giftferry.llm.hnsw import BATCH, build_graph, search_graph
from giftferry.llm.ragged import (
    as_lists,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    run_offsets,
    unpack,
)
from giftferry.llm.spherical_kmeans import (
    fit_centroids,
    nearest_cells,
    read_vectors,
    row_chunks,
)
from giftferry.llm.tasks import broadcast_value, stage
from giftferry.operators.lookups import lookup

_INDEX_SCHEMA = (
    "dims int, cell long, shard long, centre binary, slots long,"
    " vectors binary, copies binary, ids binary, layer_sizes binary, layers binary"
)
_CELL_KEY = ["dims", "cell"]
# Size budget for a shard's vectors, links and IDs. Building a shard takes several times as much memory.
SHARD_BYTES = 32 << 20
# Target cell size as a fraction of shard capacity, so that few cells need a second shard.
CELL_FILL = 0.8
# Above this beam width, a brute-force scan of a shard is cheaper than a graph search.
MAX_BEAM_WIDTH = 2048
# Inner products of scaled vectors within this relative tolerance may be ties on the original vectors.
_TIE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SearchParams:
    """The number of nearest ``cells`` to probe per query and the ``beam`` width for graph search.

    ``cells=None`` probes all cells, and ``beam=None`` uses brute force. ``recall`` is measured with these settings.
    """

    cells: int | None = None
    beam: int | None = 128
    recall: float | None = None


BRUTE_FORCE = SearchParams(beam=None)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return rows with a valid ID and vector. Float32 vectors are not upcast until scoring, which halves their size."""
    vector = as_column(vector_column)
    is_float32 = df.select(vector).dtypes[0][1] == "array<float>"
    rows = df.select(
        as_column(id_column).cast("long"),
        vector if is_float32 else vector.cast("array<double>"),
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_rows = rows.toDF("id", "vector").filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return valid_rows.withColumn("dims", F.size("vector"))


def _split_cells(
    rows: DataFrame, into: str, bucket_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each cell into buckets of up to about ``bucket_rows``. Return the rows and the bucket count per cell."""
    rows = stage(rows)
    bucket_counts = rows.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / bucket_rows).alias("parts")
    )
    bucket = F.pmod(F.xxhash64("id", "vector"), "parts")
    return (
        lookup(rows, bucket_counts, _CELL_KEY).withColumn(into, bucket).drop("parts"),
        bucket_counts,
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _scale_by_max_abs(matrix: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to a maximum absolute value of 1, so that inner products cannot overflow."""
    return matrix / np.abs(matrix).max(axis=axis, keepdims=True)


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int | None = None,
    min_cells: int = 4,
    sample_per_cell: int = 256,
    links: int = 16,
    beam: int = 64,
    path: str | None = None,
) -> DataFrame:
    """Index all valid vectors and write the index, one row per shard, to ``path`` or the scratch directory.

    Centroids are fitted on about ``sample_per_cell`` vectors per cell. Each cell's deduplicated rows are
    hash-partitioned into shards by both ID and vector, so duplicate IDs, vectors or rows cannot cause skew.
    A shard holds up to about ``shard_rows`` rows, by default as many as fit in ``SHARD_BYTES``. Identical vectors in a
    shard share one node. Each new node gets ``links`` neighbours, chosen from the top ``beam`` search candidates.
    """
    if not 2 <= links <= beam:
        raise ValueError("links must be at least 2 and at most the beam")
    sampling_key = F.shiftrightunsigned(F.xxhash64("vector", "id"), 11) / 2.0**53
    valid_vectors = stage(
        _filter_valid_vectors(vectors, id_column, vector_column)
        .distinct()
        .withColumn("draw", sampling_key)
    )
    n_rows, max_dims = valid_vectors.selectExpr(
        "count(*)", "coalesce(max(dims), 1)"
    ).first()
    component_bytes = 4 if dict(valid_vectors.dtypes)["vector"] == "array<float>" else 8
    shard_rows = shard_rows or max(
        1, SHARD_BYTES // (max_dims * component_bytes + 8 * links + 16)
    )
    n_cells = max(min_cells, round(n_rows / (CELL_FILL * shard_rows)))
    centroids = fit_centroids(
        valid_vectors,
        n_rows,
        max_dims,
        n_cells,
        max_cosine=0.95,
        per_cell=sample_per_cell,
        rounds=2,
    )
    broadcast_centroids = broadcast_value(vectors.sparkSession, centroids)

    @F.arrow_udf("long")
    def assign_cell(column: pa.Array) -> pa.Array:
        return pa.array(
            nearest_cells(read_vectors(column, max_dims)[0], broadcast_centroids.value)
        )

    def build_shard(rows: pa.Table) -> pa.Table:
        unique_vectors, inverse = np.unique(
            _to_matrix(rows), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        nodes, ids = np.unique(
            [np.argsort(permutation)[inverse], rows["id"].to_numpy()], axis=1
        )
        layers = build_graph(
            _scale_by_max_abs(unique_vectors[permutation]), links, beam
        )
        arrays = {
            "centre": broadcast_centroids.value[
                rows["cell"][0].as_py(), : unique_vectors.shape[1]
            ],
            "vectors": unique_vectors[permutation],
            "copies": np.bincount(nodes),
            "ids": ids,
            "layer_sizes": np.array([len(layer) for layer in layers]),
            "layers": np.concatenate(layers),
        }
        packed = {name: [values.tobytes()] for name, values in arrays.items()}
        return pa.table(
            {
                **{name: rows[name][:1] for name in (*_CELL_KEY, "shard")},
                "slots": [2 * links],
                **packed,
            }
        )

    sharded, _ = _split_cells(
        valid_vectors.drop("draw").withColumn("cell", assign_cell("vector")),
        "shard",
        shard_rows,
    )
    return stage(
        sharded.groupBy(*_CELL_KEY, "shard").applyInArrow(build_shard, _INDEX_SCHEMA),
        path,
        large_rows=True,
    )


def _find_candidates(
    vectors: np.ndarray,
    layers: list[np.ndarray],
    queries: np.ndarray,
    count: int,
    beam: int | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate (query, node) indices from graph search, or without a beam, the exact top ``count`` and ties."""
    if beam is not None:
        nodes = search_graph(
            vectors, layers, queries.astype(vectors.dtype), max(beam, count)
        )
        return np.nonzero(nodes >= 0)[0], nodes[nodes >= 0]
    pairs, kth = [], -min(count, len(vectors))
    for rows in row_chunks(len(queries), len(vectors)):
        scores = queries[rows] @ vectors.T
        threshold = np.partition(scores, kth, axis=1)[:, kth, None]
        pairs.append(
            np.argwhere(scores >= threshold - _TIE_TOLERANCE * np.abs(threshold))
            + [rows.start, 0]
        )
    return tuple(np.concatenate(pairs).T)


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, exclude_self: bool, beam: int | None
) -> pa.Table:
    """Return each query's top ``k`` candidate IDs, rescored on the original vectors in double precision."""
    results = [
        pa.schema(
            dict.fromkeys(("query_id", "turn", "id"), pa.int64())
            | {"score": pa.float64()}
        ).empty_table()
    ]
    if not len(shard) or not len(queries):
        return results[0]
    query_vectors, query_ids, probe_ranks = (
        _to_matrix(queries),
        queries["id"].to_numpy(),
        queries["turn"].to_numpy().astype(np.int64),
    )
    id_counts, ids, layer_sizes = (
        unpack(shard[name], np.int64)[0] for name in ("copies", "ids", "layer_sizes")
    )
    vector_bytes = unpack(shard["vectors"], np.uint8)[0].reshape(len(id_counts), -1)
    vectors, query_vectors = vector_bytes.view(
        f"f{vector_bytes.shape[1] // query_vectors.shape[1]}"
    ), query_vectors.astype(np.float64)
    adjacency = unpack(shard["layers"], np.int32)[0].reshape(
        -1, shard["slots"][0].as_py()
    )
    layers = np.split(adjacency, np.cumsum(layer_sizes)[:-1])
    id_offsets = lengths_to_offsets(id_counts)
    scaled = _scale_by_max_abs(vectors.astype(np.float64) if beam is None else vectors)

    for start in range(0, len(query_vectors), BATCH):
        query_indices, nodes = _find_candidates(
            scaled,
            layers,
            _scale_by_max_abs(query_vectors[start : start + BATCH], axis=1),
            k + 1,
            beam,
        )
        query_indices += start
        # Sum one dimension at a time so that identical vectors get identical scores in every shard.
        scores = sum(
            query_vectors[query_indices, dimension] * vectors[nodes, dimension]
            for dimension in range(query_vectors.shape[1])
        )
        capped_counts = np.minimum(id_counts[nodes], k + 1)
        query_indices, scores, candidate_ids = (
            np.repeat(query_indices, capped_counts),
            np.repeat(scores, capped_counts),
            ids[concat_ranges(id_offsets[nodes], capped_counts)],
        )
        order = np.lexsort((candidate_ids, -scores, query_indices))
        if exclude_self:
            order = order[candidate_ids[order] != query_ids[query_indices[order]]]
        offsets = run_offsets(query_indices[order])
        top_k = order[np.arange(len(order)) - offsets[row_indices(offsets)] < k]
        columns = [
            query_ids[query_indices[top_k]],
            probe_ranks[query_indices[top_k]],
            candidate_ids[top_k],
            scores[top_k],
        ]
        results.append(pa.table(columns, schema=results[0].schema))
    return pa.concat_tables(results)


def _route_queries(
    index: DataFrame, queries: DataFrame, k: int, n_cells: int | None
) -> DataFrame:
    """Return one row per query and ``cell`` to probe, with ``turn`` ranking the cells nearest first.

    More than ``n_cells`` cells are probed if they hold too few vectors.
    """
    cells = index.groupBy(*_CELL_KEY).agg(
        F.expr("sum(length(ids)) div 8 AS size"), F.first("centre").alias("centre")
    )
    # Safe to collect: each vector length has at most one row per centroid, and the number of centroids is bounded.
    cell_table = cells.toArrow().sort_by("cell")
    routes = {}
    for dims in cell_table["dims"].unique().to_pylist():
        matching_cells = cell_table.filter(cell_table["dims"].to_numpy() == dims)
        routes[dims] = (
            matching_cells["cell"].to_numpy(),
            matching_cells["size"].to_numpy(),
            unpack(matching_cells["centre"], float)[0].reshape(-1, dims),
        )
    broadcast_routes = broadcast_value(index.sparkSession, routes)

    @F.arrow_udf("array<long>")
    def select_probe_cells(column: pa.Array) -> pa.Array:
        probe_cells = []
        for vector in column.to_numpy(zero_copy_only=False):
            cell_ids, sizes, centroids = broadcast_routes.value[len(vector)]
            order = np.argsort(
                centroids @ (vector / -np.abs(vector).max()), kind="stable"
            )
            min_probes = sizes[order].cumsum().searchsorted(k + 1) + 1
            probe_cells.append(
                cell_ids[order[: max(n_cells or len(order), min_probes)]]
            )
        return as_lists(
            np.concatenate([np.zeros(0, np.int64), *probe_cells]),
            lengths_to_offsets(list(map(len, probe_cells))),
        )

    routable_queries = queries.filter(F.col("dims").isin(list(routes)))
    return routable_queries.select(
        "*", F.posexplode(select_probe_cells("vector")).alias("turn", "cell")
    )


def _search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool,
    effort: SearchParams,
    block_rows: int,
) -> DataFrame:
    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, exclude_self, effort.beam)

    blocks, block_counts = _split_cells(
        _route_queries(index, queries, k, effort.cells), "block", block_rows
    )
    shard_counts = index.groupBy(*_CELL_KEY).agg((F.max("shard") + 1).alias("parts"))
    bucket_ids = F.explode(F.expr("sequence(0, parts - 1)"))
    replicated_shards = lookup(index, block_counts, _CELL_KEY, "inner").withColumn(
        "block", bucket_ids
    )
    replicated_queries = lookup(blocks, shard_counts, _CELL_KEY, "inner").withColumn(
        "shard", bucket_ids
    )
    cogrouped = replicated_shards.groupBy(*_CELL_KEY, "shard", "block").cogroup(
        replicated_queries.groupBy(*_CELL_KEY, "shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        search_block, "query_id long, turn long, id long, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return candidates.withColumn("rank", F.dense_rank().over(rank_window)).filter(
        F.col("rank") <= k
    )


def tune_search_params(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
    min_recall: float = 0.93,
    sample_size: int = 128,
) -> SearchParams:
    """Find search parameters that reach ``min_recall`` against brute force on a sample of ``sample_size`` queries.

    The number of cells to probe is chosen from the ground truth so that skipped cells account for at most half of the
    allowed recall loss. The beam width is then doubled until the target recall is reached.
    """
    valid_queries = _filter_valid_vectors(queries, id_column, vector_column).distinct()
    sample = stage(valid_queries.orderBy(F.xxhash64("id", "vector")).limit(sample_size))

    def collect_probe_ranks(effort: SearchParams) -> dict[tuple[int, int], int]:
        neighbours = _search_top_k(
            index, sample, k, exclude_self, effort, sample_size
        ).collect()
        return {(row.query_id, row.id): row.turn for row in neighbours}

    ground_truth = collect_probe_ranks(BRUTE_FORCE)
    if not ground_truth:
        return SearchParams(recall=1.0)
    params = SearchParams(
        cells=int(
            np.quantile(
                list(ground_truth.values()), (1 + min_recall) / 2, method="higher"
            )
        )
        + 1
    )
    while True:
        params = replace(
            params,
            recall=len(ground_truth.keys() & collect_probe_ranks(params))
            / len(ground_truth),
        )
        if params.recall >= min_recall or params.beam is None:
            return params
        params = replace(
            params, beam=2 * params.beam if params.beam < MAX_BEAM_WIDTH else None
        )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
    effort: SearchParams | None = None,
    block_rows: int = 20_000,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, neighbour ID and exact ``score``.

    Ties are broken by lowest ID. Queries that share an ID are treated as one. Queries are cogrouped with shards in
    blocks of about ``block_rows``, so neither side is broadcast. If ``effort`` is omitted, ``tune_search_params``
    chooses it. The result is empty if there are no queries or the index is empty.
    """
    effort = effort or tune_search_params(
        index, queries, k, id_column, vector_column, exclude_self
    )
    ranked = _search_top_k(
        index,
        _filter_valid_vectors(queries, id_column, vector_column).distinct(),
        k,
        exclude_self,
        effort,
        block_rows,
    )
    return ranked.select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    ).distinct()


def recall(found: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours found, or 1 if there are none. Both inputs come from ``search_index``."""
    join_keys = found.drop("rank", "score").columns
    joined = ground_truth.join(
        found.select(*join_keys, F.lit(1).alias("found")), join_keys, "left"
    )
    return joined.selectExpr(
        "coalesce(try_divide(count(found), count(*)), 1.0)"
    ).first()[0]
