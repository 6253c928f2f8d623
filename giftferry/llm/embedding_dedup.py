"""Deduplicate embeddings by cosine similarity, keeping one id per group of near duplicates.

A *link* is a pair of vectors whose cosine similarity reaches the threshold. Spherical k-means assigns each vector to a
home cell. A vector also queries every cell whose boundary lies within a margin of it, and blocked matrix products
compare a cell's members with its queries. The margin is calibrated as the smallest that reaches the target recall.

Vectors within half the threshold angle of their centroid form the cell's *core* and are all linked to each other. They
are counted rather than compared, so even a very large group of near duplicates takes linear time. Each cell is
therefore split into two *buckets* (the ``arena`` column): ``2 * cell + 1`` for the core and ``2 * cell`` for the rest.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftferry.functions.columns import as_column
from giftferry.llm.ragged import as_lists, lengths_to_offsets
from giftferry.llm.spherical_kmeans import (
    l2_normalize,
    fit_centroids,
    nearest_cells,
    read_vectors,
    sample_unit_vectors,
    row_chunks,
)
from giftferry.llm.tasks import Batches, broadcast_value, stage, sum_over_partitions
from giftferry.operators.graph import connected_components
from giftferry.operators.lookups import drop_matching, lookup
from giftferry.operators.ranking import first_per_group

log = logging.getLogger(__name__)

# Tolerance larger than the rounding error of any cosine.
_EPSILON = 1e-9
# Number of margin increments to try between zero and the lossless margin.
_MARGIN_STEPS = 128
_NEIGHBOURS_PER_PROBE = 8


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold and tuning parameters for the near-duplicate search.

    Attributes:
        min_cosine: Minimum cosine similarity (inclusive) for two vectors to be linked.
        recall: Target fraction of links to find, even for pairs right at ``min_cosine``; more similar pairs are
            missed far less often. At 1 no link is missed, but vectors may query a large fraction of all cells.
        recall_probes: Number of sampled vectors compared with all others to measure recall.
        sample_per_cell: Approximate number of training vectors per centroid.
        rounds: Number of k-means iterations.
        block_rows: Approximate number of vectors on each side of a task's comparison. Larger cells are split into
            blocks.
    """

    min_cosine: float = 0.95
    recall: float = 0.97
    recall_probes: int = 512
    sample_per_cell: int = 64
    rounds: int = 3
    block_rows: int = 8192

    def __post_init__(self):
        if not (0 < self.min_cosine < 1 and 0 < self.recall <= 1):
            raise ValueError(
                "min_cosine must lie between 0 and 1, and recall above 0 and at most 1"
            )
        if min(self.recall_probes, self.sample_per_cell, self.block_rows) < 1:
            raise ValueError(
                "recall_probes, sample_per_cell and block_rows must be at least 1"
            )

    @property
    def angle(self) -> float:
        return math.acos(self.min_cosine)


@dataclass(frozen=True)
class CellModel:
    """Fitted centroids, the boundary margin within which a vector queries another cell, and the measured recall."""

    centroids: np.ndarray
    margin: float
    recall: float


def _required_margins(
    query: np.ndarray, others: np.ndarray, centre: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Pair ``query`` with each of ``others`` and return the smaller distance to the boundary between their cells."""
    normals = centre - centres
    distances = np.minimum(normals @ query, -np.einsum("ij,ij->i", normals, others))
    return distances / np.maximum(np.linalg.norm(normals, axis=1), _EPSILON)


def fit_cells(vectors: DataFrame, config: CosineSearchConfig) -> CellModel:
    """Fit about ``sqrt(n)`` cells to the output of ``distinct_vectors`` and calibrate the margin to the target recall.

    The target must be met on two sets of pairs: the probes' true links, found by brute force, and synthetic neighbours
    generated at exactly the threshold angle, which represent links that such a small sample would miss.
    """
    n_vectors, width = vectors.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    centroids = fit_centroids(
        vectors,
        n_vectors,
        width,
        math.isqrt(n_vectors),
        config.min_cosine,
        config.sample_per_cell,
        config.rounds,
    )
    probes = sample_unit_vectors(vectors, n_vectors, width, config.recall_probes)
    # If a hyperplane separates two linked vectors, at least one of them is within this distance of it.
    lossless_margin = math.sin(config.angle / 2)
    if config.recall == 1 or not len(probes):
        return CellModel(centroids, lossless_margin, 1.0)

    def bin_margins(margins: np.ndarray) -> np.ndarray:
        bins = np.ceil(margins / lossless_margin * _MARGIN_STEPS).clip(0, _MARGIN_STEPS)
        return np.bincount(bins.astype(int), minlength=_MARGIN_STEPS + 1)

    shape = (len(probes), _MARGIN_STEPS + 1)
    probe_centroids = centroids[nearest_cells(probes, centroids)]
    broadcast = broadcast_value(
        vectors.sparkSession, (centroids, probes, probe_centroids)
    )

    def count_links_by_margin(batches: Batches) -> np.ndarray:
        (centres, queries, query_centres), counts = broadcast.value, np.zeros(shape)
        for batch in batches:
            unit_vectors = l2_normalize(read_vectors(batch["vector"], width)[0])
            for chunk in (
                unit_vectors[rows]
                for rows in row_chunks(len(unit_vectors), len(queries))
            ):
                cosines = queries @ chunk.T
                linked = (cosines >= config.min_cosine) & (cosines < 1 - _EPSILON)
                hits = chunk[linked.any(axis=0)]
                linked = linked[:, linked.any(axis=0)]
                hit_centres = centres[nearest_cells(hits, centres)]
                for i in np.flatnonzero(linked.any(axis=1)):
                    mask = linked[i]
                    counts[i] += bin_margins(
                        _required_margins(
                            queries[i], hits[mask], query_centres[i], hit_centres[mask]
                        )
                    )
        return counts

    synthetic_counts = np.zeros(shape)
    rng = np.random.default_rng(0)
    for i, probe in enumerate(probes if width > 1 else []):
        noise = rng.standard_normal((_NEIGHBOURS_PER_PROBE, width))
        rotated = config.min_cosine * probe + math.sin(config.angle) * l2_normalize(
            noise - np.outer(noise @ probe, probe)
        )
        synthetic_counts[i] = bin_margins(
            _required_margins(
                probe,
                rotated,
                probe_centroids[i],
                centroids[nearest_cells(rotated, centroids)],
            )
        )

    measured_recall = _recall_by_margin(
        sum_over_partitions(vectors.select("vector"), count_links_by_margin, shape)
    )
    step = int(
        np.argmax(
            np.minimum(measured_recall, _recall_by_margin(synthetic_counts))
            >= config.recall
        )
    )
    return CellModel(
        centroids, lossless_margin * step / _MARGIN_STEPS, float(measured_recall[step])
    )


def _recall_by_margin(counts: np.ndarray) -> np.ndarray:
    """Return the recall at each margin, macro-averaged over probes so that one large group cannot dominate."""
    cumulative = counts[counts.any(axis=1)].cumsum(axis=1)
    return (
        (cumulative / cumulative[:, -1:]).mean(axis=0)
        if len(cumulative)
        else np.ones(counts.shape[1])
    )


def _assign_buckets(
    unit_vectors: np.ndarray, cells: CellModel, angle: float
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each vector's home bucket and the buckets it queries, which include its home unless that is a core."""
    cosines = unit_vectors @ cells.centroids.T
    rows = np.arange(len(unit_vectors))
    home = cosines.argmax(axis=1)
    home_cosine = cosines[rows, home]
    in_core = home_cosine >= math.cos(angle / 2) + _EPSILON
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * cells.centroids[home] @ cells.centroids.T, 0)
    )
    within_margin = (
        home_cosine[:, None] - cosines <= cells.margin * centroid_distances + _EPSILON
    )
    within_margin[rows, home] = ~in_core
    reaches_core = within_margin & (cosines >= math.cos(1.5 * angle) - _EPSILON)
    query_mask = np.stack([within_margin, reaches_core], axis=2).reshape(
        len(unit_vectors), -1
    )
    return 2 * home + in_core, as_lists(
        np.nonzero(query_mask)[1], lengths_to_offsets(query_mask.sum(axis=1))
    )


def _with_buckets(vectors: DataFrame, cells: CellModel, angle: float) -> DataFrame:
    """Drop invalid vectors and add each vector's ``home`` bucket and the buckets it queries (``visits``)."""
    broadcast = broadcast_value(vectors.sparkSession, cells)

    def add_bucket_columns(batches: Batches) -> Batches:
        n_cells, width = broadcast.value.centroids.shape
        for batch in batches:
            matrix, is_valid = read_vectors(batch["vector"], width)
            valid_batch = batch.filter(is_valid)
            for rows in row_chunks(len(matrix), n_cells):
                home, query_buckets = _assign_buckets(
                    l2_normalize(matrix[rows]), broadcast.value, angle
                )
                yield valid_batch[rows].append_column(
                    "home", pa.array(home)
                ).append_column("visits", query_buckets)

    return vectors.mapInArrow(
        add_bucket_columns, f"{vectors.schema.toDDL()}, home long, visits array<long>"
    )


def deal_tiles(placed: DataFrame, block_rows: int) -> DataFrame:
    """Explode each vector into one row per ``tile`` that needs it.

    A tile pairs one block of a bucket's members with one block of its queries.
    """
    exploded = placed.selectExpr(
        "*", "explode(array_union(array(home), visits)) AS arena"
    )
    grid_sizes = exploded.groupBy("arena").agg(
        F.expr(f"ceil(count_if(arena = home) / {block_rows}) AS height"),
        F.expr(
            f"ceil(count_if(array_contains(visits, arena)) / {block_rows}) AS breadth"
        ),
    )
    # Small enough to broadcast: there are at most two buckets per centroid.
    with_blocks = exploded.join(
        F.broadcast(grid_sizes.filter("height > 0 AND breadth > 0")), "arena"
    ).selectExpr(
        "*",
        "if(arena = home, pmod(high, height), NULL) AS x",
        "if(array_contains(visits, arena), pmod(low, breadth), NULL) AS y",
    )
    member_tiles = "coalesce(sequence(x * breadth, x * breadth + breadth - 1), array())"
    query_tiles = "coalesce(sequence(y, y + (height - 1) * breadth, breadth), array())"
    return with_blocks.selectExpr(
        "*", f"explode(array_union({member_tiles}, {query_tiles})) AS tile"
    ).selectExpr(
        *("arena", "tile", "high", "low", "id", "copies", "vector", "home"),
        "if(tile div breadth = x, visits, NULL) AS host_visits",
        "tile % breadth <=> y AS is_visitor",
    )


def _merge_components(
    labels: np.ndarray, linked: np.ndarray, members: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Merge the labels of linked vectors. Each pass follows one link per vector, so no full edge list is built."""
    while (unmerged := linked & (labels[members, None] != labels[queries])).any():
        rows = unmerged.any(axis=1)
        columns = unmerged.any(axis=0)
        left = labels[
            np.concatenate([members[rows], members[unmerged.argmax(axis=0)[columns]]])
        ]
        right = labels[
            np.concatenate([queries[unmerged.argmax(axis=1)[rows]], queries[columns]])
        ]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _compare_tile(tile: pa.Table, width: int, min_cosine: float) -> pa.Table:
    """Return each linked vector's link count in this tile (``links``) and a representative id for its ``group``.

    A member counts all queries linked to it. To avoid double counting, a query counts a member only if that member
    does not also query its home bucket.
    """
    matrix = read_vectors(tile["vector"], width)[0]
    norms = np.linalg.norm(matrix, axis=1)
    unit_vectors = l2_normalize(matrix)
    ids, copies, home_buckets = (
        tile[name].to_numpy() for name in ("id", "copies", "home")
    )
    query_buckets = tile["host_visits"].combine_chunks()
    all_members = np.flatnonzero(query_buckets.is_valid())
    all_queries = np.flatnonzero(tile["is_visitor"])
    links = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    query_matrix = unit_vectors[all_queries].T

    for members in (
        all_members[rows] for rows in row_chunks(len(all_members), len(all_queries))
    ):
        cosines = unit_vectors[members] @ query_matrix
        is_candidate = (cosines >= min_cosine - _EPSILON) & (
            members[:, None] != all_queries
        )
        rows, columns = is_candidate.any(axis=1), is_candidate.any(axis=0)
        members = members[rows]
        queries = all_queries[columns]
        linked = is_candidate[np.ix_(rows, columns)]
        # Rounding in a matrix product depends on its shape, so recompute borderline pairs individually.
        for row, column in np.argwhere(
            linked & (cosines[np.ix_(rows, columns)] < min_cosine + _EPSILON)
        ):
            a, b = members[row], queries[column]
            linked[row, column] = (
                math.fsum(matrix[a] * matrix[b]) / (norms[a] * norms[b]) >= min_cosine
            )

        buckets, bucket_idx = np.unique(home_buckets[queries], return_inverse=True)
        member_targets = query_buckets.take(members)
        is_queried = np.zeros((len(members), len(buckets) + 1), bool)
        positions = pc.index_in(member_targets.flatten(), pa.array(buckets)).fill_null(
            len(buckets)
        )
        is_queried[
            member_targets.value_parent_indices().to_numpy(), positions.to_numpy()
        ] = True
        links[members] += linked @ copies[queries]
        links[queries] += copies[members] @ (linked & ~is_queried[:, bucket_idx])
        labels = _merge_components(labels, linked, members, queries)

    result = pa.table(
        {
            "high": tile["high"],
            "low": tile["low"],
            "id": ids,
            "links": links,
            "group": ids[labels],
        }
    )
    return result.filter((links > 0) | (ids[labels] != ids))


def _with_vector_digest(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = embeddings.select(
        as_column(id_column).cast("long").alias("id"),
        as_column(vector_column).alias("vector"),
    )
    hashes = (
        f"if(id IS NULL, NULL, xxhash64('{half}', size(vector), vector)) AS {half}"
        for half in ("high", "low")
    )
    return df.selectExpr("*", *hashes)


def distinct_vectors(
    embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Materialize each distinct ``vector`` with its lowest ``id``, its row count (``copies``) and a 128-bit digest."""
    groups = (
        _with_vector_digest(embeddings, id_column, vector_column)
        .filter("id IS NOT NULL")
        .groupBy("high", "low")
    )
    deduped = groups.agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    )
    return stage(deduped.withColumn("draw", F.shiftrightunsigned("high", 11) / 2.0**53))


def near_duplicate_vectors(
    embeddings: DataFrame,
    config: CosineSearchConfig = CosineSearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links`` (the number of other rows linked to it), ``component_id`` and ``kept`` flag.

    ``component_id`` is the lowest id in the connected component, and the row with that id is kept. Cosines are computed
    in double precision and the threshold is inclusive; pairs below it are never linked. Identical vectors always are.

    A row has no links, and is kept, if its id is null or its vector is null, empty, zero or contains a null or
    non-finite value. Vectors shorter than the longest are zero-padded. Duplicate rows are counted individually, and
    rows with the same id share a component. Empty input produces an empty result.
    """
    vectors = distinct_vectors(embeddings, id_column, vector_column)
    cells = fit_cells(vectors, config)
    log.info(
        "%d cells, margin %.4f, measured recall %.4f",
        len(cells.centroids),
        cells.margin,
        cells.recall,
    )
    bucketed = stage(_with_buckets(vectors.drop("draw"), cells, config.angle))
    width = cells.centroids.shape[1]

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, width, config.min_cosine)

    tiles = deal_tiles(bucketed, config.block_rows).groupBy("arena", "tile")
    tile_links = tiles.applyInArrow(
        compare, "high long, low long, id long, links long, group long"
    )
    cores = (
        bucketed.filter("home % 2 = 1")
        .groupBy("home")
        .agg(F.sum("copies").alias("size"), F.min("id").alias("first"))
    )
    implied_links = bucketed.join(F.broadcast(cores), "home", "left").selectExpr(
        "high",
        "low",
        "id",
        "coalesce(size, copies) - 1 AS links",
        "coalesce(first, id) AS group",
    )
    all_links = stage(tile_links.unionByName(implied_links.filter("links > 0")))

    totals = all_links.groupBy("high", "low").agg(
        F.sum("links").alias("links"), F.min("id").alias("first")
    )
    with_totals = lookup(
        _with_vector_digest(embeddings, id_column, vector_column),
        totals,
        ["high", "low"],
    )
    components = connected_components(all_links, "id", "group").select(
        "node", "component"
    )
    component = F.coalesce("component", "node")
    return lookup(
        with_totals.withColumn("node", F.coalesce("first", "id")), components, "node"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicate_vectors(
    embeddings: DataFrame,
    config: CosineSearchConfig = CosineSearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    merit_column: str | None = None,
) -> DataFrame:
    """Keep the rows of one id per ``near_duplicate_vectors`` component, preserving all columns.

    The id with the highest value in ``merit_column``, such as a quality score or a date, is kept; nulls rank last. On
    ties, or without ``merit_column``, the lowest id is kept. Rows with a null id are always kept.
    """
    flagged = near_duplicate_vectors(embeddings, config, id_column, vector_column).toDF(
        "id", "links", "group", "kept"
    )
    if merit_column is None:
        return drop_matching(embeddings, flagged.filter("NOT kept"), {id_column: "id"})
    linked = stage(flagged.filter("links > 0").select("id", "group").distinct())
    scores = embeddings.select(
        as_column(id_column).cast("long").alias("id"),
        as_column(merit_column).alias("merit"),
    )
    best = first_per_group(
        lookup(scores, linked, "id", "inner"),
        "group",
        [F.desc_nulls_last("merit"), "id"],
    )
    return drop_matching(
        embeddings, drop_matching(linked, best, "id"), {id_column: "id"}
    )
