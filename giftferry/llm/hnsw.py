"""Per-shard hierarchical navigable small-world (HNSW) graph for inner-product search (Malkov and Yashunin, 2018).

Nodes arrive in random order and layer ``l`` holds the first ``n / links**l`` of them, which is equivalent to assigning
levels at random. Each layer is a flat array with a fixed number of neighbour slots per node; -1 marks an empty slot.
Searches and insertions run in batches so that NumPy can vectorize each step.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from giftferry.llm.ragged import row_indices, run_offsets

BATCH = 256
# Number of top-scoring unexpanded nodes that each search expands per step.
EXPANSIONS = 4
# Visited-table slots per beam entry, for each search. Does not affect results.
SEEN_PER_BEAM = 128


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of the ``count`` highest scores in each row, in no particular order."""
    return np.argpartition(-scores, min(count, scores.shape[1]) - 1, axis=1)[:, :count]


class _VisitedTable:
    """A direct-mapped cache of visited nodes for each search, sized by the beam width rather than the graph.

    A node's low bits select its slot, which stores its high bits as a tag. A collision evicts the previous node.
    """

    def __init__(self, n_searches: int, n_nodes: int, beam: int):
        self._bits = (min(n_nodes, SEEN_PER_BEAM * beam) - 1).bit_length()
        self._tags = np.zeros(
            n_searches << self._bits, np.min_scalar_type((n_nodes >> self._bits) + 1)
        )

    def meet(
        self, search_ids: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Mark ``nodes`` as visited. Return masks of those not in the table and those that may have been evicted."""
        slots = search_ids << self._bits | nodes & ((1 << self._bits) - 1)
        old_tags = self._tags.take(slots)
        tags = ((nodes >> self._bits) + 1).astype(self._tags.dtype)
        self._tags[slots] = tags
        return old_tags != tags, old_tags != 0


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run a best-first search from each query's entry point and return the top ``beam`` nodes, padded with -1."""
    active = np.arange(len(queries))
    visited = _VisitedTable(len(queries), len(layer), beam)
    visited.meet(active, entry_points)
    nodes, scores = np.full((len(queries), beam), -1, np.int32), np.full(
        (len(queries), beam), -np.inf, vectors.dtype
    )
    nodes[:, 0], scores[:, 0] = entry_points, np.einsum(
        "ij,ij->i", vectors[entry_points], queries
    )
    frontier, results = nodes >= 0, nodes.copy()

    while len(active):
        rows = np.arange(len(active))[:, None]
        best = _top_k_indices(np.where(frontier, scores, -np.inf), EXPANSIONS)
        neighbours = np.where(
            frontier[rows, best][:, :, None], layer[nodes[rows, best]], -1
        )
        frontier[rows, best] = False
        neighbours = np.sort(neighbours.reshape(len(active), -1))
        unique_idx = np.flatnonzero(np.diff(neighbours, prepend=np.int32(-1)) > 0)
        row, candidates = unique_idx // neighbours.shape[1], neighbours.take(unique_idx)
        is_new, maybe_evicted = visited.meet(active[row], candidates)
        row, candidates, maybe_evicted = (
            values.compress(is_new) for values in (row, candidates, maybe_evicted)
        )

        candidate_scores = np.einsum(
            "ij,ij->i", vectors.take(candidates, 0), queries.take(active[row], 0)
        )
        # An evicted node is either still in the beam or scores no higher than the beam's worst node.
        accepted = candidate_scores > scores.min(axis=1)[row]
        to_recheck = np.flatnonzero(accepted & maybe_evicted)
        accepted[to_recheck] = (
            nodes[row[to_recheck]] != candidates[to_recheck, None]
        ).all(axis=1)
        n_accepted = np.bincount(row[accepted], minlength=len(active))
        filled = np.arange(n_accepted.max()) < n_accepted[:, None]
        new_scores, new_nodes = np.full(filled.shape, -np.inf, scores.dtype), np.full(
            filled.shape, -1, np.int32
        )
        new_scores[filled], new_nodes[filled] = (
            candidate_scores[accepted],
            candidates[accepted],
        )

        merged = [
            np.hstack(pair)
            for pair in ((scores, new_scores), (nodes, new_nodes), (frontier, filled))
        ]
        top_idx = _top_k_indices(merged[0], beam) + rows * merged[0].shape[1]
        has_frontier = merged[2].take(top_idx).any(axis=1)
        results[active[~has_frontier]] = merged[1].take(top_idx[~has_frontier])
        active, top_idx = active[has_frontier], top_idx[has_frontier]
        scores, nodes, frontier = (values.take(top_idx) for values in merged)
    return results


def _greedy_descent(
    vectors: np.ndarray, upper_layers: Sequence[np.ndarray], queries: np.ndarray
) -> np.ndarray:
    """Greedily descend the upper layers and return each query's entry point for the layer below."""
    entry_points = np.zeros(len(queries), np.int64)
    for layer in reversed(upper_layers):
        entry_points = _search_layer(vectors, layer, queries, entry_points, 1)[:, 0]
    return entry_points


def _select_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select ``count`` neighbours per node, preferring candidates closer to it than to any already selected neighbour.

    Candidates are considered nearest first. This diversity heuristic preserves links that lead out of a tight cluster.
    """
    rows = np.arange(len(nodes))[:, None]
    candidate_vectors = vectors[candidates]
    scores = np.where(
        candidates >= 0,
        np.einsum("ijk,ik->ij", candidate_vectors, vectors[nodes]),
        -np.inf,
    )
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > scores[:, None, :]
    )
    preferred = np.zeros(candidates.shape, bool)
    dominated = candidates < 0
    for column in np.argsort(-scores, axis=1).T:
        eligible = np.flatnonzero(~dominated[rows[:, 0], column])
        preferred[eligible, column[eligible]] = True
        dominated[eligible] |= dominates[eligible, column[eligible]]
    return candidates[rows, np.lexsort((-scores, ~preferred))[:, :count]]


def _add_reverse_links(
    vectors: np.ndarray, layer: np.ndarray, nodes: np.ndarray
) -> None:
    """Add a reverse link for each link of the new ``nodes``, pruning any neighbour list that overflows."""
    source, slot = np.nonzero(layer[nodes] >= 0)
    order = np.argsort(layer[nodes[source], slot], kind="stable")
    sources = nodes[source[order]]
    targets = layer[nodes[source], slot][order]
    offsets = run_offsets(targets)
    targets = targets[offsets[:-1]]
    n_incoming = np.diff(offsets)
    row = row_indices(offsets)
    incoming = np.full((len(targets), n_incoming.max(initial=0)), -1)
    incoming[row, np.arange(len(row)) - offsets[row]] = sources

    width = layer.shape[1]
    candidates = -np.sort(-np.hstack([layer[targets], incoming]), axis=1)
    counts = np.count_nonzero(candidates >= 0, axis=1)
    layer[targets] = candidates[:, :width]
    overfull = np.flatnonzero(counts > width)
    overfull = overfull[np.argsort(counts[overfull], kind="stable")]
    for start in range(0, len(overfull), BATCH):
        rows = overfull[start : start + BATCH]
        layer[targets[rows]] = _select_neighbours(
            vectors, targets[rows], candidates[rows, : counts[rows[-1]]], width
        )


def build_graph(vectors: np.ndarray, links: int, beam: int) -> list[np.ndarray]:
    """Build the HNSW graph over ``vectors`` and return its layers, bottom first.

    Each new node gets ``links`` neighbours, and reverse links can raise its degree to ``2 * links``.
    """
    sizes = [len(vectors)]
    while sizes[-1] > 2 * links:
        sizes.append(sizes[-1] // links)

    layers = []
    for size in reversed(sizes):
        layer = np.full((size, 2 * links), -1, np.int32)
        start = 1
        while start < size:
            nodes = np.arange(start, min(start + min(max(start, links), BATCH), size))
            entries = _greedy_descent(vectors, layers, vectors[nodes])
            nearest = _search_layer(
                vectors,
                layer[:start],
                vectors[nodes],
                np.where(entries < start, entries, 0),
                beam,
            )
            # Earlier nodes in the same batch are not yet reachable through the graph, so compare them directly.
            peers = nodes[
                _top_k_indices(
                    np.where(
                        nodes < nodes[:, None],
                        vectors[nodes] @ vectors[nodes].T,
                        -np.inf,
                    ),
                    links,
                )
            ]
            candidates = np.hstack(
                [nearest, np.where(peers < nodes[:, None], peers, -1)]
            )
            layer[nodes, :links] = _select_neighbours(vectors, nodes, candidates, links)
            _add_reverse_links(vectors, layer, nodes)
            start += len(nodes)
        layers.insert(0, layer)
    return layers


def search_graph(
    vectors: np.ndarray, layers: Sequence[np.ndarray], queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return up to ``beam`` approximate nearest neighbours by inner product for each query, padded with -1."""
    return _search_layer(
        vectors, layers[0], queries, _greedy_descent(vectors, layers[1:], queries), beam
    )
