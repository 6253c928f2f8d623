"""Connected components and pointer chain resolution at any depth, in O(log depth) iterations.

Each iteration is materialized to the shared scratch directory, so losing an executor recomputes only one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftferry.functions.columns import project, union_all
from giftferry.operators.lookups import keep_matching, lookup
from giftferry.sources.storage import materialize


def _distinct_edges(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(a AS node, b AS neighbour), struct(b AS node, a AS neighbour)))"
    )


def _assign_representatives(edges: DataFrame) -> DataFrame:
    """Assign each node a representative by hopping twice to the lowest hash among a node and its neighbours.

    Ordering by hash avoids slow convergence on chains of sorted ids.
    """
    min_neighbour = "min(struct(xxhash64(neighbour) AS hash, neighbour AS id))"
    parents = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.expr(
                f"least({min_neighbour}, struct(xxhash64(node) AS hash, node AS id)).id AS choice"
            )
        )
    )
    return lookup(parents, parents.toDF("choice", "leader"), "choice", "inner").select(
        "node", "leader"
    )


def connected_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (the lowest id in it), ``size`` and ``degree``.

    Edge direction, duplicate edges, self-loops and nulls are ignored. Each iteration contracts every node into a
    nearby representative and keeps only edges between different representatives, so the graph shrinks geometrically
    and converged components drop out. Adjacency lists are never collected: skew from high-degree nodes is handled by
    partial aggregation and by ``lookup``.
    """
    edges = remaining = materialize(_distinct_edges(project(pairs, a=left, b=right)))
    levels = []
    while not levels or not remaining.isEmpty():
        leaders = materialize(_assign_representatives(remaining))
        levels.append(leaders)
        left_mapped = lookup(
            remaining.toDF("old_a", "old_b"),
            leaders.toDF("old_a", "a"),
            "old_a",
            "inner",
        )
        remaining = materialize(
            _distinct_edges(
                lookup(left_mapped, leaders.toDF("old_b", "b"), "old_b", "inner")
            )
        )

    roots = levels.pop().toDF("node", "root")
    for leaders in reversed(levels):
        roots = lookup(leaders, roots, {"leader": "node"}).selectExpr(
            "node", "coalesce(root, leader) AS root"
        )
    roots = materialize(roots)

    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    degrees = _symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("degree"))
    labelled = lookup(roots.join(degrees, "node"), components, "root", "inner")
    return labelled.select("node", "component", "size", "degree")


def resolve_pointer_chains(links: DataFrame, node: str, pointer: str) -> DataFrame:
    """Resolve each node (unique, with a non-null pointer) to its terminal id, the first one without a pointer.

    Returns ``node``, ``last`` and ``hops``; the last two are null for a path that never terminates. Each iteration
    doubles the length of the unresolved paths (pointer jumping). The shortest finite path always resolves, so once an
    iteration resolves none, all remaining paths lead into a cycle.
    """
    edges = project(links, node=node, last=pointer, hops=F.lit(1).cast("long"))
    flagged = lookup(edges, project(edges, last="node", _continues=F.lit(True)), "last")
    first_hop = materialize(
        flagged.selectExpr("node", "last", "hops", "_continues IS NULL AS closed")
    )

    resolved = [first_hop.filter("closed")]
    unresolved = first_hop.filter("NOT closed")
    # Most paths end after one hop and no other path leads to them, so later iterations can skip them.
    reachable = [materialize(keep_matching(resolved[0], unresolved, {"node": "last"}))]
    while not reachable[-1].isEmpty():
        successors = union_all([unresolved, *reachable]).toDF(
            "last", "_last", "_hops", "_closed"
        )
        extended = lookup(unresolved, successors, "last", "inner")
        paths = materialize(
            extended.selectExpr(
                "node", "_last AS last", "hops + _hops AS hops", "_closed AS closed"
            )
        )
        unresolved = paths.filter("NOT closed")
        resolved.append(paths.filter("closed"))
        reachable.append(resolved[-1])
    return (
        union_all(resolved)
        .drop("closed")
        .unionByName(unresolved.select("node"), allowMissingColumns=True)
    )
