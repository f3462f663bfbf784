"""Iterative graph algorithms on edge tables.

The ``scope`` columns identify independent graphs, such as one per date, which are all processed
together. Each iteration is a join and an aggregation with a map-side combine, so a high-degree
node's edges are never collected in one task. Each iteration is materialized to truncate lineage.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambist.functions.values import explode_rows
from cambist.operators.generic.joins import splittable_join
from cambist.sources.scratch import materialize


def connected_components(input_edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its component's minimum node.

    Returns the scope, ``node`` and ``component``. This is the alternating algorithm of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), which in practice needs a number
    of iterations that is logarithmic in the graph's diameter.
    """
    endpoints = (F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    canonical_edges = materialize(input_edges.select(*scope, *endpoints).distinct())
    edges = canonical_edges.filter(F.col("high") != F.col("low"))
    while not _is_star_forest(edges, scope):
        edges = materialize(_small_star(_large_star(edges, scope), scope))

    labels = [{"node": "high", "component": "low"}, {"node": "low", "component": "low"}]
    return (
        edges.unionByName(canonical_edges.filter(F.col("high") == F.col("low")))
        .select(*scope, explode_rows(labels))
        .groupBy(*scope, "node")
        .agg(F.min("component").alias("component"))
    )


def shortest_path_forest(
    edges: DataFrame,
    roots: DataFrame,
    scope: Sequence[str],
    extend: Mapping[str, Column],
) -> DataFrame:
    """Find the shortest path to each node from the best-ranked root that can reach it.

    ``edges`` run from ``node`` to ``neighbour`` and must include both directions. ``roots`` has
    a ``node``, a unique ``rank`` (lowest is best) and an initial value for each column in
    ``extend``. ``extend`` maps each such column to the expression that updates it along an edge,
    in terms of its previous value and the edge's columns.

    Returns the scope, ``node``, ``rank``, ``hops``, ``via`` and those columns. Ties between paths
    are broken by the smallest ``via``. There is one iteration per hop, and each prunes the edges
    into settled nodes, meaning those already reached from the best root.
    """
    label_cols = ["rank", "hops", "via", *extend]

    def select_best_labels(candidates: DataFrame) -> DataFrame:
        best = candidates.groupBy(*scope, "node").agg(
            F.min(F.struct(*label_cols)).alias("label")
        )
        return best.select(*scope, "node", "label.*")

    null_via = F.lit(None).cast(roots.schema["node"].dataType)
    root_labels = roots.withColumns({"hops": F.lit(0), "via": null_via})
    levels = [materialize(root_labels.select(*scope, "node", *label_cols))]
    best_ranks = materialize(levels[0].groupBy(*scope).agg(F.min("rank").alias("rank")))
    while not levels[-1].isEmpty():
        outgoing = levels[-1].join(edges, [*scope, "node"])
        candidates = outgoing.select(
            *scope,
            F.col("neighbour").alias("node"),
            "rank",
            (F.col("hops") + 1).alias("hops"),
            F.col("node").alias("via"),
            *(value.alias(name) for name, value in extend.items()),
        )
        # Edges are symmetric, so a neighbour with an equal or better rank is in the last two levels.
        existing = reduce(DataFrame.unionByName, levels[-2:])
        existing = existing.select(*scope, "node", F.col("rank").alias("held_rank"))
        is_dominated = F.col("rank") >= F.col("held_rank")
        improved = splittable_join(
            candidates, existing, [*scope, "node"], "left_anti", is_dominated
        )
        levels.append(materialize(select_best_labels(improved)))

        reached = levels[-1].unionByName(levels[-2])
        settled = splittable_join(reached, best_ranks, [*scope, "rank"], "left_semi")
        settled = settled.select(*scope, F.col("node").alias("neighbour"))
        edges = materialize(
            splittable_join(edges, settled, [*scope, "neighbour"], "left_anti")
        )
        if edges.isEmpty():
            break
    return select_best_labels(reduce(DataFrame.unionByName, levels))


def local_shortest_path_forest(
    node: np.ndarray, neighbour: np.ndarray, rank: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the :func:`shortest_path_forest` search in memory, for one scope that fits in a task.

    Nodes are indexed from 0 in sort order, and each is a root with a unique zero-based ``rank``.
    Returns each node's hop count and the index of its parent edge, which is -1 for a root.
    Among parallel edges, the first is used.
    """
    num_nodes = len(rank)
    # Encode the root's rank and the hop count in one integer, so the minimum label is the best.
    label = rank.astype(np.int64) * num_nodes
    improved = np.ones(num_nodes, bool)
    while improved.any():
        prev_label = label.copy()
        outgoing = improved[node]
        np.minimum.at(label, neighbour[outgoing], prev_label[node[outgoing]] + 1)
        improved = label < prev_label

    path_edges = np.flatnonzero(label[node] + 1 == label[neighbour])
    path_edges = path_edges[np.argsort(node[path_edges], kind="stable")]
    reached, first_index = np.unique(neighbour[path_edges], return_index=True)
    parent_edge = np.full(num_nodes, -1)
    parent_edge[reached] = path_edges[first_index]
    return label % num_nodes, parent_edge


def _min_neighbours(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.groupBy(*scope, "high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges, scope).withColumnRenamed("high", "low")
    joined = splittable_join(edges, min_neighbours, [*scope, "low"], "left")
    return joined.select(
        *scope, "high", F.coalesce("least", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    member = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = splittable_join(edges, _min_neighbours(edges, scope), [*scope, "high"])
    return joined.select(
        *scope, member.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = [
        {"node": "high", "is_high": F.lit(True)},
        {"node": "low", "is_high": F.lit(False)},
    ]
    nodes = edges.select(*scope, explode_rows(endpoints)).groupBy(*scope, "node")
    is_unsettled = F.bool_or("is_high") & (F.count("*") > 1)
    return nodes.agg(is_unsettled.alias("unsettled")).filter("unsettled").isEmpty()
