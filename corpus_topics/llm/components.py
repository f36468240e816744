"""Distributed connected components in a logarithmic number of iterations.

Every edge points from a ``node`` to a smaller ``parent``. Each iteration hash-partitions the edges
into groups of bounded size, contracts each group to stars, and then repoints each edge to its
grandparent (pointer jumping). These are the two steps of Kiveris et al., "Connected components in
MapReduce and beyond" (2014), with small-star generalized from one node's edges to a whole group's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_topics.operators.lookup import LookupTable
from corpus_topics.runtime import ScratchTable

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_GROUP = 2**19


class UnionFind:
    """Vectorized union-find over array indices."""

    def __init__(self, n: int) -> None:
        self._roots = np.arange(n)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair of indices. The root of a set is its smallest index."""
        roots = self._roots
        while (is_disjoint := roots[left] != roots[right]).any():
            left = roots[left[is_disjoint]]
            right = roots[right[is_disjoint]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots[:] = grandparents

    def links(self, nodes: np.ndarray) -> dict[str, np.ndarray]:
        """Return an edge between each non-root node and its root, with `nodes` giving their ids."""
        roots = nodes[self._roots]
        endpoints = np.sort([roots[roots != nodes], nodes[roots != nodes]], axis=0)
        return {"node": endpoints[1], "parent": endpoints[0]}


def connected_components(
    links: DataFrame, edges_per_group: int = EDGES_PER_GROUP
) -> DataFrame:
    """Return each connected ``node`` with the smallest node in its component as ``parent``.

    The smallest node itself has no row. Edges may be duplicated and point in either direction;
    self-loops and edges with a null endpoint are ignored. To avoid skew, a high-degree node's edges
    are spread across tasks: they are partitioned by both endpoints first, and later by neighbor.
    """
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    checkpoint = ScratchTable(links.select("node", "parent").dropna())
    links = checkpoint.rows
    partition_key = F.xxhash64("node", "parent")
    n_groups = max(parallelism, -(-links.count() // edges_per_group))
    while True:
        groups = links.withColumn(
            "group", F.pmod(partition_key, F.lit(n_groups))
        ).groupBy("group")
        stars = ScratchTable(groups.applyInArrow(_contract_edges, EDGE_SCHEMA))
        checkpoint.remove()
        unconverged = LookupTable.build(_find_unconverged_nodes(stars.rows), "parent")
        if unconverged.n_rows == 0:
            return stars.rows
        new_parent = F.coalesce("grandparent", "parent").alias("parent")
        links = unconverged.join(stars.rows, "left").select("node", new_parent)
        checkpoint = stars
        partition_key = F.xxhash64("node")


def _contract_edges(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["node"].to_numpy(), links["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    union_find = UnionFind(len(nodes))
    union_find.unite(*node_indices.reshape(2, -1))
    return pa.table(union_find.links(nodes))


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return the nodes that have multiple parents, or both a parent and children."""
    outgoing = links.select(
        F.col("node").alias("parent"), F.col("parent").alias("above")
    )
    endpoints = outgoing.unionByName(links.select("parent"), allowMissingColumns=True)
    nodes = endpoints.groupBy("parent").agg(
        F.min("above").alias("grandparent"), F.count("*").alias("n_links")
    )
    return nodes.filter(F.col("grandparent").isNotNull() & (F.col("n_links") > 1))
