"""Connected components of a graph of any size, by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a minimum per node and a
join, so a high-degree node is pre-aggregated and its skewed join is split. Between steps, every task contracts
the edges in its own partition, which saves most of the iterations on shallow duplicate graphs.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from shelflift.llm.runtime import Batches, Columns, map_batches, materialize
from shelflift.operators.joins import lookup_join

_BATCHES_PER_CONTRACTION = 100


class UnionFind:
    """Disjoint sets over the integers below ``size``. The root of each set is its smallest member."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges as two long columns.

    Root nodes are omitted from the result. Edges with a null endpoint are ignored.
    """
    endpoints = edges_df.toDF("a", "b").filter("a != b")
    edges = endpoints.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    while True:
        edges = materialize(
            map_batches(edges.distinct(), _contract_local_edges, "node long, root long")
        )
        if _is_star_forest(edges):
            return edges.distinct()
        edges = _small_star(_large_star(edges))


def _contract_local_edges(batches: Batches) -> Iterator[Columns]:
    while buffered := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        edges = pa.concat_batches(buffered)
        nodes, endpoints = np.unique(
            np.concatenate([edges["node"], edges["root"]]), return_inverse=True
        )
        union_find = UnionFind(len(nodes))
        union_find.unite(*endpoints.reshape(2, -1))
        roots = nodes[union_find.roots]
        yield {"node": nodes[nodes != roots], "root": roots[nodes != roots]}


def _is_star_forest(edges: DataFrame) -> bool:
    node_roots = edges.union(edges.select("root", "root"))
    return (
        node_roots.groupBy("node")
        .agg((F.min("root") < F.max("root")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return lookup_join(edges, _get_min_neighbours(edges), "node").select(
        new_node.alias("node"), col("lowest").alias("root")
    )
