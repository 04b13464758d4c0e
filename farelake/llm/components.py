"""Connected components using distributed union-find.

In each pass, every task reduces its edges to a spanning forest, followed by pointer jumping. A task emits at most one
edge per vertex, so no task has to process all edges of a high-degree vertex or all members of a component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farelake.llm.batches import Batches, rebatch, map_batches
from farelake.operators.joins import skew_join, broadcast_if_small
from farelake.session import Scratch

LINK_SCHEMA = "vertex long, parent long"
JUMPS_PER_PASS = 3
_LINK_BYTES_PER_CHUNK = 16 * 2**20


class UnionFind:
    """Disjoint sets over the distinct values of an array. Elements are addressed by array index."""

    def __init__(self, values: np.ndarray):
        self._values, self._index = np.unique(values, return_inverse=True)
        self._root = np.arange(len(self._values))

    def roots(self, indices: np.ndarray) -> np.ndarray:
        """Return the root for each index. Roots are equal if and only if the elements are in the same set."""
        return self._root[self._index[indices]]

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets for each pair of indices."""
        left, right = self.roots(left), self.roots(right)
        while (is_disjoint := left != right).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents
            left, right = self._root[left], self._root[right]

    def forest(self) -> pa.RecordBatch:
        """Return an edge from each value to the minimum of its set, excluding self-loops."""
        root_values = self._values[self._root]
        has_parent = root_values != self._values
        return pa.record_batch(
            {"vertex": self._values[has_parent], "parent": root_values[has_parent]}
        )


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return `vertex` and `component` (the smallest reachable vertex) for every non-root vertex.

    `edges` has two long columns, in either order. Duplicate edges, self-loops and edges with a null endpoint have no
    effect. Edges are shuffled by the first column, so tasks that produce many for one vertex should reduce them with
    `spanning_forests` first. The result is stored in `scratch`.
    """
    forest = scratch.store(_merge_parents(edges.toDF("vertex", "parent").dropna()))
    while any(violations := _check_forest(forest)):
        parents = (
            scratch.store(forest.groupBy("vertex").min("parent"))
            if violations.has_forks
            else forest
        )
        compressed = forest
        for _ in range(JUMPS_PER_PASS):
            compressed = compressed.join(
                broadcast_if_small(parents.toDF("parent", "grandparent")),
                "parent",
                "left",
            )
            compressed = compressed.selectExpr(
                "vertex", "coalesce(grandparent, parent) AS parent"
            )
        if violations.has_forks:
            sorted_edges = compressed.sortWithinPartitions("parent", "vertex")
            compressed = _merge_parents(
                map_batches(sorted_edges, spanning_forests, LINK_SCHEMA)
            )
        forest = scratch.store(compressed)
    return forest.withColumnRenamed("parent", "component")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `component` column by joining on `vertex`. An isolated vertex is its own component."""
    joined_df = skew_join(df, components, ["vertex"], "left")
    return joined_df.withColumn("component", F.coalesce("component", "vertex"))


def spanning_forests(batches: Batches, whole: str | None = None) -> Batches:
    """Reduce a task's edges to one per vertex, in chunks of about a million edges.

    Mixing parts of two different forests can lose connectivity, so a retried task must write exactly the same forest
    to the shuffle. The output is deterministic as long as the edges arrive in the same order.
    """
    for edges in rebatch(batches, _LINK_BYTES_PER_CHUNK, whole):
        union_find = UnionFind(
            np.concatenate([edges["vertex"].to_numpy(), edges["parent"].to_numpy()])
        )
        union_find.unite(np.arange(len(edges)), np.arange(len(edges), 2 * len(edges)))
        yield union_find.forest()


def _merge_parents(edges: DataFrame) -> DataFrame:
    """Union the parents of each vertex. Those parents may in turn be assigned new parents by several tasks at once."""
    sorted_edges = edges.repartition("vertex").sortWithinPartitions("vertex")
    return map_batches(
        sorted_edges,
        lambda batches: spanning_forests(batches, whole="vertex"),
        LINK_SCHEMA,
    )


def _check_forest(forest: DataFrame) -> Row:
    """Check whether any vertex has multiple parents (`has_forks`) and whether any parent has one (`has_chains`)."""
    endpoints = forest.selectExpr(
        "stack(2, vertex, 1, false, parent, 0, true) AS (vertex, parents, is_parent)"
    )
    vertices = endpoints.groupBy("vertex").agg(
        F.sum("parents").alias("parents"), F.max("is_parent").alias("is_parent")
    )
    return vertices.selectExpr(
        "any(parents > 1) AS has_forks", "any(is_parent AND parents > 0) AS has_chains"
    ).first()
