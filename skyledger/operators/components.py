"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.functions.columns import alias_exprs
from skyledger.scratch import ScratchFolder

# Maximum Arrow batches a task holds in memory: two million edges at Spark's default batch size.
_MAX_BATCHES_PER_MERGE = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node connected to another node by `edges`, which has two bigint columns.

    Each task merges the nodes connected within its partition, and the edges between merged nodes form the next,
    smaller graph. Each group's representative is chosen by hash, so even a path graph shrinks by a constant
    factor per iteration. Merging is partition-local, so neither a high-degree node nor a large component ends
    up in a single task. `component` is one of the component's node IDs, not necessarily the smallest.
    """
    scratch = ScratchFolder(edges.sparkSession)
    graph = scratch.keep(edges.toDF("node", "other").filter("node <> other"))
    mappings = []
    while not graph.isEmpty():
        mapping = scratch.keep(_merge_neighbours(graph, seed=len(mappings)))
        mappings.append(mapping)
        graph = scratch.keep(_contract_edges(graph, mapping))

    # Compose in reverse to limit skew: a join key then covers the nodes merged in one iteration, not a whole component.
    components = mappings.pop() if mappings else graph.toDF("node", "component")
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "final"), "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return components


def with_component_id(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the component ID for each row's unique `node_col`. An isolated node is its own component."""
    components = connected_components(edges).toDF(node_col, "component")
    return df.join(components, node_col, "left").selectExpr(
        *df.columns, f"coalesce(component, {node_col}) AS {output_col}"
    )


def _merge_neighbours(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash that any task found it connected to."""
    return (
        graph.select(
            "node",
            "other",
            *alias_exprs(
                lot=f"xxhash64(node, {seed})", other_lot=f"xxhash64(other, {seed})"
            ),
        )
        .mapInArrow(_make_partition_merger(), "node bigint, component bigint")
        .groupBy("node")
        .agg(*alias_exprs(component=f"min_by(component, xxhash64(component, {seed}))"))
    )


def _contract_edges(graph: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        graph.join(mapping.toDF("node", "a"), "node")
        .join(mapping.toDF("other", "b"), "other")
        .filter("a <> b")
        .selectExpr("least(a, b) AS node", "greatest(a, b) AS other")
        .distinct()
    )


def _make_partition_merger() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    # A nested function is pickled by value, so executors do not need this package installed.
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _MAX_BATCHES_PER_MERGE)):
            src, dst, src_hash, dst_hash = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            # Reindex the nodes from 0 in hash order.
            ids, first_index, inverse_index = np.unique(
                np.r_[src, dst], return_index=True, return_inverse=True
            )
            hash_order = np.argsort(np.r_[src_hash, dst_hash][first_index])
            ids = ids[hash_order]
            left, right = np.split(np.argsort(hash_order)[inverse_index], 2)

            # Union-find: attach each edge's larger root to its smaller root and compress paths until convergence.
            root = np.arange(len(ids))
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root[root] != root).any():
                    root = root[root]
            yield pa.record_batch([ids, ids[root]], names=["node", "component"])

    return merge_partition
