"""Connected components of a graph given as a table of edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airledger.operators.grouping import aggregate
from airledger.session import checkpoint


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each batch, emit one edge from every non-root node ``b`` to its component's smallest node ``a``."""
    for batch in batches:
        nodes, endpoints = np.unique(
            [batch["a"].to_numpy(), batch["b"].to_numpy()], return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        non_root_mask = nodes[root] != nodes
        yield pa.record_batch(
            {"a": nodes[root][non_root_mask], "b": nodes[non_root_mask]}
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(
        edges.select("a", "b").mapInArrow(_contract_batches, "a bigint, b bigint")
    )


def _find_roots(parents: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` pairs to their roots by pointer jumping, doubling the distance each iteration."""
    while True:
        grandparents = parents.selectExpr("node AS parent", "parent AS grandparent")
        joined_df = checkpoint(parents.join(grandparents, "parent", "left"))
        parents = joined_df.selectExpr(
            "node", "coalesce(grandparent, parent) AS parent"
        )
        if joined_df.filter("grandparent IS NOT NULL").isEmpty():
            return parents


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, roots: DataFrame
) -> DataFrame:
    joined_df = edges.join(
        roots.selectExpr(f"node AS {endpoint_col}", "parent"), endpoint_col, "left"
    )
    return joined_df.selectExpr(
        f"* EXCEPT ({endpoint_col}, parent)",
        f"coalesce(parent, {endpoint_col}) AS {endpoint_col}",
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node reachable through ``(a, b)`` edges.

    Edges are first contracted within each task. Every node is then linked to its smallest neighbour, the
    resulting trees are contracted to their roots, and this repeats on the edges between trees. The number of
    iterations is logarithmic in component size, and no task needs to hold a whole component.
    """
    labels = nodes.selectExpr("node", "node AS component")
    edges = _contract_edges(edges)
    while not edges.isEmpty():
        roots = _find_roots(aggregate(edges, ["b AS node"], "min(a) AS parent"))
        labels = _relabel_endpoint(labels, "component", roots)
        edges = _contract_edges(
            _relabel_endpoint(_relabel_endpoint(edges, "a", roots), "b", roots)
        )
    return labels
