"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame

from airledger.llm.frames import aggregate_groups, salted_join
from airledger.session import new_scratch_path


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize the edges as Parquet. A checkpoint would propagate a size estimate that every self-join squares."""
    spark = edges.sparkSession
    path = new_scratch_path(spark, "edges")
    edges.write.parquet(path)
    return spark.read.schema(edges.schema).parquet(path)


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = salted_join(
        edges.selectExpr("low AS node", "high"), nodes, "node", "high"
    )
    return neighbours.selectExpr("high", "least(node, smallest) AS low")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    neighbours = salted_join(
        edges.selectExpr("high AS node", "low"), nodes, "node", "low"
    )
    return neighbours.selectExpr(
        "if(low = smallest, node, low) AS high", "smallest AS low"
    )


def star_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``component``, identified by the smallest reachable node.

    The smallest node of each component is omitted from the output. The two steps alternate until every component is a
    star. Both pre-aggregate minima before the shuffle and salt high-degree nodes, so no task holds a whole neighbourhood.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    steps = cycle((_large_star, _small_star))
    while True:
        edges = _materialize_edges(edges.distinct())
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        nodes = aggregate_groups(
            symmetric_edges, ["node"], "min(neighbour) AS smallest"
        )
        if nodes.filter("smallest < node AND group_size > 1").isEmpty():
            return edges.selectExpr("high AS node", "low AS component")
        edges = next(steps)(edges, nodes)
