"""Find the core of each vector cluster, a clique of mutually similar vectors, with one cosine computation per vector."""

import math

from pyspark.sql import DataFrame

from airledger.functions.literals import double
from airledger.llm.frames import salted_join
from airledger.operators.grouping import aggregate
from airledger.session import checkpoint

# Well above the rounding error of a cosine, provided the vector's norm is in the range below.
_TOLERANCE = 1e-9
_HAS_VALID_NORM = "length BETWEEN 1e-290D AND 1e290D"


def _l2_norm(vector_col: str) -> str:
    return f"aggregate({vector_col}, 0D, (so_far, x) -> hypot(so_far, x))"


def find_cluster_cores(clusters: DataFrame, min_cosine: float) -> DataFrame:
    """Return the rows whose ``vector`` is within half the threshold angle of their cluster's mean direction.

    The ``crowd`` column identifies the cluster. By the triangle inequality, any two returned rows in a cluster have
    a cosine similarity of at least ``min_cosine``. ``member`` must be unique. The result has all input columns
    except ``vector``.
    """
    with_norms = checkpoint(
        clusters.selectExpr("*", f"{_l2_norm('vector')} AS length")
    ).filter(_HAS_VALID_NORM)
    exploded = with_norms.selectExpr(
        "crowd", "length", "posexplode(vector) AS (axis, x)"
    )
    axis_sums = aggregate(
        exploded, ["crowd", "axis"], "count(*) AS n", "sum(x / length) AS x"
    )
    centroid_expr = "sort_array(collect_list(struct(axis, x))).x AS centre"
    centroids = aggregate(axis_sums, ["crowd"], "max(n) AS group_size", centroid_expr)
    cos_half_angle = double(math.cos(math.acos(min_cosine) / 2) + _TOLERANCE)
    centroids = checkpoint(
        centroids.selectExpr("*", f"{cos_half_angle} * {_l2_norm('centre')} AS bound")
    )
    dot_product = "aggregate(zip_with(vector, centre, (x, y) -> x / length * y), 0D, (so_far, x) -> so_far + x)"
    core_members = salted_join(with_norms, centroids, "crowd", "member").filter(
        f"{dot_product} > bound"
    )
    return checkpoint(core_members.select(clusters.drop("vector").columns))
