"""Partition shingle sets into clusters (families) without separating similar sets.

Pages generated from one template collide in MinHash buckets without being near duplicates. Their rarest shingles
distinguish them, as in the prefix and positional filters of similarity joins (Xiao et al., WWW 2008).
"""

from pyspark.sql import DataFrame

from airledger.llm.frames import aggregate_groups, salted_join
from airledger.llm.stars import star_components
from airledger.session import checkpoint


def cluster_by_overlap(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Cluster sets by shingle overlap, mapping each ``node`` to its ``family``, the smallest node in its cluster.

    ``shingle_sets`` must be a materialized DataFrame of ``node`` and its distinct ``shingles``. Two sets with a
    Jaccard similarity of at least ``threshold_pct`` percent always share a cluster. The smallest node of each
    cluster is omitted from the output, so singletons are too. The cost is linear in the number of shingles.

    Each set's shingles are ranked by descending document frequency. The overlap of two sets is at most the rank, in
    either set, of their rarest shared shingle. A shingle therefore connects only sets whose ranks leave enough slack
    (``room``) to reach the threshold, and connects them to the set with the most slack rather than pairwise.
    """
    postings = shingle_sets.selectExpr(
        "node", "bigint(size(shingles)) AS n", "explode(shingles) AS shingle"
    )
    shared = salted_join(
        postings,
        aggregate_groups(postings, ["shingle"], having="group_size > 1"),
        "shingle",
        "node",
    )
    rank_expr = "bigint(row_number() OVER (PARTITION BY node ORDER BY group_size DESC, shingle)) AS rank"
    rare_shingles = shared.selectExpr("*", rank_expr).filter(
        f"100 * rank >= {threshold_pct} * n"
    )
    # A match needs (100 + threshold_pct) * overlap >= threshold_pct * (n + other n), so its combined slack is >= 0.
    candidates = checkpoint(
        rare_shingles.selectExpr(
            "node",
            "shingle",
            f"{100 + threshold_pct} * rank - {2 * threshold_pct} * n AS room",
        )
    )
    hubs = aggregate_groups(
        candidates,
        ["shingle"],
        "max(struct(room, node)) AS hub",
        having="hub.room >= 0",
    )
    edges = salted_join(candidates, hubs, "shingle", "node").filter(
        "room + hub.room >= 0"
    )
    return star_components(edges.select("node", "hub.node")).toDF("node", "family")
