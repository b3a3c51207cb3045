"""Near-duplicate embedding detection using random-hyperplane LSH, exact cosine similarity and connected components."""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, monotonically_increasing_id

from airledger.llm.cores import find_cluster_cores
from airledger.llm.frames import aggregate_groups, salted_join
from airledger.llm.stars import star_components
from airledger.llm.tiles import (
    get_tile_pairs,
    label_tile_components,
    map_tiles,
    find_mixed_buckets,
    assign_mixed_bucket_tiles,
)
from airledger.operators.grouping import aggregate
from airledger.session import checkpoint

# Extra signature bits beyond those needed to index the vectors, so unrelated vectors rarely share a bucket.
_SPARE_BITS = 4

_USABLE = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"""


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling each row by a power of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class SignTables:
    """LSH tables that each bucket a vector by the signs of ``n_bits`` random projections."""

    n_bits: int
    n_tables: int
    seed: int = 0

    @classmethod
    def sized(
        cls,
        n_vectors: int,
        min_cosine: float,
        false_negative_rate: float,
        seed: int = 0,
    ) -> "SignTables":
        """Choose enough bits to keep buckets sparse, and enough tables to maintain recall at any dataset size."""
        n_bits = n_vectors.bit_length() + _SPARE_BITS
        collision_prob = (1 - math.acos(min_cosine) / math.pi) ** n_bits
        return cls(
            n_bits,
            math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob)),
            seed,
        )

    def signs(self, vectors: pa.Array) -> pa.Array:
        """Compute each vector's sign-bit signature for every table."""
        dims = pc.list_value_length(vectors).to_numpy()
        signatures = np.empty((len(vectors), self.n_tables), np.int64)
        for dim in np.unique(dims):
            indices = np.flatnonzero(dims == dim)
            rng = np.random.default_rng(self.seed)
            matrix = _to_scaled_matrix(vectors.take(indices))
            for table in range(self.n_tables):
                sign_bits = matrix @ rng.standard_normal((dim, self.n_bits)) > 0
                signatures[indices, table] = sign_bits @ (1 << np.arange(self.n_bits))
        return pa.FixedSizeListArray.from_arrays(
            signatures.ravel(), self.n_tables
        ).cast(pa.list_(pa.int64()))


def _verify_tile_pairs(tile: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    """Verify a tile's candidate pairs, returning each matched member's edge count and the first node in its component.

    A pair is counted only in the first table where it collides. Pairs within one core are counted separately.
    """
    left, right, candidate_mask = get_tile_pairs(tile)
    component = tile["component"].to_numpy()
    candidate_mask &= component[left, None] != component[right]
    matrix = _to_scaled_matrix(tile["vector"])
    norms = np.linalg.norm(matrix, axis=1)
    cosines = matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
    src, dst = np.nonzero(candidate_mask & (cosines >= min_cosine))
    src, dst = left[src], right[dst]
    prior_signatures = tile["earlier_signs"].flatten().to_numpy()
    for signatures in prior_signatures.reshape(
        tile.num_rows, len(prior_signatures) // tile.num_rows
    ).T:
        is_new = signatures[src] != signatures[dst]
        src, dst = src[is_new], dst[is_new]
    copies = tile["copies"].to_numpy()
    node = tile["node"].to_numpy()
    n_links = np.bincount(src, copies[dst], tile.num_rows) + np.bincount(
        dst, copies[src], tile.num_rows
    )
    roots = node[label_tile_components(tile.num_rows, src, dst)]
    summary = {
        "member": tile["member"],
        "n_links": n_links.astype(np.int64),
        "node": node,
        "reaches": roots,
    }
    return pa.record_batch(summary).filter(n_links > 0)


def _find_candidate_buckets(members: DataFrame) -> DataFrame:
    """Return the members and ``leader`` (minimum member) of each non-singleton bucket.

    Buckets with identical members are deduplicated, keeping the one from the first table.
    """
    bucketed = members.selectExpr(
        "member", "space", "posexplode(signs) AS (table_no, pattern)"
    ).selectExpr("member", "table_no", "xxhash64(space, table_no, pattern) AS bucket")
    fingerprint_aggs = (
        "count(*) AS group_size",
        "min(member) AS leader",
        "bit_xor(xxhash64(member)) AS roll",
    )
    buckets = aggregate(
        bucketed, ["bucket"], *fingerprint_aggs, "min(table_no) AS table_no"
    ).filter("group_size > 1")
    distinct_buckets = aggregate(
        buckets, ["group_size", "leader", "roll"], "min_by(bucket, table_no) AS bucket"
    )
    return checkpoint(
        salted_join(
            bucketed, checkpoint(distinct_buckets.drop("roll")), "bucket", "member"
        )
    )


def _find_core_members(
    large_buckets: DataFrame, members: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the members of large buckets that belong to a cluster core.

    Members are clustered by their minimum ``leader``, which nearly all members of a large near-duplicate group share.
    """
    clusters = aggregate(large_buckets, ["member"], "min(leader) AS crowd").join(
        members, "member"
    )
    return find_cluster_cores(
        clusters.selectExpr(
            "member", "crowd", "node", "group_size AS copies", "vector"
        ),
        min_cosine,
    )


def _summarize_core_edges(cores: DataFrame) -> DataFrame:
    """Return the summary that `_verify_tile_pairs` would produce by comparing all pairs within each core."""
    totals = aggregate_groups(
        cores, ["crowd"], "sum(copies) AS n_vectors", "min(node) AS reaches"
    )
    with_totals = salted_join(cores, totals, "crowd", "member")
    return with_totals.selectExpr(
        "member", "n_vectors - copies AS n_links", "node", "reaches"
    )


def _summarize_tile_edges(
    assignments: DataFrame, members: DataFrame, min_cosine: float
) -> DataFrame:
    tile_rows = assignments.join(members, "member").selectExpr(
        *assignments.columns,
        "node",
        "group_size AS copies",
        "vector",
        "slice(signs, 1, table_no) AS earlier_signs",
    )
    verify = partial(_verify_tile_pairs, min_cosine=min_cosine)
    return map_tiles(
        tile_rows.drop("table_no"),
        verify,
        "member bigint, n_links bigint, node bigint, reaches bigint",
    )


def _summarize_edges(
    members: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return summaries that count each edge once per endpoint. A bucket of up to ``block_rows`` rows is a single tile."""
    candidates = _find_candidate_buckets(members)
    is_large = col("group_size") > block_rows
    single_tile_cols = ("member", "table_no", "bucket AS tile", "0 AS side")
    if candidates.filter(is_large).isEmpty():
        return _summarize_tile_edges(
            candidates.selectExpr(*single_tile_cols, "member AS component"),
            members,
            min_cosine,
        )

    cores = _find_core_members(candidates.filter(is_large), members, min_cosine)
    # Member ids are non-negative, so cores use negative component ids to avoid collisions.
    labelled = candidates.join(
        cores.select("member", "crowd"), "member", "left"
    ).selectExpr(
        "bucket",
        "member",
        "table_no",
        "group_size",
        "nvl(-1 - crowd, member) AS component",
    )
    large = checkpoint(
        labelled.filter(is_large).selectExpr("* EXCEPT (group_size)", "1 AS weight")
    )
    small = labelled.filter(~is_large).selectExpr(*single_tile_cols, "component")
    assignments = small.unionByName(
        assign_mixed_bucket_tiles(
            large, find_mixed_buckets(large, block_rows), "member"
        )
    )
    return _summarize_tile_edges(assignments, members, min_cosine).unionByName(
        _summarize_core_edges(cores)
    )


def embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    false_negative_rate: float = 1e-6,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    block_rows: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Find near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per input row.

    Two vectors match if their double-precision cosine similarity is at least ``min_cosine`` and, when ``label_col``
    is set, their labels are equal. A pair exactly at the threshold is missed with probability below
    ``false_negative_rate``. ``n_links`` counts direct matches, and ``component_id`` is the smallest integer id in
    the connected component.

    Identical vectors are hashed once. Buckets of any size are compared in blocks of about ``block_rows`` vectors.
    In a large near-duplicate cluster, vectors within half the threshold angle of the centroid all match, so they
    are counted without pairwise comparison. Only vectors outside this core are compared against the whole cluster.

    A row has no matches if its id, label or vector is null, or if the vector is empty, all zeros or contains a null
    or non-finite element. Vectors of different dimensions never match. Duplicate rows match each other. Other
    columns are ignored.
    """
    if not (0 < min_cosine < 1 and 0 < false_negative_rate < 1):
        raise ValueError("min_cosine and miss_chance must lie between 0 and 1")
    hashed = embeddings.select(
        col(id_col).cast("bigint").alias("vec_id"),
        col(vector_col).alias("vector"),
        (col(label_col) if label_col else lit(0)).alias("label"),
    ).selectExpr(
        "*",
        f"if({_USABLE}, struct(xxhash64(label, vector), xxhash64(1, vector, label)), NULL) AS digest",
    )
    distinct_vectors = aggregate_groups(
        hashed.filter("digest IS NOT NULL"),
        ["digest"],
        "min(vec_id) AS node",
        "any_value(xxhash64(label, size(vector))) AS space",
        "any_value(vector) AS vector",
    )

    tables = SignTables.sized(
        distinct_vectors.count(), min_cosine, false_negative_rate, seed
    )

    def compute_signatures(vectors: pa.Array) -> pa.Array:
        return tables.signs(vectors)

    with_signatures = distinct_vectors.withColumn(
        "signs", arrow_udf(compute_signatures, "array<bigint>")("vector")
    )
    members = checkpoint(
        with_signatures.withColumn("member", monotonically_increasing_id())
    )
    edge_summaries = checkpoint(_summarize_edges(members, min_cosine, block_rows))

    duplicates = (
        members.join(
            aggregate(edge_summaries, ["member"], "sum(n_links) AS n_links"),
            "member",
            "left",
        )
        .filter("group_size > 1 OR n_links IS NOT NULL")
        .join(star_components(edge_summaries.select("node", "reaches")), "node", "left")
        .selectExpr(
            "digest",
            "group_size",
            "nvl(n_links, 0) + group_size - 1 AS n",
            "nvl(component, node) AS root",
        )
    )
    return (
        salted_join(
            hashed.select("vec_id", "digest"),
            checkpoint(duplicates),
            "digest",
            "vec_id",
            "left",
        )
        .selectExpr(
            "vec_id", "nvl(n, 0) AS n_links", "nvl(root, vec_id) AS component_id"
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )
