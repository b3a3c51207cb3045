import math

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import embedding_dedup, queries, queries_sql
from airledger.llm.cores import find_cluster_cores
from airledger.llm.embedding_dedup import SignTables, embedding_duplicates
from tests.llm.support import (
    assert_matches_corpus_sql,
    with_conflicting_columns,
    spy_on_tile_row_counts,
    find_connected_components,
)
from tests.support import assert_rows_equal, make_dataframe

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_dedup(
    ids: list[int], vectors: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = find_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    return [
        (vec_id, int(row.sum()), component_ids[vec_id], vec_id == component_ids[vec_id])
        for vec_id, row in zip(ids, adjacency)
    ]


def test_query_matches_reference_sql(spark, tables):
    assert_matches_corpus_sql(
        queries.embedding_dedup(spark, tables), tables, queries_sql.EMBEDDING_DEDUP
    )


def test_dense_cluster_edges_are_counted_once_across_hash_tables_and_tiles(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))[np.minimum(rng.integers(60, size=600), 39)]
    vectors = (centres + rng.normal(size=(600, 16)) * 0.15)[rng.integers(600, size=700)]
    labels = rng.integers(2, size=700)
    ids = rng.permutation(700).tolist()
    embeddings = make_dataframe(
        spark, VECTORS_SCHEMA, zip(ids, vectors.tolist(), labels.tolist())
    )
    assert_rows_equal(
        embedding_duplicates(embeddings, label_col="label", block_rows=25),
        brute_force_dedup(ids, vectors, labels),
    )


def test_core_and_non_core_edge_counts_match_brute_force(spark):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=(700, 16)) * rng.choice([0.02, 0.02, 0.09, 0.2], (700, 1))
    vectors = (rng.normal(size=(2, 16))[rng.integers(2, size=700)] + noise)[
        rng.integers(700, size=800)
    ]
    labels = rng.integers(2, size=800)
    ids = rng.permutation(800).tolist()
    embeddings = make_dataframe(
        spark, VECTORS_SCHEMA, zip(ids, vectors.tolist(), labels.tolist())
    )
    assert_rows_equal(
        embedding_duplicates(embeddings, label_col="label", block_rows=40),
        brute_force_dedup(ids, vectors, labels),
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    tile_row_counts = spy_on_tile_row_counts(monkeypatch, embedding_dedup)
    vectors = rng.normal(size=16) + rng.normal(size=(3000, 16)) * 0.02
    result = embedding_duplicates(
        make_dataframe(
            spark, VECTORS_SCHEMA, zip(range(3000), vectors.tolist(), [0] * 3000)
        ),
        block_rows=20,
    )
    assert_rows_equal(result, [(n, 2999, 0, n == 0) for n in range(3000)])
    assert sum(tile_row_counts) < 3000


def test_core_radius_is_half_the_threshold_angle_regardless_of_norm(spark):
    half_angle = math.acos(0.98) / 2
    polar_coords = [
        (0.999, 1e200),
        (-0.999, 1e-200),
        (1.001, 1.0),
        (-1.001, 5.0),
        (0.0, 1e-320),
    ]
    rows = [
        (
            n,
            0,
            [norm * math.cos(ratio * half_angle), norm * math.sin(ratio * half_angle)],
        )
        for n, (ratio, norm) in enumerate(polar_coords)
    ]
    antipodal_rows = [(5, 1, [1.0, 0.0]), (6, 1, [-1.0, 0.0])]
    clusters = make_dataframe(
        spark,
        "member bigint, crowd bigint, vector array<double>",
        rows + antipodal_rows,
    )
    assert_rows_equal(find_cluster_cores(clusters, 0.98), [(0, 0), (1, 0)])


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    unmatched_rows = [
        (10 * n + copy, vector, 1)
        for n, vector in enumerate(invalid_vectors, start=10)
        for copy in range(2)
    ]
    unmatched_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (None, [1.0, 0.0], 1),
        (22, [1.0, 0.0], 1),
    ]
    unmatched_rows += [
        (23, [1.0, 0.0, 0.0], 1),
        (24, [1.0, 0.0], 2),
        (25, [48.999, -9.0, -3.0, -3.0], 1),
    ]
    matched_rows = [
        (1, [1.0, 0.0, 0.0, 0.0], 1),
        (2, [49.0, 9.0, 3.0, 3.0], 1),
        (3, [0.0, 1e300], 1),
        (4, [0.0, 1e-300], 1),
    ]
    result = embedding_duplicates(
        with_conflicting_columns(
            make_dataframe(
                spark,
                VECTORS_SCHEMA,
                [*unmatched_rows, *matched_rows, matched_rows[-1]],
            )
        ),
        label_col="label",
    )
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 2, 3, True),
        (4, 2, 3, False),
        (4, 2, 3, False),
    ]
    assert_rows_equal(
        result, [*expected, *((row[0], 0, row[0], True) for row in unmatched_rows)]
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_duplicates(make_dataframe(spark, VECTORS_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize("n_vectors", [100, 10**10])
def test_pairs_at_threshold_share_an_lsh_bucket_at_any_corpus_size(n_vectors):
    planes = np.linalg.qr(np.random.default_rng(2).normal(size=(2000, 64, 2)))[0]
    hash_tables = SignTables.sized(n_vectors, 0.98, 1e-6)
    paired_vectors = (planes[:, :, 0], planes @ [0.98, math.sqrt(1 - 0.98**2)])
    left_hashes, right_hashes = (
        np.array(hash_tables.signs(pa.array(vectors.tolist())).to_pylist())
        for vectors in paired_vectors
    )
    assert (left_hashes == right_hashes).any(axis=1).all()
