import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import minhash, queries, queries_sql
from airledger.llm.families import cluster_by_overlap
from airledger.llm.minhash import MinHashConfig, drop_near_duplicates, near_duplicates
from tests.llm.support import (
    assert_matches_corpus_sql,
    with_conflicting_columns,
    spy_on_tile_row_counts,
    documents,
    preserves_conflicting_columns,
    generate_text,
    find_connected_components,
)
from tests.support import assert_rows_equal, make_dataframe, collect_sorted_rows


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(texts: dict[int, str | None], width: int) -> list[tuple]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]) > 0
    ]
    component_ids = find_connected_components(texts, edges)
    return [
        (
            doc_id,
            len(sets[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in texts
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_query_matches_reference_sql(spark, tables):
    assert_matches_corpus_sql(
        queries.minhash_dedup(spark, tables), tables, queries_sql.MINHASH_DEDUP
    )


def test_near_threshold_clusters_match_brute_force_with_small_tiles(spark):
    rng = random.Random(2)
    texts = [generate_text(100), generate_text(60, seed=1)]
    while len(texts) < 250:
        texts.append(
            apply_random_edits(
                rng.choice(texts[: 1 + len(texts) // 3]),
                rng.choice([0, 1, 2, 3, 3]),
                rng,
            )
        )
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = brute_force_dedup(texts_by_id, 5)
    assert 20 < sum(row[3] for row in expected) < 200
    assert_rows_equal(
        near_duplicates(
            documents(spark, texts_by_id.items()), MinHashConfig(block_weight=10_000)
        ),
        expected,
    )


def test_templated_pages_match_brute_force_without_all_pairs_comparison(
    spark, monkeypatch
):
    template = generate_text(70)
    tile_row_counts = spy_on_tile_row_counts(monkeypatch, minhash)
    texts = {
        n: f"{template} {generate_text(14, seed=1 + n - (n % 10 == 1))} {n}"
        for n in range(400)
    }
    expected = brute_force_dedup(texts, 5)
    config = MinHashConfig(block_weight=3000)
    assert 300 < sum(row[3] for row in expected) <= 360
    assert_rows_equal(
        near_duplicates(documents(spark, texts.items()), config), expected
    )
    assert max(tile_row_counts) < config.n_bands * len(texts)


@pytest.mark.parametrize("percent", [50, 80])
def test_similar_pairs_are_never_split_across_clusters(spark, percent):
    rng = random.Random(percent)
    sets = [
        {n // 6 * 10 + item for item in rng.sample(range(10), rng.randint(1, 10))}
        | {-1, -2}
        for n in range(240)
    ]
    shingles_df = make_dataframe(
        spark,
        "node bigint, shingles array<bigint>",
        [(n, list(items)) for n, items in enumerate(sets)],
    )
    cluster_ids = {n: n for n in range(len(sets))} | dict(
        collect_sorted_rows(cluster_by_overlap(shingles_df, percent))
    )
    pairs = combinations(enumerate(sets), 2)
    edges = [
        (m, n)
        for (m, left), (n, right) in pairs
        if 100 * len(left & right) >= percent * len(left | right)
    ]
    assert len(edges) > 30 and all(cluster_ids[m] == cluster_ids[n] for m, n in edges)
    assert len(set(cluster_ids.values())) > 1


def test_repeated_rows_are_deduplicated_before_tiling(spark, monkeypatch):
    text = generate_text(80)
    tile_row_counts = spy_on_tile_row_counts(monkeypatch, minhash)
    result = near_duplicates(
        documents(spark, [(1, f"{text} end"), *[(2, text)] * 2000])
    )
    assert_rows_equal(
        result.groupBy("doc_id", "component_id").count(), [(1, 1, 1), (2, 1, 2000)]
    )
    assert max(tile_row_counts) == 2


def test_handles_edge_cases_and_similarity_exactly_at_threshold(spark):
    words = generate_text(40).split()
    long_text = generate_text(200_000, seed=3)
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É a",
        "é a",
        "a a a a a a a",
        "a a a a",
    ]
    texts += [
        " ".join(words[:11]),
        " ".join(words[:13]),
        " ".join(words[20:30]),
        " ".join(words[20:32]),
    ]
    texts += [long_text, f"{long_text} more", long_text[: len(long_text) // 2]]
    expected = brute_force_dedup(dict(enumerate(texts)), 4)
    assert [row[0] for row in expected if not row[3]] == [4, 9, 11, 15]
    assert_rows_equal(
        near_duplicates(
            with_conflicting_columns(documents(spark, enumerate(texts))),
            MinHashConfig(4),
        ),
        expected,
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(80)
    rows = [
        (2, f"{text} end"),
        (1, text),
        (1, text),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), rows[2:])
    assert deduplicated_df.columns == docs.columns and preserves_conflicting_columns(
        deduplicated_df
    )


def test_empty_input_has_no_components(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_signatures_estimate_jaccard_and_lsh_bands_find_pairs_at_threshold():
    config = MinHashConfig(shingle_words=1)
    matches = []
    for pair in range(500):
        words = [f"{pair}-{n}" for n in range(50)]
        sets = config.shingle_sets(
            pa.array([" ".join(words[:45]), " ".join(words[5:])])
        )
        left, right = (
            np.frombuffer(config.signature(shingle_set), "<u2") for shingle_set in sets
        )
        matches.append((left == right).reshape(config.n_bands, config.band_rows))
    matches = np.array(matches)
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.all(axis=2).mean() == pytest.approx(0.8**config.band_rows, abs=0.02)
    assert (
        matches.all(axis=2).any(axis=1).all()
        and matches.sum(axis=(1, 2)).min() >= config.min_agreement
    )
