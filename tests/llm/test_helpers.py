"""Tests for helpers shared by several operators."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm import frames
from airledger.llm.batches import SLICE_BYTES, SLICE_ROWS, Words, iter_slice_bounds
from airledger.llm.stars import star_components
from tests.llm.support import find_connected_components
from tests.support import make_dataframe, collect_sorted_rows, session_settings


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB é\t\n\r\x0b\x0c\x1c\xa0\0"), min_size=1))
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["left out", *texts], pa.string())[1:])
    expected = [
        (n, word)
        for n, text in enumerate(texts)
        for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ]
    actual = [
        part.tobytes().decode() for part in np.split(words.data, words.starts)[1:]
    ]
    assert list(zip(words.owners().tolist(), actual)) == expected
    hash_word_pairs = set(
        zip(words.hashes().tolist(), (word.replace("B", "b") for word in actual))
    )
    assert (
        len(hash_word_pairs)
        == len(dict(hash_word_pairs))
        == len({word for _, word in hash_word_pairs})
    )


def test_slices_cover_batch_within_limits_except_for_oversized_text():
    texts = pa.array(["x" * 3 * SLICE_BYTES, *[None] * 3000, *["y" * 50_000] * 100])
    bounds = list(iter_slice_bounds(texts))
    assert [start for start, _ in bounds] == [
        0,
        *(stop for _, stop in bounds[:-1]),
    ] and bounds[-1][1] == len(texts)
    assert bounds[0] == (0, 1) and all(
        stop - start <= SLICE_ROWS for start, stop in bounds
    )
    assert all(
        texts[start:stop].nbytes < 1.1 * SLICE_BYTES for start, stop in bounds[1:]
    )
    assert not list(iter_slice_bounds(texts[:0]))


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_join_conf):
        joined = frames.salted_join(
            df, frames.aggregate_groups(df, ["key"]), "key", "id", "left"
        )
        partition_sizes = collect_sorted_rows(
            joined.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
            "count",
        )
        group_size_counts = dict(
            collect_sorted_rows(joined.groupBy("group_size").count())
        )
    assert group_size_counts == {10_000: 10_000, 1: 10_000, None: 10_000}
    assert max(partition_sizes)[0] < 1.5 * 30_000 / len(partition_sizes)


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    df = spark.range(20_000)
    keys_df = spark.range(1000)
    assert (
        frames.flag_bloom_matches(df, keys_df, ["id"])
        .filter("possible != (id < 1000)")
        .count()
        < 3
    )
    monkeypatch.setattr(frames, "FILTER_WORDS", 4)
    assert (
        frames.flag_bloom_matches(df, keys_df, ["id"])
        .filter("id < 1000 AND NOT possible")
        .isEmpty()
    )


def test_star_components_handles_shuffled_chain_and_hub_with_largest_id(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 9999) for leaf in range(100, 500)),
        (7000, 7000),
        (600, 601),
        (601, 600),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(
        collect_sorted_rows(
            star_components(make_dataframe(spark, "a bigint, b bigint", edges))
        )
    )
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }
