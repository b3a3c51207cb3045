"""Check that the skew-handling code paths split large groups and match the results of the default paths."""

import random
from collections import Counter

import numpy as np
import pytest

from airledger.models import coverage, distributions
from airledger.networks import NSW, QLD
from airledger.operators import areas, ordering, summary, wind
from airledger.operators.components import connected_components
from airledger.operators.joins import lazy_salted_join, lookup_join
from airledger.plans.inputs import DUST, WIND, readings, load_stations
from airledger.sources.web import with_http_status
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    """Disable the partition coalescing and automatic broadcast joins that small test data would trigger."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, spark_conf):
        yield


@pytest.fixture
def skewed_rows():
    """Return rows skewed towards key 0, with duplicates of one key 0 row making up a third of the total."""
    rng = random.Random(5)
    rows = [(0, 2.5)] * 1000 + [(0, rng.uniform(-5, 90)) for _ in range(1500)]
    rows += [(rng.randint(1, 40), float(rng.randint(0, 9))) for _ in range(500)] + [
        (41, 7.0)
    ]
    rng.shuffle(rows)
    return rows


def test_hourly_distribution_is_unchanged_by_skew_handling(spark, tables):
    dust_df = readings(spark, tables, QLD, DUST)
    result_df = summary.hourly_distribution(dust_df, DUST, max_station_rows=2500)
    assert "Union" in get_physical_plan(result_df)
    assert_rows_equal(
        result_df, collect_sorted_rows(summary.hourly_distribution(dust_df, DUST))
    )


def test_number_rows_handles_duplicates_across_partitions(spark, skewed_rows):
    numbered_df = ordering.number_rows(
        make_dataframe(spark, "key int, x double", skewed_rows).repartition(8),
        ["key"],
        ["x"],
    )
    key_counts = Counter()
    expected = []
    for key, x in sorted(skewed_rows):
        key_counts[key] += 1
        expected.append((key, x, key_counts[key]))
    assert_rows_equal(numbered_df, expected)
    row_partitions = collect_sorted_rows(
        numbered_df.selectExpr("x", "spark_partition_id()")
    )
    assert len({partition for x, partition in row_partitions if x == 2.5}) > 1


def test_ties_share_a_rank(spark, skewed_rows):
    ranked_df = ordering.rank_descending(
        make_dataframe(spark, "key int, x double", skewed_rows), ["key"], "x", "place"
    )
    expected = [
        (key, x, 1 + sum(k == key and other > x for k, other in skewed_rows))
        for key, x in skewed_rows
    ]
    assert_rows_equal(ranked_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_rows, how):
    skewed_df = make_dataframe(spark, "key int, x double", [*skewed_rows, (None, 1.0)])
    lookup_df = make_dataframe(
        spark,
        "key int, name string",
        [(0, "common"), (0, "again"), (3, None), (None, "none"), (99, "")],
    )
    assert_rows_equal(
        lazy_salted_join(skewed_df, lookup_df, ["key"], how),
        collect_sorted_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_http_status_join_spreads_hot_url_across_partitions(spark):
    requests_df = make_dataframe(
        spark,
        "station_id bigint, url string",
        [(station, "catalogue") for station in range(4000)],
    )
    joined_df = with_http_status(
        requests_df,
        make_dataframe(spark, "url string, http_status int", [("catalogue", 503)]),
    )
    row_partitions = collect_sorted_rows(
        joined_df.selectExpr("http_status", "spark_partition_id()")
    )
    assert [status for status, _ in row_partitions] == [503] * 4000
    assert max(Counter(row_partitions).values()) < 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_is_salted(spark, skewed_rows, how):
    skewed_df = make_dataframe(
        spark, "key int, x double", [*skewed_rows, (None, 1.0)]
    ).repartition(8)
    lookup_df = make_dataframe(
        spark, "key int, name string", [(key, f"station {key}") for key in range(30)]
    )
    joined_df = lookup_join(
        skewed_df, lookup_df, ["key"], how, max_broadcast_rows=10, rows_per_salt=100
    )
    assert_rows_equal(
        joined_df, collect_sorted_rows(skewed_df.join(lookup_df, "key", how))
    )
    if how != "left_anti":
        partition_sizes = Counter(
            collect_sorted_rows(joined_df.selectExpr("spark_partition_id()"))
        )
        assert max(partition_sizes.values()) < len(skewed_rows) / 2


def test_connected_components_of_shuffled_chain_star_and_isolated_node(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(10, 50)),
        (7, 7),
        (50, 10),
    ]
    nodes_df = make_dataframe(
        spark, "node bigint", [(node,) for node in [*chain, *range(10, 51), 7]]
    )
    expected = [
        *((node, 100) for node in chain),
        *((node, 10) for node in range(10, 51)),
        (7, 7),
    ]
    assert_rows_equal(
        connected_components(
            nodes_df, make_dataframe(spark, "a bigint, b bigint", edges).repartition(8)
        ),
        expected,
    )


def test_yearly_statistics_are_unchanged_by_skew_handling(spark, awkward):
    readings_df = readings(spark, awkward, QLD, ["pm10", "benzene"])
    assert_rows_equal(
        summary.yearly_statistics(readings_df, max_station_rows=20),
        collect_sorted_rows(summary.yearly_statistics(readings_df)),
    )


def test_station_pairs_are_compared_once_regardless_of_block_size(spark, tables):
    stations_df = load_stations(spark, tables)
    pm10_df = readings(spark, tables, QLD, ["pm10"])
    assert_rows_equal(
        areas.station_correlation(pm10_df, stations_df, "pm10", block_stations=1),
        collect_sorted_rows(areas.station_correlation(pm10_df, stations_df, "pm10")),
    )
    roses_df = wind.wind_rose(readings(spark, tables, NSW, WIND))
    assert_rows_equal(
        areas.rose_overlap(roses_df, stations_df, block_stations=2),
        collect_sorted_rows(areas.rose_overlap(roses_df, stations_df)),
    )


def test_distributed_fits_match_single_task_fits(spark, awkward):
    readings_df = readings(spark, awkward, QLD, ["wind_speed", "pm2_5"])
    assert_rows_equal(
        distributions.wind_weibull_fit(readings_df, max_station_rows=20),
        collect_sorted_rows(distributions.wind_weibull_fit(readings_df)),
    )
    assert_rows_equal(
        distributions.clipped_background_level(
            readings_df, "pm2_5", max_station_rows=20
        ),
        collect_sorted_rows(
            distributions.clipped_background_level(readings_df, "pm2_5")
        ),
    )


def test_iterative_solver_for_large_areas_matches_direct_solver(spark, awkward):
    stations_df = load_stations(spark, awkward)
    pm10_df = readings(spark, awkward, QLD, ["pm10"])
    assert_rows_equal(
        coverage.coverage_adjusted_means(
            pm10_df, stations_df, "pm10", max_direct_stations=2
        ),
        collect_sorted_rows(
            coverage.coverage_adjusted_means(pm10_df, stations_df, "pm10")
        ),
    )
