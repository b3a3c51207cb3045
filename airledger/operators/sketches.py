"""Approximate aggregations using fixed-size, mergeable sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airledger.functions import clock
from airledger.functions.literals import double
from airledger.operators.grouping import (
    STATION_YEAR_KEYS,
    aggregate,
    aggregate_per_measure,
)
from airledger.operators.joins import with_area_id

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
# KLL sketches of this size retain a few thousand values and have a rank error of about 0.35%.
KLL_SIZE = 800
# HyperLogLog sketches with 2 ** 14 buckets have a standard error of 0.8%.
HLL_PRECISION = 14

_MONTH_KEYS = ("year(ts) AS year", "month(ts) AS month")


def approximate_hourly_p90(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the exact count and maximum and the approximate 90th percentile per station, year and measure."""
    yearly_stats = aggregate_per_measure(
        readings,
        STATION_YEAR_KEYS,
        measures,
        lambda m: [
            f"count({m}) AS n",
            f"max({m}) AS hourly_max",
            f"percentile_approx({m}, 0.9D, {PERCENTILE_ACCURACY}) AS p90",
        ],
    )
    return yearly_stats.filter("n > 0")


def monthly_sketches(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the non-null count and a KLL quantile ``sketch`` per station, month and measure."""
    sketches = aggregate_per_measure(
        readings,
        ["station_id", *_MONTH_KEYS],
        measures,
        lambda m: [
            f"count({m}) AS n",
            f"kll_sketch_agg_double({m}, {KLL_SIZE}) AS sketch",
        ],
    )
    return sketches.filter("n > 0")


def area_percentiles(
    sketches: DataFrame, stations: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Merge `monthly_sketches` to estimate percentiles per area, measure and year. Year 0 covers all years."""
    rollup_rows = with_area_id(sketches, stations).selectExpr(
        "* EXCEPT (year)", "explode(array(year, 0)) AS year"
    )
    keys = ["area_id", "measure", "year"]
    merged = aggregate(
        rollup_rows,
        keys,
        "sum(n) AS n",
        f"kll_merge_agg_double(sketch, {KLL_SIZE}) AS sketch",
    )
    percentile_exprs = (
        f"kll_sketch_get_quantile_double(sketch, {double(p / 100)}) AS p{p}"
        for p in percentiles
    )
    return merged.selectExpr(*keys, "n", *percentile_exprs)


def approximate_coverage(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Estimate distinct station-hours and stations with a value per month. Month 0 covers the whole year."""
    hashed_readings = readings.selectExpr(
        "*", f"xxhash64(station_id, {clock.epoch_hour('ts')}) AS station_hour"
    )
    sketches = aggregate_per_measure(
        hashed_readings,
        _MONTH_KEYS,
        measures,
        lambda m: [
            f"count({m}) AS n_values",
            f"hll_sketch_agg(station_hour, {HLL_PRECISION}) FILTER (WHERE {m} IS NOT NULL) AS hours",
            f"hll_sketch_agg(station_id, {HLL_PRECISION}) FILTER (WHERE {m} IS NOT NULL) AS stations",
        ],
    )
    rollup_rows = sketches.filter("n_values > 0").selectExpr(
        "* EXCEPT (month)", "explode(array(month, 0)) AS month"
    )
    return aggregate(
        rollup_rows,
        ["measure", "year", "month"],
        "sum(n_values) AS n_values",
        "hll_sketch_estimate(hll_union_agg(hours)) AS station_hours",
        "hll_sketch_estimate(hll_union_agg(stations)) AS n_stations",
    )
