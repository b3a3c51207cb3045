"""Comparisons between stations in the same study area. Stations without an area are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airledger.functions import clock
from airledger.functions.literals import double
from airledger.functions.numbers import TOLERANCE, exceeds_limit
from airledger.operators.components import connected_components
from airledger.operators.grouping import STATION_DAY_KEYS, aggregate
from airledger.operators.joins import with_area_id
from airledger.session import checkpoint

MIN_COMMON_HOURS = 24
MIN_CORRELATION = 0.7

# Pairwise comparisons split each area into blocks of about this many stations and process block pairs in parallel.
STATIONS_PER_BLOCK = 256

_STATION_PAIR_KEYS = ("station_id", "other_station_id")


def background_levels(yearly_stats: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute conservative background levels per area, year and measure as each statistic's maximum across stations."""
    return aggregate(
        with_area_id(yearly_stats, stations),
        ["area_id", "year", "measure"],
        "count(*) AS n_stations",
        *(
            f"max({name}) AS {name}"
            for name in ("annual_mean", "hourly_p90", "daily_p90")
        ),
    )


def daily_station_means(
    readings: DataFrame, stations: DataFrame, measure: str
) -> DataFrame:
    """Compute the daily mean ``level`` for each station that has an area, omitting days with no values."""
    daily_means = aggregate(
        readings.filter(f"{measure} IS NOT NULL"),
        STATION_DAY_KEYS,
        f"avg({measure}) AS level",
    )
    return with_area_id(daily_means, stations)


def exceedance_days(
    readings: DataFrame, stations: DataFrame, measure: str, criterion: float
) -> DataFrame:
    """Return each area's exceedance days, flagged ``area_wide`` if most stations (at least two) exceed the limit."""
    area_days = aggregate(
        daily_station_means(readings, stations, measure),
        ["area_id", "date"],
        "count(*) AS n_reporting",
        f"count_if({exceeds_limit('level', double(criterion))}) AS n_exceeding",
        "max(level) AS peak",
    )
    area_wide = "n_exceeding >= 2 AND 2 * n_exceeding > n_reporting AS area_wide"
    return area_days.filter("n_exceeding > 0").selectExpr("*", area_wide)


def _with_blocks(df: DataFrame, stations: DataFrame, block_stations: int) -> DataFrame:
    """Add the station's ``area_id``, its hash-assigned ``block`` and the area's ``n_blocks``."""
    area_stations = stations.filter("area_id IS NOT NULL")
    block_counts = aggregate(
        area_stations,
        ["area_id"],
        f"int(ceil(count(*) / {block_stations})) AS n_blocks",
    )
    station_blocks = area_stations.join(block_counts, "area_id").selectExpr(
        "station_id",
        "area_id",
        "n_blocks",
        "int(pmod(xxhash64(station_id), n_blocks)) AS block",
    )
    return df.join(station_blocks, "station_id")


def _join_neighbours(
    df: DataFrame, join_keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Self-join stations within an area on ``join_keys``, prefixing the higher-id station's columns with ``other_``.

    Stations are paired only where both have data. Joining on a block as well as ``join_keys`` distributes
    large areas across the cluster. Each row is replicated only to its own and later blocks, so each
    block pair is joined once.
    """
    fields = ("station_id", *value_cols)
    packed = df.selectExpr(
        "area_id",
        *join_keys,
        "block",
        "n_blocks",
        f"struct({', '.join(fields)}) AS row",
    )
    left = packed.selectExpr(
        "area_id",
        *join_keys,
        "row AS guest",
        "block AS home",
        "explode(sequence(block, n_blocks - 1)) AS visited",
    )
    right = packed.selectExpr("area_id", *join_keys, "row AS host", "block AS visited")
    left_is_first = "guest.station_id < host.station_id"
    pairs = left.join(right, ["area_id", *join_keys, "visited"]).filter(
        f"home < visited OR {left_is_first}"
    )
    return pairs.selectExpr(
        *join_keys,
        *(
            f"if({left_is_first}, guest.{name}, host.{name}) AS {name}"
            for name in fields
        ),
        *(
            f"if({left_is_first}, host.{name}, guest.{name}) AS other_{name}"
            for name in fields
        ),
    )


def _hourly_levels(readings: DataFrame, measure: str) -> DataFrame:
    return aggregate(
        readings.filter(f"{measure} IS NOT NULL"),
        ["station_id", f"{clock.epoch_hour('ts')} AS hour"],
        f"avg({measure}) AS level",
    )


def _collect_levels_by_day(readings: DataFrame, measure: str) -> DataFrame:
    """Collect 24 hourly ``levels`` per station and ``date``, so stations are joined per day rather than per hour."""
    values = readings.filter(f"{measure} IS NOT NULL").selectExpr(
        *STATION_DAY_KEYS, "hour(ts) AS hour", measure
    )
    levels = ", ".join(
        f"avg({measure}) FILTER (WHERE hour = {hour})" for hour in range(24)
    )
    return aggregate(values, ["station_id", "date"], f"array({levels}) AS levels")


def _join_common_hours(station_days: DataFrame) -> DataFrame:
    """Return ``level`` and ``other_level`` for each pair of neighbours and each hour where both are non-null."""
    exploded = _join_neighbours(station_days, ["date"], ["levels"]).selectExpr(
        "*", "posexplode_outer(levels) AS (hour, level)"
    )
    paired_levels = exploded.selectExpr(
        *_STATION_PAIR_KEYS, "level", "other_levels[hour] AS other_level"
    )
    return paired_levels.filter("level IS NOT NULL AND other_level IS NOT NULL")


def _compute_correlations(
    paired_levels: DataFrame, keys: Sequence[str], min_hours: int
) -> DataFrame:
    """Compute the Pearson correlation of ``level`` and ``other_level`` for groups with at least ``min_hours`` rows."""
    both_vary = " AND ".join(
        f"max({c}) - min({c}) >= {double(TOLERANCE)}" for c in ("level", "other_level")
    )
    pearson = "try_divide(covar_pop(level, other_level), stddev_pop(level) * stddev_pop(other_level))"
    correlations = aggregate(
        paired_levels,
        keys,
        "count(*) AS n_hours",
        "avg(level) AS mean_level",
        "avg(other_level) AS other_mean_level",
        f"if({both_vary}, greatest(-1D, least(1D, {pearson})), NULL) AS correlation",
    )
    return correlations.filter(f"n_hours >= {int(min_hours)}")


def station_correlation(
    readings: DataFrame,
    stations: DataFrame,
    measure: str,
    min_hours: int = MIN_COMMON_HOURS,
    block_stations: int = STATIONS_PER_BLOCK,
) -> DataFrame:
    """Compute the Pearson correlation between neighbours over their common hours; null if either series is constant."""
    station_days = _with_blocks(
        _collect_levels_by_day(readings, measure), stations, block_stations
    )
    return _compute_correlations(
        _join_common_hours(checkpoint(station_days)), _STATION_PAIR_KEYS, min_hours
    )


def area_correlation(
    readings: DataFrame,
    stations: DataFrame,
    measure: str,
    min_hours: int = MIN_COMMON_HOURS,
) -> DataFrame:
    """Compute each station's `station_correlation` with its area's leave-one-out mean, without a pairwise join."""
    levels = with_area_id(_hourly_levels(readings, measure), stations)
    area_totals = aggregate(
        levels, ["area_id", "hour"], "count(*) AS n", "sum(level) AS total"
    ).filter("n > 1")
    joined = levels.join(area_totals, ["area_id", "hour"]).selectExpr(
        "*", "(total - level) / (n - 1) AS other_level"
    )
    return _compute_correlations(joined, ["station_id", "area_id"], min_hours)


def similar_station_groups(
    readings: DataFrame,
    stations: DataFrame,
    measure: str,
    min_correlation: float = MIN_CORRELATION,
    min_hours: int = MIN_COMMON_HOURS,
) -> DataFrame:
    """Group highly correlated neighbours into connected components, each identified by its smallest station id."""
    station_days = checkpoint(
        _with_blocks(
            _collect_levels_by_day(readings, measure), stations, STATIONS_PER_BLOCK
        )
    )
    correlations = _compute_correlations(
        _join_common_hours(station_days), _STATION_PAIR_KEYS, min_hours
    )
    edges = correlations.filter(f"correlation >= {double(min_correlation)}")
    components = connected_components(
        station_days.selectExpr("station_id AS node").distinct(),
        edges.selectExpr("station_id AS a", "other_station_id AS b"),
    )
    members = checkpoint(
        components.selectExpr("node AS station_id", "component AS group_id")
    )
    group_sizes = aggregate(members, ["group_id"], "count(*) AS group_size")
    return members.join(group_sizes, "group_id").select(
        "station_id", "group_id", "group_size"
    )


def rose_overlap(
    roses: DataFrame,
    stations: DataFrame,
    group_cols: Sequence[str] = (),
    block_stations: int = STATIONS_PER_BLOCK,
) -> DataFrame:
    """Compute the wind rose overlap (histogram intersection, from 0 to 1) for each pair of neighbours.

    The result has one row per pair. For areas with thousands of stations, prefer `rose_agreement`.
    """
    histograms = aggregate(
        roses,
        ["station_id", *group_cols],
        "sum(n) AS n",
        "map_from_entries(collect_list(struct(shiftleft(sector, 16) + speed_bin, n))) AS cells",
    )
    pairs = _join_neighbours(
        _with_blocks(histograms, stations, block_stations), group_cols, ["n", "cells"]
    )
    intersection_expr = (
        "map_zip_with(cells, other_cells,"
        " (cell, own, other) -> least(coalesce(own, 0) / n, coalesce(other, 0) / other_n))"
    )
    overlap_expr = f"least(1D, aggregate(map_values({intersection_expr}), 0D, (total, share) -> total + share))"
    return pairs.selectExpr(
        *_STATION_PAIR_KEYS, *group_cols, "n", "other_n", f"{overlap_expr} AS overlap"
    )


def rose_agreement(
    roses: DataFrame, stations: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each station's `rose_overlap` with its area's leave-one-out wind rose, without a pairwise join.

    The leave-one-out rose is the area total minus the station's own counts. Stations with no neighbours are omitted.
    """
    station_bins = checkpoint(with_area_id(roses, stations))
    area_keys = ["area_id", *group_cols]
    bin_keys = ["sector", "speed_bin"]
    area_bins = aggregate(
        station_bins, [*area_keys, *bin_keys], "sum(n) AS area_cell"
    ).selectExpr(
        "*", f"sum(area_cell) OVER (PARTITION BY {', '.join(area_keys)}) AS area_total"
    )
    joined = station_bins.join(area_bins, [*area_keys, *bin_keys]).selectExpr(
        "*",
        f"sum(n) OVER (PARTITION BY {', '.join(['station_id', *group_cols])}) AS own_total",
    )
    return aggregate(
        joined.filter("area_total > own_total"),
        ["station_id", *area_keys],
        "max(own_total) AS n",
        "max(area_total - own_total) AS others_n",
        "least(1D, sum(least(n / own_total, (area_cell - n) / (area_total - own_total)))) AS overlap",
    )
