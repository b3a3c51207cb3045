"""Time series and peak values for charts and exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airledger.functions import clock
from airledger.functions.literals import double
from airledger.functions.numbers import TOLERANCE, exceeds_limit, round_float_noise
from airledger.operators.grouping import (
    STATION_KEYS,
    STATION_DAY_KEYS,
    aggregate,
    aggregate_per_measure,
    stack_measures,
)
from airledger.operators.ordering import top_n_per_group, number_rows

# Break timestamp ties by source file and line number.
TIME_ORDER = ("ts", "file_id", "line_no")

_DAY_SECONDS = 24 * 3600
_BLOCK_SECONDS = 64 * _DAY_SECONDS


def hourly_series(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot to one row per reading and measure. Nulls are kept so that charts show gaps."""
    return stack_measures(readings, ["station_id", "ts"], measures).select(
        "station_id", "measure", "ts", "value"
    )


def sort_by_time(
    readings: DataFrame,
    order_by: Sequence[str] = TIME_ORDER,
    n_ranges: int | None = None,
) -> DataFrame:
    """Add a per-station row number, ``position``, and sort each partition by station and position."""
    return number_rows(readings, STATION_KEYS, order_by, n_ranges).sortWithinPartitions(
        "station_id", "position"
    )


def first_rows(
    readings: DataFrame, n: int = 5, order_by: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return the ``n`` earliest readings per station, with their ``position``."""
    return top_n_per_group(readings, STATION_KEYS, order_by, n)


def _time_of_min_expr(value_expr: str) -> str:
    """Build an aggregate expression for the earliest timestamp of a group's minimum value."""
    return f"(min(struct({value_expr} AS value, ts)) FILTER (WHERE {value_expr} IS NOT NULL)).ts"


def peak_hourly(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the maximum value per station and measure, with the timestamp of its first occurrence."""
    peaks = aggregate_per_measure(
        readings,
        STATION_KEYS,
        measures,
        lambda m: [f"max({m}) AS peak", f"{_time_of_min_expr(f'-{m}')} AS peak_ts"],
    )
    return peaks.filter("peak IS NOT NULL")


def _daily_means(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    daily_means = aggregate_per_measure(
        readings, STATION_DAY_KEYS, measures, lambda m: [f"avg({m}) AS daily_mean"]
    )
    return daily_means.filter("daily_mean IS NOT NULL")


def peak_daily(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the maximum daily mean per station and measure, with the date of its first occurrence."""
    daily_means = _daily_means(readings, measures).selectExpr(
        "*", "max(daily_mean) OVER (PARTITION BY station_id, measure) AS peak"
    )
    peak_days = daily_means.filter(f"peak - daily_mean <= {double(TOLERANCE)}")
    return aggregate(
        peak_days,
        ["station_id", "measure"],
        "max(peak) AS peak",
        "min(date) AS peak_date",
    )


def highest_days(readings: DataFrame, measures: Sequence[str], n: int = 5) -> DataFrame:
    """Return the top ``n`` days by daily mean per station, year and measure, breaking ties by earliest date."""
    daily_means = _daily_means(readings, measures).selectExpr("*", "year(date) AS year")
    keys = ["station_id", "year", "measure"]
    top_days = top_n_per_group(
        daily_means, keys, [f"{round_float_noise('daily_mean')} DESC", "date"], n
    )
    return top_days.select(*keys, "position", "date", "daily_mean")


def rolling_24h_mean(readings: DataFrame, measure: str, limit: float) -> DataFrame:
    """Compute the trailing 24-hour mean at each timestamp with a value, and flag exceedances of ``limit``.

    Rows are pre-aggregated by station and timestamp, then partitioned into multi-week blocks. The last
    day of each block is replicated into the next so that each block's window can be computed independently.
    """
    timestamp_totals = aggregate(
        readings.filter(f"{measure} IS NOT NULL"),
        ["station_id", "ts"],
        f"{clock.epoch_seconds('ts')} AS second",
        f"sum({measure}) AS total",
        "count(*) AS n",
    )
    primary_block_expr = f"floor(second / {_BLOCK_SECONDS})"
    blocks_expr = f"explode(sequence({primary_block_expr}, floor((second + {_DAY_SECONDS - 1}) / {_BLOCK_SECONDS}))) AS block"
    window = f"OVER (PARTITION BY station_id, block ORDER BY second RANGE {_DAY_SECONDS - 1} PRECEDING)"
    return (
        timestamp_totals.selectExpr("*", blocks_expr)
        .selectExpr(
            "*",
            f"sum(total) {window} / sum(n) {window} AS mean_24h",
            f"sum(n) {window} AS n_values",
        )
        .filter(f"block = {primary_block_expr}")
        .selectExpr(
            "station_id",
            "ts",
            "mean_24h",
            "n_values",
            f"{exceeds_limit('mean_24h', double(limit))} AS exceeds",
        )
    )


def chart_envelope(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Downsample to each week's minimum and maximum with their timestamps, preserving peaks for charts."""
    weekly_stats = aggregate_per_measure(
        readings,
        ["station_id", f"{clock.week_start('ts')} AS week_start"],
        measures,
        lambda m: [
            f"count({m}) AS n",
            f"min({m}) AS low",
            f"{_time_of_min_expr(m)} AS low_ts",
            f"max({m}) AS high",
            f"{_time_of_min_expr(f'-{m}')} AS high_ts",
        ],
    )
    return weekly_stats.filter("n > 0").selectExpr(
        "station_id", "measure", "* EXCEPT (station_id, measure)"
    )


def diurnal_season_profile(
    readings: DataFrame, measures: Sequence[str], seasons: str = "legacy"
) -> DataFrame:
    """Compute means by season and hour of day. Season ``all`` and hour -1 mark subtotals over all values."""
    partial_aggs = aggregate_per_measure(
        readings,
        [
            "station_id",
            f"{clock.season('month(ts)', seasons)} AS season",
            "hour(ts) AS hour",
        ],
        measures,
        lambda m: [f"count({m}) AS n", f"sum({m}) AS total"],
    )
    keys = ["station_id", "measure"]
    grouping_sets = [
        [*keys, "season", "hour"],
        [*keys, "season"],
        [*keys, "hour"],
        keys,
    ]
    return (
        partial_aggs.filter("n > 0")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(expr("sum(n) AS n"), expr("sum(total) / sum(n) AS mean_value"))
        .selectExpr(
            *keys,
            "coalesce(season, 'all') AS season",
            "coalesce(hour, -1) AS hour",
            "n",
            "mean_value",
        )
    )
