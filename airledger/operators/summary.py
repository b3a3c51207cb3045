"""Yearly statistics per station: means, plus maxima and percentiles over 1-hour and 24-hour periods.

Nulls are ignored per measure, negative values are included, and no minimum coverage is required.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airledger.functions.literals import text
from airledger.functions.numbers import round_report
from airledger.networks import PERIODS
from airledger.operators.filters import filter_years
from airledger.operators.grouping import (
    STATION_DAY_KEYS,
    STATION_YEAR_KEYS,
    aggregate,
    aggregate_per_measure,
    stack_measures,
    struct_array_expr,
)
from airledger.operators.joins import MAX_STATION_ROWS, split_skewed_keys
from airledger.operators.normalize import get_measure_columns
from airledger.operators.ordering import rank_descending
from airledger.operators.percentiles import (
    bounded_distribution,
    sorted_maximum,
    sorted_percentile,
    spread_distribution,
)
from airledger.session import checkpoint

P90 = 0.9
YEAR_KEYS = ("station_id", "year")
STATISTICS = ("annual_mean", "hourly_max", "hourly_p90", "daily_max", "daily_p90")


def daily_mean(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the row count and each measure's mean per station and calendar day with readings."""
    return aggregate(
        readings,
        STATION_DAY_KEYS,
        "count(*) AS n_rows",
        *(f"avg({m}) AS {m}" for m in measures),
    )


def annual_mean(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the yearly mean of all values (not of the daily means), rounded for reporting."""
    return aggregate(
        readings,
        STATION_YEAR_KEYS,
        *(f"{round_report(f'avg({m})')} AS {m}" for m in measures),
    )


def daily_distribution(
    readings: DataFrame, measures: Sequence[str], quantile: float = P90
) -> DataFrame:
    """Compute the maximum and percentile of the daily means (at most 366) per station and year.

    ``<measure>_mean`` weights each day by its non-null count, so it equals the mean of all the year's values.
    """
    mean_exprs = (f"avg({m}) AS {m}" for m in measures)
    count_exprs = (f"count({m}) AS {m}_n" for m in measures)
    daily_stats = aggregate(
        readings, STATION_DAY_KEYS, *mean_exprs, *count_exprs
    ).selectExpr("*", "year(date) AS year")
    yearly_mean_exprs = [
        f"try_divide(sum({m} * {m}_n), sum({m}_n)) AS {m}_mean" for m in measures
    ]
    return bounded_distribution(
        daily_stats, YEAR_KEYS, measures, quantile, yearly_mean_exprs
    )


def hourly_distribution(
    readings: DataFrame,
    measures: Sequence[str],
    quantile: float = P90,
    census: DataFrame | None = None,
    max_station_rows: int = MAX_STATION_ROWS,
) -> DataFrame:
    """Compute the maximum and exact percentile of all values per station and year.

    Rows are first counted per station to detect skew. Stations within ``max_station_rows`` are sorted in
    memory, and skewed stations use distributed ranking. See `split_skewed_keys` for ``census``.
    """
    df = readings.selectExpr(*STATION_YEAR_KEYS, *measures)
    non_skewed, skewed = split_skewed_keys(df, "station_id", max_station_rows, census)
    yearly_stats = bounded_distribution(non_skewed, YEAR_KEYS, measures, quantile)
    if skewed is None:
        return yearly_stats
    return yearly_stats.unionByName(
        spread_distribution(skewed, YEAR_KEYS, measures, quantile)
    )


def interleave_stats(distribution: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Select the rounded report columns: each measure's maximum, then its percentile as ``<measure>_90``."""
    columns = []
    for m in measures:
        columns += [
            f"{round_report(f'{m}_max')} AS {m}",
            f"{round_report(f'{m}_percentile')} AS {m}_90",
        ]
    return distribution.selectExpr(*YEAR_KEYS, *columns)


def _resolve_measures(
    readings: DataFrame, measures: Sequence[str] | None
) -> Sequence[str]:
    measures = get_measure_columns(readings) if measures is None else measures
    if not measures:
        raise ValueError("there is no measure to summarise")
    return measures


def summarize(
    readings: DataFrame,
    period: str = "year",
    measures: Sequence[str] | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Build the yearly report for an averaging period. ``measures`` defaults to all measure columns.

    ``year`` returns means. ``24hr`` and ``1hr`` return the maximum and 90th percentile of the daily
    means and of the individual values, respectively. See `hourly_distribution` for ``census``.
    """
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; choose from {', '.join(PERIODS)}")
    measures = _resolve_measures(readings, measures)
    if period == "year":
        return annual_mean(readings, measures)
    if period == "24hr":
        return interleave_stats(daily_distribution(readings, measures), measures)
    return interleave_stats(
        hourly_distribution(readings, measures, census=census), measures
    )


def _single_task_statistics(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute `STATISTICS` for stations that fit in one task, with a single shuffle by station and year."""
    partitioned = readings.selectExpr(
        *STATION_YEAR_KEYS, "date(ts) AS date", *measures
    ).repartition(*YEAR_KEYS)
    mean_exprs = (f"avg({m}) AS {m}" for m in measures)
    collect_exprs = (f"collect_list({m}) AS {m}_values" for m in measures)
    yearly_stats = aggregate_per_measure(
        aggregate(partitioned, [*YEAR_KEYS, "date"], *mean_exprs, *collect_exprs),
        YEAR_KEYS,
        measures,
        lambda m: [
            f"try_divide(sum({m} * size({m}_values)), sum(size({m}_values))) AS annual_mean",
            f"sort_array(flatten(collect_list({m}_values))) AS hourly",
            f"sort_array(collect_list({m})) AS daily",
        ],
    )
    stat_exprs = (
        expr
        for period in ("hourly", "daily")
        for expr in (
            f"{sorted_maximum(period)} AS {period}_max",
            f"{sorted_percentile(period, P90)} AS {period}_p90",
        )
    )
    return yearly_stats.selectExpr("* EXCEPT (hourly, daily)", *stat_exprs)


def _distributed_statistics(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute `STATISTICS` for stations of any size, using distributed ranking."""
    readings = checkpoint(readings)
    hourly_stats = spread_distribution(
        readings.selectExpr(*STATION_YEAR_KEYS, *measures), YEAR_KEYS, measures, P90
    )
    return stack_measures(
        hourly_stats.alias("hourly").join(
            daily_distribution(readings, measures).alias("daily"), list(YEAR_KEYS)
        ),
        YEAR_KEYS,
        measures,
        lambda m: [
            f"daily.{m}_mean AS annual_mean",
            f"hourly.{m}_max AS hourly_max",
            f"hourly.{m}_percentile AS hourly_p90",
            f"daily.{m}_max AS daily_max",
            f"daily.{m}_percentile AS daily_p90",
        ],
    )


def yearly_statistics(
    readings: DataFrame,
    measures: Sequence[str] | None = None,
    census: DataFrame | None = None,
    max_station_rows: int = MAX_STATION_ROWS,
) -> DataFrame:
    """Compute the five unrounded `STATISTICS` columns per station, year and measure, omitting all-null groups.

    See `hourly_distribution` for ``census`` and ``max_station_rows``.
    """
    measures = _resolve_measures(readings, measures)
    df = readings.select("station_id", "ts", *measures)
    non_skewed, skewed = split_skewed_keys(df, "station_id", max_station_rows, census)
    statistics = _single_task_statistics(non_skewed, measures)
    if skewed is not None:
        statistics = statistics.unionByName(_distributed_statistics(skewed, measures))
    return statistics.filter("hourly_max IS NOT NULL")


def yearly_statistics_from_long(long_readings: DataFrame) -> DataFrame:
    """Compute `yearly_statistics` from long-format readings, whose measures need not be known in advance."""
    statistics = yearly_statistics(
        long_readings.selectExpr(
            "struct(station_id, measure) AS station_id", "ts", "value"
        )
    )
    return statistics.selectExpr(
        "station_id.station_id", "year", "station_id.measure", *STATISTICS
    )


def reported(statistics: DataFrame) -> DataFrame:
    """Round the output of `yearly_statistics` for reporting."""
    return statistics.selectExpr(
        *YEAR_KEYS, "measure", *(f"{round_report(s)} AS {s}" for s in STATISTICS)
    )


def transpose_summary(statistics: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot `yearly_statistics` to one row per station, measure and statistic, with ``y<year>`` columns."""
    rows_expr = struct_array_expr(
        [
            f"{text(name)} AS statistic",
            *(f"max(if(year = {year}, {name}, NULL)) AS y{year}" for year in years),
        ]
        for name in STATISTICS
    )
    grouped = aggregate(
        filter_years(statistics, years),
        ["station_id", "measure"],
        f"{rows_expr} AS statistics",
    )
    return grouped.selectExpr("station_id", "measure", "inline(statistics)")


def year_over_year_change(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each yearly mean, its change from the previous year and its rank across all stations."""
    means = aggregate_per_measure(
        readings, STATION_YEAR_KEYS, measures, lambda m: [f"avg({m}) AS mean"]
    )
    prev_year_window = "PARTITION BY station_id, measure ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    changes = means.filter("mean IS NOT NULL").selectExpr(
        "station_id",
        "measure",
        "year",
        f"{round_report('mean')} AS annual_mean",
        f"{round_report(f'mean - max(mean) OVER ({prev_year_window})')} AS change",
    )
    return rank_descending(changes, ["measure", "year"], "annual_mean", "network_rank")
