"""Climate tables: mean daily temperature extremes and mean rainfall, by calendar month and for the year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airledger.functions import compass
from airledger.functions.clock import MONTH_LABELS, month_label
from airledger.functions.literals import double, integers
from airledger.functions.numbers import (
    exceeds_limit,
    round_float_noise,
    format_report,
    round_report,
)
from airledger.networks import REPORT_YEARS
from airledger.operators.filters import filter_years
from airledger.operators.grouping import (
    STATION_KEYS,
    STATION_DAY_KEYS,
    aggregate,
    stack_measures,
)

CLIMATE_STATISTICS = ("max_temp", "min_temp", "rain")

# Column names of the pivoted table by month number, in report order.
_MONTH_COLUMNS = {month: MONTH_LABELS[month].lower() for month in (*range(1, 13), 0)}


def daily_weather(readings: DataFrame) -> DataFrame:
    """Compute the row count, temperature extremes and total rain per station and day. Missing rain counts as 0."""
    return aggregate(
        readings,
        STATION_DAY_KEYS,
        "count(*) AS n_rows",
        "max(air_temp) AS max_temp",
        "min(air_temp) AS min_temp",
        "coalesce(sum(rain), 0D) AS rain_total",
    )


def _aggregate_monthly_weather(readings: DataFrame) -> DataFrame:
    """Sum daily temperature extremes and rain, and count days with a temperature, per station, year and month."""
    # Daily rows per station are bounded, so partitioning by station is safe and avoids later shuffles.
    daily_df = daily_weather(readings).repartition(*STATION_KEYS)
    return aggregate(
        daily_df,
        ["station_id", "year(date) AS year", "month(date) AS month"],
        "sum(max_temp) AS highs",
        "sum(min_temp) AS lows",
        "count(max_temp) AS n_days",
        "sum(rain_total) AS rain",
    )


def monthly_climate(readings: DataFrame) -> DataFrame:
    """Compute the unrounded `CLIMATE_STATISTICS` per station and calendar month, across all years.

    ``years`` lists the years in which the month has rows.
    """
    return aggregate(
        _aggregate_monthly_weather(readings),
        ["station_id", "month"],
        "try_divide(sum(highs), sum(n_days)) AS max_temp",
        "try_divide(sum(lows), sum(n_days)) AS min_temp",
        "avg(rain) AS rain",
        "collect_list(year) AS years",
    )


def append_annual_rows(monthly_df: DataFrame) -> DataFrame:
    """Append an annual summary row (month 0) per station to the output of `monthly_climate`.

    Annual temperatures weight every month equally. Annual rain is the mean of the yearly totals, which is
    less than the sum of the monthly means when some years have missing months.
    """
    statistic_cols = ", ".join(CLIMATE_STATISTICS)
    annual_expr = (
        "struct(0 AS month, avg(max_temp) AS max_temp, avg(min_temp) AS min_temp,"
        " sum(rain * size(years)) / size(array_distinct(flatten(collect_list(years)))) AS rain)"
    )
    months_expr = f"array_append(collect_list(struct(month, {statistic_cols})), {annual_expr}) AS months"
    return aggregate(monthly_df, STATION_KEYS, months_expr).selectExpr(
        "station_id", "inline(months)"
    )


def flag_extreme_months(climate_df: DataFrame) -> DataFrame:
    """Add ``extreme``: ``max`` for a statistic's highest months, otherwise ``min`` for its lowest, including ties."""
    value_expr = "if(month > 0, value, NULL)"
    window = "OVER (PARTITION BY station_id, statistic)"
    extreme_expr = f"CASE {value_expr} WHEN max({value_expr}) {window} THEN 'max' WHEN min({value_expr}) {window} THEN 'min' END"
    return climate_df.selectExpr("*", f"{extreme_expr} AS extreme")


def climate_table(
    readings: DataFrame, years: Sequence[int] | None = REPORT_YEARS
) -> DataFrame:
    """Return a rounded ``value`` per station, statistic and month over ``years`` (None for all), flagging extremes."""
    climate_df = append_annual_rows(
        monthly_climate(readings if years is None else filter_years(readings, years))
    )
    long_df = stack_measures(
        climate_df, ["station_id", "month"], CLIMATE_STATISTICS
    ).selectExpr(
        "station_id",
        "measure AS statistic",
        "month",
        f"{month_label('month')} AS label",
        f"{round_report('value')} AS value",
    )
    return flag_extreme_months(long_df)


def pivot_months(climate_df: DataFrame) -> DataFrame:
    """Pivot `climate_table` into columns ``jan`` to ``dec`` and ``annual``, and list the extreme months by name."""
    value_exprs = (
        f"max(if(month = {month}, value, NULL)) AS `{name}`"
        for month, name in _MONTH_COLUMNS.items()
    )
    extreme_exprs = (
        f"array_join(sort_array(collect_list(if(extreme = '{extreme}', struct(month, label), NULL))).label, ',')"
        f" AS {extreme}_months"
        for extreme in ("max", "min")
    )
    return aggregate(
        climate_df, ["station_id", "statistic"], *value_exprs, *extreme_exprs
    )


def format_months(pivoted_df: DataFrame) -> DataFrame:
    """Format the values from `pivot_months` as strings with two decimal places."""
    format_exprs = (
        f"{format_report(f'`{name}`')} AS `{name}`" for name in _MONTH_COLUMNS.values()
    )
    return pivoted_df.selectExpr(
        "station_id", "statistic", *format_exprs, "max_months", "min_months"
    )


def climate_anomalies(
    readings: DataFrame, normal_years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Compute each month's mean daily high and total rain, and their anomalies from the calendar month's normal."""

    def baseline_expr(agg_func: str, column: str) -> str:
        value_expr = (
            f"if(array_contains({integers(normal_years)}, year), {column}, NULL)"
        )
        return f"{agg_func}({value_expr}) OVER (PARTITION BY station_id, month)"

    monthly_df = _aggregate_monthly_weather(readings).selectExpr(
        "*",
        "try_divide(highs, n_days) AS max_temp",
        f"try_divide({baseline_expr('sum', 'highs')}, {baseline_expr('sum', 'n_days')}) AS normal_temp",
        f"{baseline_expr('avg', 'rain')} AS normal_rain",
    )
    return monthly_df.selectExpr(
        "station_id",
        "year",
        "month",
        f"{round_report('max_temp')} AS max_temp",
        f"{round_report('rain')} AS rain",
        f"{round_report('max_temp - normal_temp')} AS temp_anomaly",
        f"{round_report('rain - normal_rain')} AS rain_anomaly",
    )


def exceedance_day_weather(
    readings: DataFrame, measure: str, criterion: float
) -> DataFrame:
    """Return mean wind speed, prevailing sector, maximum temperature and rain for a measure's exceedance days."""
    sectors_df = readings.selectExpr(
        "*", f"if(wind_speed_kmh > 0, {compass.sector('wind_dir')}, NULL) AS sector"
    )
    # Count each sector instead of using the built-in mode, so this stays a code-generated hash aggregate.
    hours_by_sector = ", ".join(
        f"count_if(sector = {sector})" for sector in range(compass.N_SECTORS)
    )
    daily_df = aggregate(
        sectors_df,
        STATION_DAY_KEYS,
        f"avg({measure}) AS {measure}_mean",
        "avg(wind_speed_kmh) AS speed_kmh",
        "max(air_temp) AS max_temp",
        f"{round_float_noise('sum(rain)')} AS rain_total",
        f"array({hours_by_sector}) AS hours",
    )
    return daily_df.filter(
        exceeds_limit(f"{measure}_mean", double(criterion))
    ).selectExpr(
        "* EXCEPT (hours)",
        "int(array_position(hours, nullif(array_max(hours), 0)) - 1) AS main_sector",
    )
