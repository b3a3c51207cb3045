"""Climate tables, wind roses and calm percentages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.functions import clock
from airledger.networks import NSW, QLD, REPORT_YEARS, Network, get_network
from airledger.operators import climate, wind
from airledger.operators.normalize import with_calendar_parts
from airledger.plans.inputs import (
    DUST,
    WIND,
    union_network_results,
    readings,
    load_non_null_readings,
)

_CLIMATE = ("air_temp", "rain")


def climate_table(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS, **scope
) -> DataFrame:
    """Compute monthly and annual means of daily temperature extremes and rainfall totals per NSW station."""
    return climate.climate_table(
        readings(spark, data_dir, NSW, _CLIMATE, years=years, **scope), years
    )


def pivot_months(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS, **scope
) -> DataFrame:
    """Pivot the NSW climate tables to one column per month, formatting values as strings with two decimals."""
    return climate.format_months(
        climate.pivot_months(climate_table(spark, data_dir, years, **scope))
    )


def climate_anomalies(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS, **scope
) -> DataFrame:
    """Compute monthly temperature and rainfall anomalies per NSW station, relative to the baseline years."""
    return climate.climate_anomalies(
        readings(spark, data_dir, NSW, _CLIMATE, **scope), years
    )


def exceedance_day_weather(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Summarize wind, temperature and rainfall on days when an NSW station exceeded the daily PM10 limit."""
    return climate.exceedance_day_weather(
        readings(spark, data_dir, NSW, **scope), "pm10", NSW.criteria("24hr")["pm10"]
    )


def wind_rose(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Compute the overall wind rose for each station in both networks, as counts and percentages."""

    def build_network_rose(network: Network) -> DataFrame:
        wind_df = load_non_null_readings(
            spark, data_dir, network.with_wind_in_kmh(), WIND, **scope
        )
        return wind.with_percentages(wind.wind_rose(wind_df))

    return union_network_results(build_network_rose)


def wind_rose_month_hour(
    spark: SparkSession, data_dir: str, network: str = "nsw", **scope
) -> DataFrame:
    """Compute the wind rose per station, month and hour of day."""
    group_cols = ["month", "hour"]
    wind_df = load_non_null_readings(
        spark, data_dir, get_network(network).with_wind_in_kmh(), WIND, **scope
    )
    return wind.wind_rose(with_calendar_parts(wind_df, group_cols), group_cols)


def _rose_with_calms(df: DataFrame, part: str, seasons: str = "legacy") -> DataFrame:
    return wind.rose_with_calms(
        wind.count_wind_cells(with_calendar_parts(df, [part], seasons), [part]), [part]
    )


def wind_rose_hour(
    spark: SparkSession, data_dir: str, network: str = "nsw", **scope
) -> DataFrame:
    """Compute the wind rose and calm percentage per station and hour of day, across all months."""
    wind_df = readings(
        spark, data_dir, get_network(network).with_wind_in_kmh(), WIND, **scope
    )
    return _rose_with_calms(wind_df, "hour")


def wind_rose_season(
    spark: SparkSession,
    data_dir: str,
    seasons: str = "legacy",
    network: str = "nsw",
    **scope
) -> DataFrame:
    """Compute the wind rose and calm percentage per station and season."""
    wind_df = readings(
        spark, data_dir, get_network(network).with_wind_in_kmh(), WIND, **scope
    )
    return _rose_with_calms(wind_df, "season", seasons)


def calm_percentage(
    spark: SparkSession,
    data_dir: str,
    seasons: str = "legacy",
    network: str = "nsw",
    **scope
) -> DataFrame:
    """Compute each station's percentage of calm hours overall, by hour of day and by season."""
    slice_exprs = [
        wind.WHOLE_RECORD,
        wind.HOUR_OF_DAY,
        clock.season("month(ts)", seasons),
    ]
    speed_df = readings(
        spark,
        data_dir,
        get_network(network).with_wind_in_kmh(),
        ["wind_speed"],
        **scope
    )
    return wind.calm_percentage(wind.with_slices(speed_df, slice_exprs), ["slice"])


def pollution_rose(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Aggregate pollutant concentrations by wind direction for each QLD station."""
    return wind.pollution_rose(
        readings(spark, data_dir, QLD.with_wind_in_kmh(), [*WIND, *DUST], **scope), DUST
    )
