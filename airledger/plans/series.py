"""Time series, previews and peaks."""

from pyspark.sql import DataFrame, SparkSession

from airledger.networks import NSW, QLD
from airledger.operators import filters, series
from airledger.operators.normalize import get_measure_columns
from airledger.plans.inputs import (
    DUST,
    PARTICLES,
    POLLUTANTS,
    readings,
    load_non_null_readings,
)
from airledger.session import new_scratch_path, get_task_count
from airledger.sources.store import save_table

_LINE = ("file_id", "line_no")
_LISTING = ("station_id", "position", "ts", *DUST)


def hourly_series(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Return the hourly series for the NSW wind speed, particle and nitrogen dioxide charts."""
    readings_df = readings(
        spark, data_dir, NSW, ["wind_speed", "pm2_5", "pm10", "no2"], **scope
    )
    return series.hourly_series(readings_df, get_measure_columns(readings_df))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop QLD readings that are missing any dust measure their station monitors."""
    return filters.drop_incomplete_rows(readings(spark, data_dir, QLD, DUST), DUST)


def sort_by_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Number each QLD station's dust readings in timestamp order and export them."""
    dust_df = readings(spark, data_dir, QLD, DUST, keep=_LINE)
    sorted_df = series.sort_by_time(dust_df, n_ranges=get_task_count(dust_df)).select(
        *_LISTING
    )
    return save_table(
        sorted_df,
        f"{output or new_scratch_path(spark, 'ordered-export')}/ordered_readings",
    )


def first_rows(spark: SparkSession, data_dir: str, n: int = 5, **scope) -> DataFrame:
    """Return each QLD station's earliest ``n`` dust readings as a preview."""
    return series.first_rows(
        readings(spark, data_dir, QLD, DUST, keep=_LINE, **scope), n
    ).select(*_LISTING)


def peak_hourly(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Return each QLD station's maximum hourly value per pollutant, with its timestamp."""
    return series.peak_hourly(
        load_non_null_readings(spark, data_dir, QLD, POLLUTANTS, **scope), POLLUTANTS
    )


def peak_daily(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Return each QLD station's maximum daily mean per particle measure, with its date."""
    return series.peak_daily(
        load_non_null_readings(spark, data_dir, QLD, PARTICLES, **scope), PARTICLES
    )


def highest_days(spark: SparkSession, data_dir: str, n: int = 5, **scope) -> DataFrame:
    """Return the top ``n`` days by daily mean for each QLD station, year and particle measure."""
    return series.highest_days(
        load_non_null_readings(spark, data_dir, QLD, PARTICLES, **scope), PARTICLES, n
    )


def rolling_24h_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour PM10 mean per QLD station, which captures elevated periods that span midnight."""
    pm10_df = load_non_null_readings(spark, data_dir, QLD, ["pm10"])
    return series.rolling_24h_mean(pm10_df, "pm10", QLD.criteria("24hr")["pm10"])


def chart_envelope(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Downsample each QLD station's dust measures to weekly minima and maxima for charting long time series."""
    return series.chart_envelope(
        load_non_null_readings(spark, data_dir, QLD, DUST, **scope), DUST
    )


def diurnal_season_profile(
    spark: SparkSession, data_dir: str, seasons: str = "legacy", **scope
) -> DataFrame:
    """Compute each QLD station's mean dust levels by season and hour of day, with subtotals."""
    return series.diurnal_season_profile(
        load_non_null_readings(spark, data_dir, QLD, DUST, **scope), DUST, seasons
    )
