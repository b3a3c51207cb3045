"""Fitted distributions, trends and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from airledger.models import (
    coverage,
    distributions,
    fine_particles,
    next_day,
    regression,
    sensor_faults,
    source_factors,
    wind_regimes,
)
from airledger.networks import NSW, QLD
from airledger.plans.inputs import (
    POLLUTANTS,
    WIND,
    readings,
    load_stations,
    load_non_null_readings,
)
from airledger.session import new_scratch_path


def wind_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution, the standard model of site wind, to each QLD station's wind speeds in m/s."""
    return distributions.wind_weibull_fit(
        load_non_null_readings(spark, data_dir, QLD, ["wind_speed"])
    )


def clipped_background_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each QLD station's yearly PM10 background level, excluding smoke events and spikes."""
    return distributions.clipped_background_level(
        load_non_null_readings(spark, data_dir, QLD, ["pm10"]), "pm10"
    )


def coverage_adjusted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust PM10 means for coverage so neighbouring QLD stations that measured on different days are comparable."""
    pm10_df = load_non_null_readings(spark, data_dir, QLD, ["pm10"])
    return coverage.coverage_adjusted_means(
        pm10_df, load_stations(spark, data_dir), "pm10"
    )


def temperature_cycle_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each NSW station's annual and diurnal temperature cycles to give smooth normals despite data gaps."""
    return regression.temperature_cycles(
        load_non_null_readings(spark, data_dir, NSW, ["air_temp"])
    )


def weather_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each QLD station's long-term PM10 trend, with and without adjusting for weather."""
    readings_df = load_non_null_readings(
        spark, data_dir, QLD, ["pm10", *regression.TREND_COVARIATES]
    )
    return regression.weather_adjusted_trend(readings_df, "pm10")


def wind_regime_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the NSW stations into four wind regimes by the shape of their wind roses."""
    wind_df = load_non_null_readings(spark, data_dir, NSW, WIND)
    return wind_regimes.wind_regimes(
        wind_df, output or new_scratch_path(spark, "wind-regimes")
    )


def pm2_5_gap_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict PM2.5 for the QLD rows where it is missing and for the held-out test rows."""
    readings_df = readings(
        spark, data_dir, QLD, fine_particles.MEASURES, keep=["file_id", "line_no"]
    )
    return fine_particles.fill_gaps(
        readings_df, output or new_scratch_path(spark, "fine-particles")
    )


def next_day_exceedance_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast the day-ahead probability that a QLD station exceeds the PM10 limit, for each held-out day."""
    pm10_df = load_non_null_readings(spark, data_dir, QLD, ["pm10"])
    output = output or new_scratch_path(spark, "next-day")
    return next_day.forecast_exceedances(
        pm10_df, "pm10", QLD.criteria("24hr")["pm10"], output
    )


def sensor_fault_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each QLD station-day for sensor faults and identify the most likely fault."""
    readings_df = load_non_null_readings(spark, data_dir, QLD, sensor_faults.MEASURES)
    output = output or new_scratch_path(spark, "sensor-faults")
    return sensor_faults.fault_scores(
        readings_df, load_stations(spark, data_dir), output
    )


def pollution_source_factors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the shares of traffic, industry and smoke in each QLD station's hourly pollutant mix."""
    readings_df = load_non_null_readings(spark, data_dir, QLD, POLLUTANTS)
    return source_factors.apportion_sources(
        readings_df, POLLUTANTS, output or new_scratch_path(spark, "source-factors")
    )
