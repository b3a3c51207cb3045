"""Fast approximate queries that run in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from airledger.networks import QLD
from airledger.operators import sketches
from airledger.plans.inputs import (
    DUST,
    PARTICLES,
    POLLUTANTS,
    load_stations,
    load_non_null_readings,
)
from airledger.session import new_scratch_path
from airledger.sources.store import save_table


def approx_hourly_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each QLD station's yearly 90th-percentile pollutant levels in a single pass."""
    return sketches.approximate_hourly_p90(
        load_non_null_readings(spark, data_dir, QLD, POLLUTANTS), POLLUTANTS
    )


def approx_area_percentiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save monthly per-station sketches, then merge them to estimate particulate percentiles per QLD area."""
    monthly_sketches = sketches.monthly_sketches(
        load_non_null_readings(spark, data_dir, QLD, PARTICLES), PARTICLES
    )
    stored_sketches = save_table(
        monthly_sketches,
        f"{output or new_scratch_path(spark, 'sketches')}/monthly_sketches",
    )
    return sketches.area_percentiles(stored_sketches, load_stations(spark, data_dir))


def approx_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the QLD network's distinct station-hours and stations per month and pollutant."""
    return sketches.approximate_coverage(
        load_non_null_readings(spark, data_dir, QLD, DUST), DUST
    )
