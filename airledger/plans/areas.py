"""Study area queries: background levels, regional events and agreement between neighbouring stations."""

from pyspark.sql import DataFrame, SparkSession

from airledger.networks import NSW, QLD
from airledger.operators import areas, summary, wind
from airledger.operators.filters import filter_hour
from airledger.operators.normalize import with_calendar_parts
from airledger.plans.inputs import (
    DUST,
    WIND,
    read_raw_lines,
    load_stations,
    load_non_null_readings,
)

# Weather services publish wind roses for 9 am and 3 pm.
_OBSERVATION_HOURS = (9, 15)


def area_background_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conservative yearly background levels per QLD study area, as the maximum across its stations."""
    dust = load_non_null_readings(spark, data_dir, QLD, DUST)
    statistics = summary.yearly_statistics(
        dust, DUST, census=read_raw_lines(spark, data_dir, QLD)
    )
    return areas.background_levels(statistics, load_stations(spark, data_dir))


def area_wide_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PM10 exceedance days per QLD area, distinguishing regional dust or smoke from local events."""
    pm10 = load_non_null_readings(spark, data_dir, QLD, ["pm10"])
    return areas.exceedance_days(
        pm10, load_stations(spark, data_dir), "pm10", QLD.criteria("24hr")["pm10"]
    )


def station_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of hourly PM10 between QLD stations in the same area."""
    pm10 = load_non_null_readings(spark, data_dir, QLD, ["pm10"])
    return areas.station_correlation(pm10, load_stations(spark, data_dir), "pm10")


def station_area_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each QLD station's hourly PM10 with the mean of the other stations in its area."""
    pm10 = load_non_null_readings(spark, data_dir, QLD, ["pm10"])
    return areas.area_correlation(pm10, load_stations(spark, data_dir), "pm10")


def similar_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighbouring QLD stations with correlated PM10, so that one can serve as a proxy for another."""
    pm10 = load_non_null_readings(spark, data_dir, QLD, ["pm10"])
    return areas.similar_station_groups(pm10, load_stations(spark, data_dir), "pm10")


def _observation_hour_roses(spark: SparkSession, data_dir: str) -> DataFrame:
    wind_readings = with_calendar_parts(
        load_non_null_readings(spark, data_dir, NSW, WIND), ["hour"]
    )
    return wind.wind_rose(filter_hour(wind_readings, *_OBSERVATION_HOURS), ["hour"])


def wind_rose_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise overlap of 9 am and 3 pm wind roses between NSW stations in the same area."""
    return areas.rose_overlap(
        _observation_hour_roses(spark, data_dir),
        load_stations(spark, data_dir),
        ["hour"],
    )


def wind_rose_area_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap of each NSW station's 9 am and 3 pm wind roses with those of the rest of its area."""
    return areas.rose_agreement(
        _observation_hour_roses(spark, data_dir),
        load_stations(spark, data_dir),
        ["hour"],
    )
