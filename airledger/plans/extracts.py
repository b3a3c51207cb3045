"""Extracts of the hourly data for downstream tools, such as dispersion models and wind rose plotters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.networks import NSW, QLD, REPORT_YEARS
from airledger.operators import filters, normalize
from airledger.plans.inputs import (
    POLLUTANT_GROUPS,
    WIND,
    union_network_results,
    read_raw_lines,
    readings,
)


def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both networks' raw lines by column name, keeping duplicates."""
    return union_network_results(
        lambda network: normalize.nullify_non_finite(
            read_raw_lines(spark, data_dir, network)
        )
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw NSW lines. Duplicates come from overlapping and reloaded workbooks."""
    return normalize.drop_duplicate_rows(read_raw_lines(spark, data_dir, NSW))


def select_groups(
    spark: SparkSession, data_dir: str, groups: Sequence[str] = POLLUTANT_GROUPS
) -> DataFrame:
    """Return the QLD readings for the given measure groups."""
    return normalize.select_groups(readings(spark, data_dir, QLD), QLD, groups)


def filter_years(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Return the NSW temperature and rain readings for the given years, used to build the climate tables."""
    return filters.filter_years(
        readings(spark, data_dir, NSW, ["air_temp", "rain"]), years
    )


def filter_month_hour(
    spark: SparkSession, data_dir: str, month: int = 1, hour: int = 9
) -> DataFrame:
    """Return the NSW wind readings for the given calendar month and hour of day."""
    return filters.filter_month_hour(readings(spark, data_dir, NSW, WIND), month, hour)


def filter_hour(spark: SparkSession, data_dir: str, hour: int = 15) -> DataFrame:
    """Return the NSW wind readings for the given hour of day, across all months."""
    return filters.filter_hour(readings(spark, data_dir, NSW, WIND), hour)


def filter_season(
    spark: SparkSession, data_dir: str, season: str = "autumn", seasons: str = "legacy"
) -> DataFrame:
    """Return the NSW wind readings for the given season."""
    return filters.filter_season(readings(spark, data_dir, NSW, WIND), season, seasons)
