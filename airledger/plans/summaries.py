"""Yearly and daily pollutant statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs import requests
from airledger.networks import QLD, REPORT_YEARS, get_network
from airledger.operators import summary
from airledger.plans.inputs import (
    DUST,
    POLLUTANT_GROUPS,
    POLLUTANTS,
    load_rows_for_counting,
    read_raw_lines,
    readings,
    load_stations,
    load_non_null_readings,
)
from airledger.session import new_scratch_path
from airledger.sources.store import save_table
from airledger.sources.tables import load_networks, read_table


def yearly_summary(
    spark: SparkSession,
    data_dir: str,
    period: str = "year",
    groups: Sequence[str] = (),
    network: str = "qld",
    **scope,
) -> DataFrame:
    """Compute a network's yearly summary for an averaging period and quantity groups (all measures if empty)."""
    network_config = get_network(network)
    readings_df = readings(
        spark, data_dir, network_config, network_config.in_groups(groups), **scope
    )
    rows_to_count_df = (
        load_rows_for_counting(spark, data_dir, network_config, **scope)
        if period == "1hr"
        else None
    )
    return summary.summarize(readings_df, period, census=rows_to_count_df)


def summary_24hr(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[str] = POLLUTANT_GROUPS,
    **scope,
) -> DataFrame:
    """Compute the maximum and 90th percentile of daily means per QLD station and year."""
    return yearly_summary(spark, data_dir, "24hr", groups, **scope)


def summary_1hr(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[str] = POLLUTANT_GROUPS,
    **scope,
) -> DataFrame:
    """Compute the maximum and 90th percentile of hourly values per QLD station and year."""
    return yearly_summary(spark, data_dir, "1hr", groups, **scope)


def annual_mean(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[str] = POLLUTANT_GROUPS,
    **scope,
) -> DataFrame:
    """Compute the mean of each measure per QLD station and year."""
    return yearly_summary(spark, data_dir, "year", groups, **scope)


def nsw_summary_24hr(
    spark: SparkSession, data_dir: str, groups: Sequence[str] = ("dust",), **scope
) -> DataFrame:
    """Compute the maximum and 90th percentile of daily means per NSW station and year."""
    return yearly_summary(spark, data_dir, "24hr", groups, "nsw", **scope)


def nsw_summary_1hr(
    spark: SparkSession, data_dir: str, groups: Sequence[str] = ("dust",), **scope
) -> DataFrame:
    """Compute the maximum and 90th percentile of hourly values per NSW station and year."""
    return yearly_summary(spark, data_dir, "1hr", groups, "nsw", **scope)


def nsw_annual_mean(
    spark: SparkSession, data_dir: str, groups: Sequence[str] = ("dust",), **scope
) -> DataFrame:
    """Compute the mean of each measure per NSW station and year."""
    return yearly_summary(spark, data_dir, "year", groups, "nsw", **scope)


def daily_mean(
    spark: SparkSession, data_dir: str, output: str | None = None, **scope
) -> DataFrame:
    """Compute pollutant means per QLD station and calendar day, and save them partitioned by year."""
    daily_df = summary.daily_mean(
        readings(spark, data_dir, QLD, POLLUTANTS, **scope), POLLUTANTS
    )
    path = f"{output or new_scratch_path(spark, 'daily-means')}/daily_means"
    return save_table(
        daily_df.selectExpr("*", "year(date) AS year"), path, ["year"]
    ).drop("year")


def transpose_summary(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = REPORT_YEARS,
    groups: Sequence[str] = POLLUTANT_GROUPS,
    network: str = "qld",
    **scope,
) -> DataFrame:
    """Pivot each station's five yearly statistics, with pollutants as rows and years as columns."""
    network_config = get_network(network)
    df = load_non_null_readings(
        spark,
        data_dir,
        network_config,
        network_config.in_groups(groups),
        years=years,
        **scope,
    )
    stats_df = summary.yearly_statistics(
        df, census=load_rows_for_counting(spark, data_dir, network_config, **scope)
    )
    return summary.transpose_summary(stats_df, years)


def year_over_year_change(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Compute the year-over-year change and network rank of each QLD station's annual dust means."""
    return summary.year_over_year_change(
        load_non_null_readings(spark, data_dir, QLD, DUST, **scope), DUST
    )


def summary_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process all queued yearly summary requests for QLD stations and return the results."""
    return requests.answer_requests(
        read_table(spark, data_dir, "report_requests"),
        read_raw_lines(spark, data_dir, QLD),
        load_networks(spark, data_dir)["qld"],
        output or new_scratch_path(spark, "summary-requests"),
    )


def validate_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return validation errors for queued summary requests, and save valid and invalid requests separately."""
    return requests.screen_requests(
        read_table(spark, data_dir, "report_requests"),
        load_stations(spark, data_dir, QLD),
        QLD,
        output or new_scratch_path(spark, "request-screening"),
    )
