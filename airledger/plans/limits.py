"""Compliance with air-quality limits."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from airledger.networks import CORRECTED_FACTORS, Network, get_network
from airledger.operators import criteria
from airledger.operators.grouping import union_extracts
from airledger.plans.inputs import (
    PARTICLES,
    union_network_results,
    readings,
    load_non_null_readings,
)
from airledger.session import new_scratch_path
from airledger.sources.store import save_table
from airledger.sources.tables import load_networks


def _resolve_daily_limits(
    name: str, limits: Sequence[str]
) -> tuple[Network, list[str], dict[str, float]]:
    """Return the network, the measures in ``limits`` (particles by default) and their 24-hour limits by column."""
    network = get_network(name)
    if limits:
        daily_limits = (
            replace(network, limits=()).with_limits(limits, "24hr").criteria("24hr")
        )
    else:
        daily_limits = network.criteria("24hr", PARTICLES)
    if not daily_limits:
        raise ValueError(
            f"none of {list(limits)} is a 24-hour limit of something that {name} measures"
        )
    return (
        network,
        list(daily_limits),
        {
            network.measure(measure).column: limit
            for measure, limit in daily_limits.items()
        },
    )


def daily_exceedances(
    spark: SparkSession,
    data_dir: str,
    network: str = "qld",
    limits: Sequence[str] = (),
    **scope,
) -> DataFrame:
    """Return the station-days whose mean exceeds the 24-hour particle limits, or custom limits such as pm10=40."""
    network_config, measures, daily_limits = _resolve_daily_limits(network, limits)
    return criteria.daily_exceedances(
        load_non_null_readings(spark, data_dir, network_config, measures, **scope),
        daily_limits,
    )


def exceedance_episodes(
    spark: SparkSession,
    data_dir: str,
    network: str = "qld",
    limits: Sequence[str] = (),
    **scope,
) -> DataFrame:
    """Find pollution episodes: consecutive days above the particle limits, or custom limits such as pm10=40."""
    network_config, measures, daily_limits = _resolve_daily_limits(network, limits)
    return criteria.exceedance_episodes(
        load_non_null_readings(spark, data_dir, network_config, measures, **scope),
        daily_limits,
    )


def nsw_background_particles(
    spark: SparkSession, data_dir: str, limits: Sequence[str] = (), **scope
) -> DataFrame:
    """Return each NSW station's daily particle series, with the limit and the highest daily mean on record."""
    network_config, measures, daily_limits = _resolve_daily_limits("nsw", limits)
    return criteria.background_series(
        readings(spark, data_dir, network_config, measures, **scope), daily_limits
    )


def hourly_no2_vs_criterion(
    spark: SparkSession, data_dir: str, limits: Sequence[str] = (), **scope
) -> DataFrame:
    """Compare both networks' nitrogen dioxide readings with the 1-hour limit, or a custom limit such as no2=120."""

    def compare_with_limit(network: Network) -> DataFrame:
        no2_df = readings(spark, data_dir, network, ["no2"], **scope)
        return criteria.hourly_vs_criterion(
            no2_df, "no2", network.with_limits(limits, "1hr").criteria("1hr")["no2"]
        )

    return union_network_results(compare_with_limit)


def assess_criteria(
    spark: SparkSession, data_dir: str, output: str | None = None, **scope
) -> DataFrame:
    """Assess each station and year against every limit in the ``criteria`` table and save the results."""
    assessment_df = union_network_results(
        lambda network: criteria.assess_criteria(
            readings(spark, data_dir, network, **scope), network
        ),
        load_networks(spark, data_dir, with_limits=True).values(),
    )
    return save_table(
        assessment_df, f"{output or new_scratch_path(spark, 'assessment')}/assessment"
    )


def assess_criteria_corrected(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Assess compliance with corrected conversion factors, so NSW NO2 is compared with its limits in ug/m3."""
    return union_network_results(
        lambda network: criteria.assess_criteria(
            readings(spark, data_dir, network, **scope), network
        ),
        [
            network.corrected()
            for network in load_networks(spark, data_dir, with_limits=True).values()
        ],
    )


def exceedance_counts(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Count the readings and days above each short-term limit in the ``criteria`` table, per station and year."""
    return union_network_results(
        lambda network: criteria.exceedance_counts(
            readings(spark, data_dir, network, **scope), network
        ),
        load_networks(spark, data_dir, with_limits=True).values(),
    )


def corrected_factor_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly results under the suspect unit conversion factors and the physically correct ones."""

    def compute_impact(
        network: Network, measure: str, corrected_factor: float
    ) -> DataFrame:
        unconverted_df = load_non_null_readings(
            spark, data_dir, network.with_measure(measure, factor=1), [measure]
        )
        factors = {
            "listed": network.measure(measure).factor,
            "corrected": corrected_factor,
        }
        return criteria.factor_impact(
            unconverted_df, measure, factors, network.criteria("1hr").get(measure)
        )

    return union_network_results(
        lambda network: union_extracts(
            compute_impact(network, *correction)
            for correction in CORRECTED_FACTORS[network.name].items()
        )
    )
