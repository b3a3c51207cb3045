"""End-to-end studies that standardize the readings once and reuse them across reports."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs import study
from airledger.networks import NSW, QLD, Network, get_network
from airledger.plans import loads
from airledger.plans.inputs import (
    POLLUTANT_GROUPS,
    union_network_results,
    readings,
    load_non_null_readings,
)
from airledger.session import (
    READING_SCAN_DEFAULTS,
    run_concurrently,
    new_scratch_path,
    temporary_defaults,
)
from airledger.sources.store import Table
from airledger.sources.tables import load_limits

_WRANGLE = {QLD.name: loads.qld_wrangle, NSW.name: loads.nsw_wrangle}


def station_study_report(
    spark: SparkSession,
    data_dir: str,
    networks: Sequence[str] = ("qld", "nsw"),
    groups: Sequence[str] = POLLUTANT_GROUPS,
    limits: Sequence[str] = (),
    seasons: str = "legacy",
    name: str = "study",
    output: str | None = None,
    **scope,
) -> DataFrame:
    """Report yearly statistics and exceedances for selected stations, and write their wind roses and climate tables."""
    output = output or new_scratch_path(spark, "studies")
    limits_by_network = load_limits(spark, data_dir)

    def build_report(network: Network) -> DataFrame:
        path_key = f"stored_{network.name}"
        network_scope = {
            **scope,
            path_key: scope.get(path_key) or f"{output}/{network.name}_hourly",
        }
        if (
            not scope.get(path_key)
            and not Table(spark, f"{network_scope[path_key]}/readings").exists()
        ):
            _WRANGLE[network.name](spark, data_dir, output=network_scope[path_key])
        report_dir = f"{output}/{name}/{network.name}"
        measures = network.in_groups(groups)
        # A network with none of the requested measures still needs one to define the schema of its empty tables.
        report_measures = measures or network.names[:1]
        readings_df = load_non_null_readings(
            spark, data_dir, network, report_measures, **network_scope
        ).toDF("station_id", "ts", *report_measures)
        jobs = [
            lambda: study.pollutant_study(
                readings_df if measures else readings_df.limit(0),
                network,
                report_measures,
                report_dir,
            )
        ]
        if "rain" in network.names:
            jobs.append(
                lambda: study.weather_study(
                    readings(spark, data_dir, network, **network_scope),
                    report_dir,
                    seasons,
                )
            )
        return run_concurrently(spark, *jobs)[0]

    selected_networks = [
        replace(
            get_network(network_name), limits=limits_by_network[network_name]
        ).with_limits(limits)
        for network_name in dict.fromkeys(networks)
    ]
    # Deduplication and daily aggregation tasks keep an in-memory entry for many of the rows they scan.
    with temporary_defaults(spark, READING_SCAN_DEFAULTS):
        reports = run_concurrently(
            spark, *(partial(build_report, network) for network in selected_networks)
        )
    return union_network_results(
        dict(zip(selected_networks, reports)).get, selected_networks
    )
