"""Build the standardized hourly tables from raw lines. A rerun overwrites its own previous output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airledger.functions.literals import double, text
from airledger.networks import Network
from airledger.operators.grouping import STATION_KEYS
from airledger.operators.joins import lookup_join
from airledger.operators.normalize import (
    with_calendar_parts,
    select_groups,
    to_readings,
    unreadable_rows,
)
from airledger.session import run_concurrently
from airledger.sources.store import Table, save_table, write_observations

_UNIFIED_COLUMNS = (
    "wind_dir",
    "wind_speed_kmh",
    "air_temp",
    "humidity",
    "no2",
    "no2_unit",
    "so2",
    "pm10",
    "pm2_5",
    "rain",
)


def standardize_readings(
    raw: DataFrame,
    network: Network,
    groups: Sequence[str] = (),
    seasons: str | None = None,
) -> DataFrame:
    """Convert raw lines to readings with calendar columns, including the season if a scheme is given.

    ``file_id`` and ``line_no`` are kept unless the network deduplicates, since a row can then have several sources.
    """
    provenance_columns = (
        []
        if network.drop_copies
        else [name for name in ("file_id", "line_no") if name in raw.columns]
    )
    readings = select_groups(
        to_readings(raw, network, keep=["station_id", *provenance_columns]),
        network,
        groups,
    )
    parts = ["year", "month", "day", "hour"]
    return (
        with_calendar_parts(readings, [*parts, "season"], seasons)
        if seasons
        else with_calendar_parts(readings, parts)
    )


def wrangle(
    raw: DataFrame,
    network: Network,
    output: str,
    groups: Sequence[str] = (),
    seasons: str | None = None,
) -> DataFrame:
    """Write the result of `standardize_readings` to ``readings``, and the rejected lines to ``unreadable_rows``."""
    readings = standardize_readings(raw, network, groups, seasons)
    if network.drop_copies:
        # Deduplication shuffles the rows. Cluster them by station again so scans can skip other stations' data.
        readings = readings.sortWithinPartitions("year", "station_id")
    stored, _ = run_concurrently(
        raw.sparkSession,
        lambda: write_observations(readings, f"{output}/readings"),
        lambda: save_table(unreadable_rows(raw, network), f"{output}/unreadable_rows"),
    )
    return stored


def load_unified(
    raw: DataFrame, network: Network, stations: DataFrame, output: str
) -> DataFrame:
    """Load one network into the ``observations`` table shared by all networks, and return the full table.

    Wind speed is always in km/h and measures that the network lacks are null. Other networks' rows and
    files are left unchanged.
    """
    readings = to_readings(raw, network.with_wind_in_kmh())
    column_exprs = {name: name for name in readings.columns} | {
        "no2_unit": text(network.measure("no2").unit)
    }
    conformed = readings.selectExpr(
        "station_id",
        "ts",
        *(
            f"{column_exprs.get(name, double(None))} AS {name}"
            for name in _UNIFIED_COLUMNS
        ),
    )
    enriched = lookup_join(
        conformed, stations.select("station_id", "station_name"), STATION_KEYS, "left"
    ).selectExpr(
        f"{text(network.name)} AS network",
        "station_id",
        "station_name",
        "ts",
        *_UNIFIED_COLUMNS,
        "year(ts) AS year",
    )
    table = Table(raw.sparkSession, f"{output}/observations", ["network", "year"])
    table.put_batch(enriched, network.name)
    return table.read()
