"""Input loaders shared by most queries."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airledger.functions.literals import text, string_array_literal
from airledger.networks import NETWORKS, QLD, Network, get_network
from airledger.operators.filters import filter_years, filter_raw_lines_by_year
from airledger.operators.grouping import union_extracts
from airledger.operators.normalize import rescale_readings, to_readings
from airledger.sources.store import Table
from airledger.sources.tables import read_table

POLLUTANT_GROUPS = ("dust", "voc")
POLLUTANTS = tuple(QLD.in_groups(POLLUTANT_GROUPS))
DUST = tuple(QLD.in_groups(["dust"]))
WIND = tuple(QLD.in_groups(["wind"]))
PARTICLES = ("pm10", "pm2_5")

# Selected stations are pushed down to the scan as an IN list, which suits a study but not most of a network.
MAX_SELECTED_STATIONS = 100_000


@dataclass(frozen=True)
class Scope:
    """Filters and data sources for a report's readings. Queries accept these fields as ``**scope``.

    ``stations`` selects by name, in addition to ``station_ids``. If both are empty, all stations are included.
    An empty ``years`` includes all years.
    ``stored_qld`` and ``stored_nsw`` are output directories of the wrangle jobs, read instead of the raw lines.
    """

    stations: Sequence[str] = ()
    station_ids: Sequence[int] = ()
    years: Sequence[int] = ()
    stored_qld: str | None = None
    stored_nsw: str | None = None

    def source(self, spark: SparkSession, data_dir: str, network: Network) -> DataFrame:
        """Read the stored readings if configured, otherwise the raw lines, with filters that can be pushed down."""
        stored_dir = getattr(self, f"stored_{network.name}", None)
        df = (
            Table(spark, f"{stored_dir}/readings").read()
            if stored_dir
            else read_raw_lines(spark, data_dir, network)
        )
        if self.stations or self.station_ids:
            df = df.filter(
                df["station_id"].isin(self._chosen_ids(spark, data_dir, network))
            )
        if not self.years:
            return df
        return (
            filter_years(df, self.years)
            if stored_dir
            else filter_raw_lines_by_year(df, network, self.years)
        )

    def readings(
        self,
        spark: SparkSession,
        data_dir: str,
        network: Network,
        measures: Sequence[str] | None,
        keep: Sequence[str],
        only_valued: bool,
    ) -> DataFrame:
        """Load the readings in scope. Stored and raw sources produce the same result."""
        df = self.source(spark, data_dir, network)
        keep = ["station_id", *keep]
        if "ts" in df.columns:
            return rescale_readings(
                df, get_network(network.name), network, measures, keep, only_valued
            )
        df = to_readings(df, network, measures, keep, only_valued)
        return filter_years(df, self.years) if self.years else df

    def _chosen_ids(
        self, spark: SparkSession, data_dir: str, network: Network
    ) -> list[int]:
        if not self.stations:
            return list(self.station_ids)
        matches = (
            load_stations(spark, data_dir, network, self.stations)
            .select("station_id")
            .take(MAX_SELECTED_STATIONS + 1)
        )
        if len(matches) > MAX_SELECTED_STATIONS:
            raise ValueError(
                f"the names stand for more than {MAX_SELECTED_STATIONS} stations"
            )
        return [*self.station_ids, *(row.station_id for row in matches)]


def read_raw_lines(spark: SparkSession, data_dir: str, network: Network) -> DataFrame:
    """Read a network's raw hourly table, as ingested."""
    return read_table(spark, data_dir, f"{network.name}_hourly")


def readings(
    spark: SparkSession,
    data_dir: str,
    network: Network,
    measures: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    **scope,
) -> DataFrame:
    """Load a network's readings for the given measures and `Scope`."""
    return Scope(**scope).readings(
        spark, data_dir, network, measures, keep, only_valued=False
    )


def load_non_null_readings(
    spark: SparkSession,
    data_dir: str,
    network: Network,
    measures: Sequence[str],
    keep: Sequence[str] = (),
    **scope,
) -> DataFrame:
    """Load readings with at least one non-null measure, for queries that all-null rows do not affect."""
    return Scope(**scope).readings(
        spark, data_dir, network, measures, keep, only_valued=True
    )


def load_rows_for_counting(
    spark: SparkSession, data_dir: str, network: Network, **scope
) -> DataFrame:
    """Load the source rows of `readings`, which are cheaper to count per station."""
    return Scope(**scope).source(spark, data_dir, network)


def load_stations(
    spark: SparkSession,
    data_dir: str,
    network: Network | None = None,
    names: Sequence[str] = (),
) -> DataFrame:
    """Load the stations table, optionally filtered by network and station name."""
    stations = read_table(spark, data_dir, "stations")
    if network:
        stations = stations.filter(f"network = {text(network.name)}")
    return (
        stations.filter(f"array_contains({string_array_literal(names)}, station_name)")
        if names
        else stations
    )


def union_network_results(
    query_fn: Callable[[Network], DataFrame], networks: Iterable[Network] = NETWORKS
) -> DataFrame:
    """Union the results of ``query_fn`` for each network, adding a leading ``network`` column."""
    return union_extracts(
        query_fn(network).selectExpr(f"{text(network.name)} AS network", "*")
        for network in networks
    )
