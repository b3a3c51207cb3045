"""Ingest station workbooks as readings and build dust, climate and wind reports.

Every job skips missing and unusable workbooks and lists them in ``skipped_workbooks``.
``years`` are range boundaries: the last one only marks the end of the preceding workbook.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from airledger.functions.literals import string_array_literal
from airledger.functions.numbers import format_report
from airledger.networks import NSW, NSW_EXTRA_MEASURES, REPORT_YEARS, Measure, Network
from airledger.operators import climate, summary, wind
from airledger.operators.joins import join_payloads
from airledger.operators.normalize import (
    with_calendar_parts,
    to_readings,
    unreadable_rows,
    with_timestamp,
)
from airledger.session import checkpoint, run_concurrently
from airledger.sources import workbooks as source
from airledger.sources.store import Table, save_table, write_observations

# The default wind report covers midsummer and midwinter, at night, in the morning and in the afternoon.
ROSE_MONTHS = (1, 7)
ROSE_HOURS = (3, 9, 15)


def _run_on_workbooks(
    job: Callable[[DataFrame], DataFrame],
    stations: DataFrame,
    workbooks: DataFrame,
    years: Sequence[int],
    network: Network,
    output: str,
) -> DataFrame:
    """Run a job on the stations' data sheets while reporting missing or unusable workbooks."""
    manifest = source.workbook_manifest(stations, years).select(
        "station_id", "year", "file_path"
    )

    def extract_sheets(df: DataFrame) -> DataFrame:
        return source.flag_header_collisions(source.extract_data_sheets(df), network)

    skipped = (
        source.get_manifest_states(manifest, extract_sheets(workbooks))
        .filter("state != 'ok'")
        .drop("n_rows")
    )
    result, _ = run_concurrently(
        stations.sparkSession,
        lambda: job(extract_sheets(join_payloads(manifest, workbooks, "file_path"))),
        lambda: save_table(skipped, f"{output}/skipped_workbooks"),
    )
    return result


def _run_on_raw_lines(
    job: Callable[[DataFrame], DataFrame],
    stations: DataFrame,
    workbooks: DataFrame,
    years: Sequence[int],
    network: Network,
    output: str,
) -> DataFrame:
    """Run a job on the raw lines of the usable workbooks, via `_run_on_workbooks`."""

    def parse_and_run(sheets: DataFrame) -> DataFrame:
        return job(
            source.parse_workbook_rows(sheets, network, ["station_id", "file_path"])
        )

    return _run_on_workbooks(parse_and_run, stations, workbooks, years, network, output)


def ingest_workbooks(
    stations: DataFrame,
    workbooks: DataFrame,
    years: Sequence[int],
    output: str,
    network: Network = NSW,
) -> DataFrame:
    """Load the workbooks into ``readings``, quarantining rows with unparseable timestamps in ``unreadable_rows``."""

    def job(lines: DataFrame) -> DataFrame:
        readings = with_calendar_parts(to_readings(lines, network), ["year", "season"])
        invalid_rows = unreadable_rows(lines.drop(*network.names), network)
        stored, _ = run_concurrently(
            lines.sparkSession,
            lambda: write_observations(readings, f"{output}/readings"),
            lambda: save_table(invalid_rows, f"{output}/unreadable_rows"),
        )
        return stored

    return _run_on_raw_lines(job, stations, workbooks, years, network, output)


def ingest_all_measures(
    stations: DataFrame,
    workbooks: DataFrame,
    years: Sequence[int],
    output: str,
    groups: Sequence[str] = (),
    tokens: Sequence[Measure] = (),
    exact_measures: Sequence[Measure] = NSW_EXTRA_MEASURES,
    network: Network = NSW,
) -> DataFrame:
    """Load every workbook column into ``readings`` in long format, and write their ``statistics``.

    A header not matched by the network, ``tokens`` or ``exact_measures`` becomes a measure of that name, with no
    unit conversion. Rows are deduplicated on all values before filtering by ``groups`` (empty keeps all measures).
    """
    extended_network = replace(
        network, measures=(*network.measures, *tokens, *exact_measures)
    )
    selected_measures = string_array_literal(
        extended_network.measure(name).column
        for name in extended_network.in_groups(groups)
    )

    def job(sheets: DataFrame) -> DataFrame:
        lines = with_timestamp(
            source.parse_dynamic_measure_rows(
                sheets, network, tokens, exact_measures, ["station_id"]
            ),
            network,
        ).distinct()
        values = lines.selectExpr("station_id", "ts", "inline(values)").selectExpr(
            "station_id", "ts", "year(ts) AS year", "measure", "value * factor AS value"
        )
        values = (
            values.filter(f"array_contains({selected_measures}, measure)")
            if groups
            else values
        )
        stored = write_observations(values, f"{output}/readings")
        save_table(
            summary.reported(summary.yearly_statistics_from_long(stored)),
            f"{output}/statistics",
        )
        return stored

    return _run_on_workbooks(job, stations, workbooks, years, network, output)


def dust_report(
    stations: DataFrame,
    workbooks: DataFrame,
    years: Sequence[int],
    output: str,
    groups: Sequence[str] = ("dust",),
    network: Network = NSW,
) -> DataFrame:
    """Write the yearly, 24-hour and 1-hour ``statistics`` for the given quantity groups."""
    measures = network.in_groups(groups)

    def job(lines: DataFrame) -> DataFrame:
        readings = checkpoint(to_readings(lines, network, measures))
        return save_table(
            summary.reported(summary.yearly_statistics(readings)),
            f"{output}/statistics",
        )

    return _run_on_raw_lines(job, stations, workbooks, years, network, output)


def climate_report(
    stations: DataFrame,
    workbooks: DataFrame,
    years: Sequence[int],
    output: str,
    climate_years: Sequence[int] = REPORT_YEARS,
    network: Network = NSW,
) -> DataFrame:
    """Write ``climate`` with months as columns, and ``climate_text`` as formatted CSV partitioned by statistic."""

    def job(lines: DataFrame) -> DataFrame:
        climate_stats = climate.climate_table(
            to_readings(lines, network, ["air_temp", "rain"]), climate_years
        )
        stored = save_table(climate.pivot_months(climate_stats), f"{output}/climate")
        csv_table = Table(
            lines.sparkSession,
            f"{output}/climate_text",
            ["statistic"],
            file_format="csv",
        )
        csv_table.replace(climate.format_months(stored))
        return stored

    return _run_on_raw_lines(job, stations, workbooks, years, network, output)


def wind_report(
    stations: DataFrame,
    workbooks: DataFrame,
    years: Sequence[int],
    output: str,
    months: Sequence[int] = ROSE_MONTHS,
    hours: Sequence[int] = ROSE_HOURS,
    seasons: str = "legacy",
    network: Network = NSW,
) -> DataFrame:
    """Write ``roses`` and ``calms`` for each season, and for the given hours in the given months and the full year."""
    slices = wind.build_report_slices(months, hours, seasons)

    def job(lines: DataFrame) -> DataFrame:
        wind_readings = to_readings(
            lines, network.with_wind_in_kmh(), network.in_groups(["wind"])
        )
        cell_counts = checkpoint(
            wind.count_wind_cells(wind.with_slices(wind_readings, slices), ["slice"])
        )
        roses = wind.rose_with_calms(cell_counts, ["slice"]).selectExpr(
            "* EXCEPT (calm_pct)", f"{format_report('calm_pct', '%')} AS calm_text"
        )
        stored, _ = run_concurrently(
            lines.sparkSession,
            lambda: save_table(roses, f"{output}/roses"),
            lambda: save_table(
                wind.calm_percentage_from_cells(cell_counts, ["slice"]),
                f"{output}/calms",
            ),
        )
        return stored

    return _run_on_raw_lines(job, stations, workbooks, years, network, output)


def tabulate_cells(workbooks: DataFrame, output: str) -> DataFrame:
    """Return every non-empty data cell of newly decoded workbooks, regardless of their headers.

    The workbooks are first written to ``workbooks`` so that each file is decoded only once. Those that are
    corrupt or lack the data sheet are listed in ``unreadable_files``.
    """
    sheets = source.extract_data_sheets(save_table(workbooks, f"{output}/workbooks"))
    unreadable = sheets.filter("state IN ('corrupt', 'no_sheet')").drop(
        "header", "header_row", "data_rows"
    )
    save_table(unreadable, f"{output}/unreadable_files")
    return source.extract_workbook_cells(sheets)
