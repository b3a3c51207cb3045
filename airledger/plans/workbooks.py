"""Manifest, ingestion and reporting plans for the NSW workbooks.

Workbooks are read from the decoded ``nsw_workbooks`` table, or from files if ``folder`` is given. The folder is either
an ancestor of the station folders, such as ``/exports`` for ``/exports/north/``, or one that mirrors their full paths.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs import workbooks as jobs
from airledger.jobs.exports import download_exports, get_download_folder
from airledger.networks import NSW, REPORT_YEARS, Measure
from airledger.plans.inputs import load_stations
from airledger.session import new_scratch_path, ensure_parallelism
from airledger.sources import export_form, web, workbooks
from airledger.sources.decoders import decoder_named
from airledger.sources.tables import load_networks, read_table
from airledger.sources.workbooks import WORKBOOK_YEARS


def _load_workbook_inputs(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    years: Sequence[int],
    folder: str | None,
    decoder: str,
) -> tuple[DataFrame, DataFrame, Sequence[int]]:
    """Load the common workbook job inputs: the named NSW stations (all if empty), decoded workbooks and years."""
    stations = load_stations(spark, data_dir, NSW, names)
    if folder:
        workbooks_df = workbooks.read_workbooks(
            workbooks.workbook_manifest(stations, years), folder, decoder_named(decoder)
        )
    else:
        workbooks_df = ensure_parallelism(
            read_table(spark, data_dir, "nsw_workbooks"), "file_path"
        )
    return stations, workbooks_df, years


def workbook_manifest(
    spark: SparkSession, data_dir: str, years: Sequence[int] = WORKBOOK_YEARS
) -> DataFrame:
    """List the expected workbooks for each NSW station, flagging those that are missing or invalid."""
    manifest_df = workbooks.workbook_manifest(
        load_stations(spark, data_dir, NSW), years
    )
    return workbooks.get_manifest_states(
        manifest_df,
        workbooks.extract_data_sheets(read_table(spark, data_dir, "nsw_workbooks")),
    )


def workbook_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each workbook header to a measure, reporting unknown and ambiguous columns."""
    sheets_df = workbooks.extract_data_sheets(
        read_table(spark, data_dir, "nsw_workbooks")
    )
    return workbooks.map_headers_to_measures(
        sheets_df, load_networks(spark, data_dir)["nsw"]
    )


def nsw_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    stations: Sequence[str] = (),
    years: Sequence[int] = WORKBOOK_YEARS,
    folder: str | None = None,
    decoder: str = "xls",
    output: str | None = None,
) -> DataFrame:
    """Ingest hourly readings from the NSW workbooks, deduplicating rows where consecutive workbooks overlap."""
    output = output or new_scratch_path(spark, "workbook-ingest")
    inputs = _load_workbook_inputs(spark, data_dir, stations, years, folder, decoder)
    return jobs.ingest_workbooks(*inputs, output)


def nsw_workbook_dust_report(
    spark: SparkSession,
    data_dir: str,
    stations: Sequence[str] = (),
    years: Sequence[int] = WORKBOOK_YEARS,
    groups: Sequence[str] = ("dust",),
    folder: str | None = None,
    decoder: str = "xls",
    output: str | None = None,
) -> DataFrame:
    """Compute yearly, 24-hour and 1-hour pollutant statistics directly from NSW station workbooks."""
    output = output or new_scratch_path(spark, "dust-report")
    inputs = _load_workbook_inputs(spark, data_dir, stations, years, folder, decoder)
    return jobs.dust_report(*inputs, output, groups)


def nsw_workbook_climate_report(
    spark: SparkSession,
    data_dir: str,
    stations: Sequence[str] = (),
    years: Sequence[int] = WORKBOOK_YEARS,
    climate_years: Sequence[int] = REPORT_YEARS,
    folder: str | None = None,
    decoder: str = "xls",
    output: str | None = None,
) -> DataFrame:
    """Build the three climate tables, pivoted by month, directly from NSW station workbooks."""
    output = output or new_scratch_path(spark, "climate-report")
    inputs = _load_workbook_inputs(spark, data_dir, stations, years, folder, decoder)
    return jobs.climate_report(*inputs, output, climate_years)


def nsw_workbook_wind_report(
    spark: SparkSession,
    data_dir: str,
    stations: Sequence[str] = (),
    years: Sequence[int] = WORKBOOK_YEARS,
    months: Sequence[int] = jobs.ROSE_MONTHS,
    hours: Sequence[int] = jobs.ROSE_HOURS,
    seasons: str = "legacy",
    folder: str | None = None,
    decoder: str = "xls",
    output: str | None = None,
) -> DataFrame:
    """Compute monthly, annual and seasonal wind roses directly from NSW station workbooks."""
    output = output or new_scratch_path(spark, "wind-report")
    inputs = _load_workbook_inputs(spark, data_dir, stations, years, folder, decoder)
    return jobs.wind_report(*inputs, output, months, hours, seasons)


def nsw_workbook_all_measures(
    spark: SparkSession,
    data_dir: str,
    stations: Sequence[str] = (),
    years: Sequence[int] = WORKBOOK_YEARS,
    groups: Sequence[str] = (),
    tokens: Sequence[str] = (),
    folder: str | None = None,
    decoder: str = "xls",
    output: str | None = None,
) -> DataFrame:
    """Every value in the nsw workbooks, also of further measures, which tokens like OZONE=o3:21.4:dust can name."""
    output = output or new_scratch_path(spark, "all-measures")
    inputs = _load_workbook_inputs(spark, data_dir, stations, years, folder, decoder)
    return jobs.ingest_all_measures(
        *inputs, output, groups, [*map(Measure.parse, tokens)]
    ).drop("year")


def nsw_export_download(
    spark: SparkSession,
    data_dir: str,
    stations: Sequence[str] = (),
    years: Sequence[int] = WORKBOOK_YEARS,
    quantities: Sequence[str] = export_form.QUANTITY_CHECKBOXES,
    form_url: str | None = None,
    connections: int = web.CONNECTIONS,
    output: str | None = None,
) -> DataFrame:
    """Download yearly station workbooks via ``form_url`` or recorded responses, and return each request's status."""
    if form_url:
        client = web.Web(connections)
        submitter = export_form.make_live_submitter(client, form_url)
        fetcher = client.files
    else:
        submitter = export_form.make_replay_submitter(
            read_table(spark, data_dir, "nsw_export_posts")
        )
        fetcher = web.recorded(
            read_table(spark, data_dir, "nsw_export_files").withColumnRenamed(
                "content", "body"
            )
        )
    requests_df = export_form.build_export_requests(
        load_stations(spark, data_dir, NSW, stations), years, quantities
    )
    return download_exports(
        requests_df, submitter, fetcher, output or new_scratch_path(spark, "exports")
    )


def nsw_export_ingest(
    spark: SparkSession,
    data_dir: str,
    stations: Sequence[str] = (),
    years: Sequence[int] = WORKBOOK_YEARS,
    form_url: str | None = None,
    connections: int = web.CONNECTIONS,
    output: str | None = None,
) -> DataFrame:
    """Download NSW station .xls files through the export form and ingest their hourly readings."""
    output = output or new_scratch_path(spark, "export-ingest")
    nsw_export_download(
        spark,
        data_dir,
        stations,
        years,
        form_url=form_url,
        connections=connections,
        output=output,
    )
    return nsw_workbook_ingest(
        spark, data_dir, stations, years, get_download_folder(output), output=output
    ).drop("season")
