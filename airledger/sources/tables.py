"""Input tables, each a Parquet file or folder named ``<table>.parquet`` inside a data folder."""

import re
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from airledger.networks import NETWORKS, NSW, QLD, Limit, Measure, Network
from airledger.sources.folders import escape_glob

# Settings tables describe layouts and limits. They don't grow with the number of readings.
MAX_SETTINGS_ROWS = 10_000

_BATCH_BYTES_PER_CORE = 256 * 2**20

# By default a stream ignores files over a week older than the newest, which would skip backfills that preserve mtimes.
_UNLIMITED_FILE_AGE = "1000000d"

SHEETS_TYPE = "array<struct<sheet_name: string, grid: array<array<string>>>>"


def _build_hourly_schema(network: Network) -> str:
    metadata_fields = (
        "station_id bigint, file_id bigint, line_no int, loaded_at timestamp_ntz"
    )
    measure_fields = ", ".join(f"{name} double" for name in network.names)
    return f"{metadata_fields}, date_text string, time_text string, {measure_fields}"


SCHEMAS = {
    "stations": "station_id bigint, station_name string, network string, area_id bigint, source_root string",
    "qld_hourly": _build_hourly_schema(QLD),
    "nsw_hourly": _build_hourly_schema(NSW),
    "web_responses": "url string, http_status int, content_type string, fetched_at timestamp_ntz, body string",
    "nsw_workbooks": f"file_path string, saved_at timestamp_ntz, sheets {SHEETS_TYPE}",
    "nsw_export_posts": (
        "post_id bigint, posted_at timestamp_ntz, station_id bigint, start_text string, end_text string,"
        " quantities array<string>, http_status int, body string"
    ),
    "nsw_export_files": "url string, http_status int, content_type string, fetched_at timestamp_ntz, content binary",
    "report_requests": (
        "request_id bigint, requested_at timestamp_ntz, station_id bigint, report_years array<int>,"
        " quantity_groups array<string>, avg_period string"
    ),
    "measure_headers": (
        "header_text string, network string, match_rank int, measure string, raw_unit string,"
        " factor double, quantity_group string"
    ),
    "criteria": "network string, measure string, avg_period string, criterion double",
}


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, as_stored: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, or with the files' own schema if ``as_stored`` is set."""
    reader = spark.read if as_stored else spark.read.schema(SCHEMAS[table_name])
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table's existing and new files. A backlog is split across micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # A file stream only accepts folders and globs; this glob matches the table as either a file or a folder.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{table_name}.parquet}}")


def _collect_settings(spark: SparkSession, data_dir: str, table_name: str) -> list[Row]:
    rows = read_table(spark, data_dir, table_name).take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"{table_name} has more than {MAX_SETTINGS_ROWS} rows")
    return rows


def _row_to_measure(row: Row) -> Measure:
    if not re.fullmatch(r"[A-Za-z]\w*", row.measure, re.ASCII):
        raise ValueError(
            f"measure_headers names {row.measure!r}, which is not a plain column name"
        )
    return Measure(
        row.measure, row.header_text, factor=row.factor, group=row.quantity_group
    )


def load_limits(spark: SparkSession, data_dir: str) -> dict[str, tuple[Limit, ...]]:
    """Load limits from the ``criteria`` table, keyed by network name."""
    rows = _collect_settings(spark, data_dir, "criteria")
    return {
        network.name: tuple(
            Limit(r.measure, r.avg_period, r.criterion)
            for r in rows
            if r.network == network.name
        )
        for network in NETWORKS
    }


def load_networks(
    spark: SparkSession, data_dir: str, with_limits: bool = False
) -> dict[str, Network]:
    """Return networks keyed by name, configured from the ``measure_headers`` table and optionally ``criteria``."""
    headers = _collect_settings(spark, data_dir, "measure_headers")
    headers.sort(key=lambda row: (row.match_rank, row.header_text))
    limits = load_limits(spark, data_dir) if with_limits else {}

    def configure_network(network: Network) -> Network:
        measures = tuple(
            _row_to_measure(row) for row in headers if row.network == network.name
        )
        return replace(
            network, measures=measures, limits=limits.get(network.name, network.limits)
        )

    return {network.name: configure_network(network) for network in NETWORKS}
