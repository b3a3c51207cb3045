"""Full and incremental loads of the hourly tables.

Incremental loads ingest the raw rows in one batch per arrival year. Schedulers deliver at least once, so
each load also replays one batch, which must be a no-op. Rerunning with the same ``output`` ingests only
the batches that are new or have gained rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.functions.literals import text
from airledger.jobs import incremental, wrangle
from airledger.networks import NSW, QLD
from airledger.plans.inputs import DUST, read_raw_lines, load_stations
from airledger.session import new_scratch_path
from airledger.sources.tables import read_table


def qld_wrangle(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Build the standardized QLD hourly table with parsed timestamps, calendar fields and gases in ug/m3."""
    raw_df = read_table(spark, data_dir, "qld_hourly", as_stored=True)
    return wrangle.wrangle(
        raw_df, QLD, output or new_scratch_path(spark, "qld-hourly"), groups
    )


def nsw_wrangle(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[str] = (),
    seasons: str = "legacy",
    output: str | None = None,
) -> DataFrame:
    """Build the standardized NSW hourly table.

    Deduplicates rows, rolls midnight over to the next date, converts wind speed to km/h and adds seasons.
    """
    raw_df = read_table(spark, data_dir, "nsw_hourly", as_stored=True)
    return wrangle.wrangle(
        raw_df, NSW, output or new_scratch_path(spark, "nsw-hourly"), groups, seasons
    )


def unified_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load both networks' readings into one table with station names, so they can share the same reports."""
    output = output or new_scratch_path(spark, "unified")
    stations_df = load_stations(spark, data_dir)
    wrangle.load_unified(read_raw_lines(spark, data_dir, QLD), QLD, stations_df, output)
    return wrangle.load_unified(
        read_raw_lines(spark, data_dir, NSW), NSW, stations_df, output
    ).drop("year")


def qld_incremental_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each batch to the QLD hourly table exactly once and return the table's control totals."""
    loader = incremental.AppendLoader(
        spark, QLD, output or new_scratch_path(spark, "qld-append")
    )
    batches = incremental.split_by_arrival(read_raw_lines(spark, data_dir, QLD))
    for batch in [*batches, batches[-1]]:
        loader.offer(batch)
    return loader.holdings()


def nsw_incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the overlapping NSW batches and return the distinct rows, each with its earliest load time."""
    loader = incremental.DeduplicatingLoader(
        spark, output or new_scratch_path(spark, "nsw-merge")
    )
    batches = incremental.split_by_arrival(read_raw_lines(spark, data_dir, NSW))
    for batch in batches:
        loader.offer(batch)
    loader.merge(batches[-1].lines)
    return loader.read()


def qld_revision_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert QLD dust readings, including reissued files, and return the latest per station and timestamp."""
    loader = incremental.UpsertLoader(
        spark, QLD, DUST, output or new_scratch_path(spark, "qld-revisions")
    )
    batches = incremental.split_by_arrival(read_raw_lines(spark, data_dir, QLD))
    ingested_flags = [loader.offer(batch) for batch in batches]
    loader.apply(batches[0].lines)
    if any(ingested_flags):
        loader.table.compact()
    return loader.read()


def summary_refresh(
    spark: SparkSession,
    data_dir: str,
    since: str = "2023-01-01",
    output: str | None = None,
) -> DataFrame:
    """Build the QLD 24-hour PM10 summary from rows loaded before ``since``, then refresh it with later arrivals."""
    summary = incremental.DailySummary(
        spark, QLD, "pm10", output or new_scratch_path(spark, "summary-refresh")
    )
    batch_key_expr = f"if(loaded_at < TIMESTAMP_NTZ {text(since)}, 'early', 'later')"
    batches = incremental.split_by_arrival(
        read_raw_lines(spark, data_dir, QLD), batch_key_expr
    )
    for batch in [*batches, batches[-1]]:
        summary.refresh(batch)
    return summary.read()
