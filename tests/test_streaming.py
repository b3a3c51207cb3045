"""Tests for streaming queries with incremental, out-of-order input files and restarts between batches."""

import os
from datetime import date
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airledger.networks import QLD
from airledger.operators.normalize import to_readings
from airledger.sources.store import KeyedTable
from airledger.sources.tables import SCHEMAS, stream_table
from airledger.streaming import summaries
from airledger.streaming.live import LOCAL_STATE_PARTITIONS
from tests.support import make_arrow_table, assert_rows_equal, line

STREAMED_TABLES = ("qld_hourly", "nsw_hourly", "web_responses")


class StreamInputDir:
    """Streaming source directory for raw QLD rows, read one file per micro-batch."""

    def __init__(self, spark, folder: Path):
        self.folder = folder / "qld_hourly.parquet"
        self.folder.mkdir()
        self.readings = to_readings(
            stream_table(spark, str(folder), "qld_hourly", files_per_batch=1),
            QLD,
            ["pm10"],
        )

    def deliver(self, *readings: tuple[str, float]) -> None:
        arrow_table = make_arrow_table(
            SCHEMAS["qld_hourly"], [line(ts, pm10=pm10) for ts, pm10 in readings]
        )
        staging_path = self.folder / ".draft"
        pq.write_table(arrow_table, staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


def test_running_stream_retracts_and_restores_exceedance(spark, tmp_path, output):
    source = StreamInputDir(spark, tmp_path)
    stream = summaries.exceedance_register(
        source.readings, {"pm10": 50}, output, every="100 milliseconds"
    )
    try:
        for pm10, expected in ((90.0, [(90.0, 1)]), (10.0, []), (80.0, [(60.0, 3)])):
            source.deliver(("2019-01-01 01:00", pm10))
            stream.queries[0].processAllAvailable()
            assert_rows_equal(stream.read().select("daily_mean", "n_values"), expected)
    finally:
        stream.stop()


@pytest.mark.parametrize("last_written", ["daily_means", "open_days"])
def test_replay_is_idempotent_when_batch_fails_after_write(
    spark, tmp_path, output, monkeypatch, last_written
):
    source = StreamInputDir(spark, tmp_path)
    source.deliver(("2019-01-01 01:00", 10.0), ("2019-01-02 01:00", 20.0))
    assert_rows_equal(
        summaries.daily_means(source.readings, ["pm10"], output).result(),
        [(1, date(2019, 1, 1), 1, 10.0)],
    )

    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, changes):
        original_upsert(table, changes)
        if table.folder.path.endswith(last_written):
            raise ConnectionError("interrupted")

    source.deliver(("2019-01-01 02:00", 30.0), ("2019-01-03 01:00", 5.0))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="interrupted"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        summaries.daily_means(source.readings, ["pm10"], output).result()
    assert_rows_equal(
        summaries.daily_means(source.readings, ["pm10"], output).result(),
        [(1, date(2019, 1, 1), 2, 20.0), (1, date(2019, 1, 2), 1, 20.0)],
    )


def test_empty_stream_returns_empty_table_and_preserves_session_config(
    spark, tmp_path, output
):
    original_conf = spark.conf.getAll
    result = summaries.annual_summary(
        StreamInputDir(spark, tmp_path).readings, ["pm10"], output
    ).result()
    assert result.isEmpty() and "annual_mean" in result.columns
    assert spark.conf.getAll == original_conf


def test_state_partitions_are_not_capped_by_initial_core_count(spark, tmp_path, output):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    source = StreamInputDir(session, tmp_path)
    source.deliver(("2019-01-01 01:00", 10.0))
    assert (
        summaries.annual_summary(source.readings, ["pm10"], output).result().count()
        == 1
    )
    assert (
        len(list(Path(output).glob("annual_summary_progress/state/0/[0-9]*")))
        >= LOCAL_STATE_PARTITIONS
    )
