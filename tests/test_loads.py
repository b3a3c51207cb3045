"""Tests for load idempotency, failure recovery and out-of-order delivery."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airledger.jobs import incremental, wrangle
from airledger.models.regression import temperature_cycles
from airledger.networks import NSW, QLD
from airledger.operators import climate, criteria, quality, summary, wind
from airledger.operators.normalize import with_calendar_parts
from airledger.operators.series import diurnal_season_profile
from airledger.plans import loads, series, summaries
from airledger.plans.inputs import read_raw_lines, readings, load_stations
from airledger.sources.store import Table
from airledger.sources.tables import SCHEMAS
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    at,
    fail_on_evaluation,
    make_dataframe,
    line,
    get_physical_plan,
    collect_sorted_rows,
    stored,
)


def lines(spark, *rows, table="qld_hourly"):
    return make_dataframe(spark, SCHEMAS[table], rows)


def make_batch(spark, name, *rows):
    return incremental.Batch(name, lines(spark, *rows), len(rows))


def test_wrangled_and_quarantined_row_counts_reconcile_after_rerun(
    spark, awkward, output
):
    raw_df = read_raw_lines(spark, awkward, QLD)
    first_run_rows = collect_sorted_rows(wrangle.wrangle(raw_df, QLD, output, ["wind"]))
    rerun_df = wrangle.wrangle(raw_df, QLD, output, ["wind"])
    assert rerun_df.columns[-3:] == ["hour", "wind_dir", "wind_speed"]
    assert_rows_equal(stored(spark, output, "readings"), first_run_rows)
    assert (
        len(first_run_rows) + stored(spark, output, "unreadable_rows").count()
        == raw_df.count()
    )
    assert all("/year=" in path for path in rerun_df.inputFiles())


REPORTS = {
    "statistics": summary.yearly_statistics,
    "change": lambda table: summary.year_over_year_change(table, ["pm10"]),
    "verdicts": lambda table: criteria.assess_criteria(table, NSW),
    "climate": climate.climate_table,
    "anomalies": climate.climate_anomalies,
    "rose": lambda table: wind.wind_rose(
        with_calendar_parts(table, ["season"], "southern"), ["season"]
    ),
    "profile": lambda table: diurnal_season_profile(table, ["pm10"], "southern"),
    "capture": lambda table: quality.data_capture(table, ["pm10"]),
    "cycles": temperature_cycles,
}


@pytest.fixture(scope="module")
def wrangled(spark, awkward, tmp_path_factory):
    return wrangle.wrangle(
        read_raw_lines(spark, awkward, NSW),
        NSW,
        str(tmp_path_factory.mktemp("nsw")),
        seasons="legacy",
    )


@pytest.mark.parametrize("report", REPORTS)
def test_reports_match_for_stored_and_source_readings(spark, awkward, wrangled, report):
    assert_rows_equal(
        REPORTS[report](wrangled),
        collect_sorted_rows(REPORTS[report](readings(spark, awkward, NSW))),
    )


def test_climate_year_filter_prunes_partitions(wrangled):
    assert re.search(
        r"PartitionFilters: \[[^]]*year",
        get_physical_plan(climate.climate_table(wrangled, [2020, 2021])),
    )


def test_wrangle_requires_date_and_time_columns(spark, output):
    with pytest.raises(ValueError, match="time_text"):
        wrangle.wrangle(lines(spark).drop("time_text"), QLD, output)
    assert not Path(output).exists()


def test_reloading_one_network_leaves_the_other_untouched(spark, awkward, output):
    stations_df = load_stations(spark, awkward)
    wrangle.load_unified(
        lines(spark, line("2019-01-01 01:00", pm10=1.0)), QLD, stations_df, output
    )
    before_df = wrangle.load_unified(
        lines(spark, line("2019-01-01 01:00", pm10=2.0)), NSW, stations_df, output
    )
    after_df = wrangle.load_unified(
        lines(spark, line("2020-01-01 01:00", pm10=3.0)), QLD, stations_df, output
    )
    assert collect_sorted_rows(after_df, "network", "year", "pm10") == [
        ("nsw", 2019, 2.0),
        ("qld", 2020, 3.0),
    ]
    unchanged_files = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert unchanged_files and all(
        "/network=nsw/year=2019/" in path for path in unchanged_files
    )


def test_retries_interrupted_batch_and_skips_completed_batch(
    spark, output, monkeypatch
):
    valid_row = line("2019-01-01 01:00")
    batch = make_batch(
        spark, "first", valid_row, valid_row, {**valid_row, "date_text": ""}
    )
    failing_loader = incremental.AppendLoader(spark, QLD, output)
    monkeypatch.setattr(
        failing_loader.quarantine,
        "put_batch",
        lambda df, name: fail_on_evaluation(df).collect(),
    )
    with pytest.raises(Exception, match="interrupted"):
        failing_loader.offer(batch)
    assert (
        failing_loader.readings.read().count() == 2
        and not failing_loader.record.finished()
    )

    loader = incremental.AppendLoader(spark, QLD, output)
    assert loader.offer(batch) and not loader.offer(batch)
    assert (loader.readings.read().count(), loader.quarantine.read().count()) == (2, 1)


def test_late_rows_in_completed_batch_are_loaded_on_next_run(spark, output):
    first_row = line("2023-01-01 01:00", pm10=10.0)
    late_row = line("2023-01-01 02:00", file_id=2, pm10=30.0)
    loader = incremental.AppendLoader(spark, QLD, output)
    daily_summary = incremental.DailySummary(spark, QLD, "pm10", output)
    for rows in ([first_row], [first_row, late_row]):
        (batch,) = incremental.split_by_arrival(lines(spark, *rows))
        assert loader.offer(batch) and daily_summary.refresh(batch)
    assert collect_sorted_rows(loader.holdings(), "n_rows", "pm10_mean") == [(2, 20.0)]
    assert collect_sorted_rows(
        daily_summary.read(), "pm10", "previous_pm10", "state"
    ) == [(20.0, None, "new")]


def test_interrupted_merge_leaves_table_usable(spark, output):
    existing_row = line(
        "2019-01-01 01:00", loaded_at=at("2019-02-01"), rain=float("nan")
    )
    incoming_rows = [
        line("2019-01-01 01:00", loaded_at=at("2020-02-01"), rain=rain)
        for rain in (None, 1.0)
    ]
    loader = incremental.DeduplicatingLoader(spark, output)
    loader.merge(lines(spark, existing_row, table="nsw_hourly"))
    with pytest.raises(Exception, match="interrupted"):
        loader.merge(
            fail_on_evaluation(lines(spark, *incoming_rows, table="nsw_hourly"), "rain")
        )
    assert loader.read().count() == 1
    for _ in range(2):
        loader.merge(lines(spark, *incoming_rows, table="nsw_hourly"))
    assert_rows_equal(
        loader.read().select("rain", "first_loaded_at"),
        [(None, at("2019-02-01")), (1.0, at("2020-02-01"))],
    )


def test_out_of_order_upsert_keeps_latest_revision_after_failure_and_compaction(
    spark, output
):
    stale_df = lines(
        spark, line("2019-01-01 01:00", loaded_at=at("2019-02-01"), pm10=5.0)
    )
    retraction_df = lines(
        spark, line("2019-01-01 01:00", loaded_at=at("2020-02-01"), file_id=2)
    )
    loader = incremental.UpsertLoader(spark, QLD, ["pm10"], output)
    loader.apply(retraction_df)
    with pytest.raises(Exception, match="interrupted"):
        loader.apply(fail_on_evaluation(stale_df))
    loader.table.compact()
    loader.apply(stale_df)
    assert collect_sorted_rows(loader.read(), "file_id", "pm10") == [(2, None)]


def test_refresh_rewrites_only_affected_station_years(spark, output):
    daily_summary = incremental.DailySummary(spark, QLD, "pm10", output)
    daily_summary.refresh(
        make_batch(
            spark,
            "early",
            line("2019-01-01 01:00", pm10=10.0),
            line("2020-01-01 01:00", pm10=30.0),
        )
    )
    late_batch = make_batch(
        spark, "late", line("2020-01-01 02:00", pm10=10.0), line("2021-01-01 01:00")
    )
    assert daily_summary.refresh(late_batch) and not daily_summary.refresh(late_batch)
    assert_rows_equal(
        daily_summary.read(),
        [
            (1, 2019, 10.0, 10.0, 10.0, "kept"),
            (1, 2020, 20.0, 20.0, 30.0, "refreshed"),
            (1, 2021, None, None, None, "new"),
        ],
    )
    assert collect_sorted_rows(
        spark.read.parquet(list_write_dirs(output, "summary")[-1]), "year"
    ) == [(2020,), (2021,)]


def list_write_dirs(output: str, table: str) -> list[str]:
    return sorted(str(folder) for folder in Path(output, table).glob("write=*"))


def test_incremental_summary_matches_full_refresh_and_writes_only_changes(
    spark, tmp_path, output
):
    initial_rows = [
        line("2020-01-01 01:00", loaded_at=at("2020-02-01"), pm10=10.0),
        line("2020-01-01 02:00", pm10=50.0),
        line("2021-01-01 01:00", pm10=7.0),
    ]
    for rows in (
        initial_rows,
        [*initial_rows, line("2021-01-01 01:00", station_id=2, pm10=1.0)],
    ):
        pq.write_table(
            make_arrow_table(SCHEMAS["qld_hourly"], rows),
            tmp_path / "qld_hourly.parquet",
        )
        summary_df = loads.summary_refresh(spark, str(tmp_path), output=output)
    assert_rows_equal(
        summary_df.drop("pm10_90"),
        [
            (1, 2020, 30.0, 10.0, "refreshed"),
            (1, 2021, 7.0, None, "new"),
            (2, 2021, 1.0, None, "new"),
        ],
    )
    assert collect_sorted_rows(
        spark.read.parquet(list_write_dirs(output, "summary")[-1]), "station_id", "year"
    ) == [(2, 2021)]


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (loads.nsw_incremental_merge, "lines"),
        (loads.qld_revision_upsert, "current_readings"),
    ],
)
def test_rerun_without_new_data_replays_only_one_batch(
    spark, tmp_path, output, load, table
):
    rows = [
        line(f"{year}-01-01 01:00", loaded_at=at(f"{year}-02-01"), file_id=year)
        for year in (2019, 2020)
    ]
    for name in ("qld_hourly", "nsw_hourly"):
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
        )
    first_run_rows = collect_sorted_rows(load(spark, str(tmp_path), output))
    n_writes = len(list_write_dirs(output, table))
    assert_rows_equal(load(spark, str(tmp_path), output), first_run_rows)
    assert (
        len(first_run_rows) == 2 and len(list_write_dirs(output, table)) == n_writes + 1
    )


def test_exported_files_are_sorted_by_station_and_time(spark, tables, output):
    series.sort_by_time(spark, tables, output)
    (folder,) = Table(spark, f"{output}/ordered_readings").locations()
    files = list(Path(folder).glob("*.parquet"))
    assert files
    for file in files:
        sort_keys = [
            (row["station_id"], row["ts"]) for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_requests_are_split_into_valid_and_invalid(spark, awkward, output):
    errors_df = summaries.validate_requests(spark, awkward, output)
    valid_ids, invalid_ids = (
        collect_sorted_rows(stored(spark, output, f"{kind}_requests"), "request_id")
        for kind in ("sound", "faulty")
    )
    assert set(invalid_ids) == set(collect_sorted_rows(errors_df, "request_id"))
    assert valid_ids and sorted(valid_ids + invalid_ids) == [(n,) for n in range(300)]

    summaries.summary_requests(spark, awkward, output)
    assert_rows_equal(
        stored(spark, output, "request_problems"),
        collect_sorted_rows(errors_df.filter("problem != 'unknown_station'")),
    )
