"""Tests for the memory usage of load jobs. All files, pages and readings are synthetic."""

import uuid
from contextlib import ExitStack

import pytest

from airledger.jobs import exports, wrangle
from airledger.jobs import workbooks as jobs
from airledger.operators import joins
from airledger.plans import loads, studies
from airledger.session import temporary_defaults
from airledger.sources import export_form, web, workbooks
from airledger.sources.store import write_observations
from airledger.sources.tables import read_table
from tests.awkward import NOW, write_tables
from tests.support import at, line, collect_sorted_rows, stored
from tests.xls_files import build_xls_file

WORKBOOK_BYTES = build_xls_file(
    {
        "worksheet1": [
            [],
            [],
            ["Date", "Time", "OSIER PARK WSP"],
            ["31/12/2019", "24:00", 2.5],
        ]
    }
)
STATIONS = [(n, f"OsierPark{n}", "nsw", None, "/books/") for n in range(1, 1001)]
YEARS = (2019, 2020)
DECADES = range(1995, 2025)


def broadcast_columns(df) -> set[str]:
    """Return the names of all columns broadcast in the physical plan."""

    def visit(node) -> set[str]:
        columns = (
            set(node.schema().fieldNames())
            if node.nodeName() == "BroadcastExchange"
            else set()
        )
        return columns.union(
            *(visit(node.children().apply(i)) for i in range(node.children().size()))
        )

    return visit(df._jdf.queryExecution().executedPlan().initialPlan())


def spy_on_first_argument(monkeypatch, module, name: str) -> list:
    """Spy on a function and return a list that records the first argument of each call. The original still runs."""
    captured, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda df, *args: captured.append(df) or original(df, *args)
    )
    return captured


def measure_write_stage_memory(spark, n_rows: int, action) -> list[int]:
    """Run `action` and return the peak execution memory, in bytes, of each stage that writes `n_rows` rows."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = jvm_context.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForTag(tag)
        for stage in tracker.getJobInfo(job).get().stageIds()
    }
    stages = (
        jvm_context.statusStore().lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage).isDefined()
    )
    return [
        stage.peakExecutionMemory()
        for stage in stages
        if stage.outputRecords() == n_rows
    ]


@pytest.fixture
def long_record(tmp_path) -> str:
    """Return a data folder with two QLD readings per year, written out of chronological order."""
    rows = [
        line(f"{year}-03-01 0{hour}:00", pm10=10.0 * hour)
        for hour in (1, 2)
        for year in DECADES
    ]
    write_tables(tmp_path, {"qld_hourly": rows})
    return str(tmp_path)


@pytest.fixture(params=["few", "many"])
def stations(request, spark, tmp_path, monkeypatch):
    """Return stations whose file manifest passes ("few") or fails ("many") the broadcast size check."""
    if request.param == "many":
        monkeypatch.setattr(joins, "MAX_BROADCAST_TEXT_BYTES", 0)
    write_tables(tmp_path, {"stations": STATIONS})
    return read_table(spark, str(tmp_path), "stations")


def test_pages_and_downloads_are_never_broadcast(
    spark, stations, tmp_path_factory, output, monkeypatch
):
    folder = tmp_path_factory.mktemp("recorded")
    url = "https://f.example/tmp_table_1.xls"
    post = (
        1,
        NOW,
        1,
        "01/01/2019",
        "01/01/2020",
        export_form.QUANTITY_CHECKBOXES,
        200,
        f'<a href="{url}">{url}</a>',
    )
    write_tables(
        folder,
        {
            "nsw_export_posts": [post],
            "nsw_export_files": [(url, 200, None, NOW, WORKBOOK_BYTES)],
        },
    )
    submit_form = export_form.make_replay_submitter(
        read_table(spark, str(folder), "nsw_export_posts")
    )
    fetch = web.recorded(
        read_table(spark, str(folder), "nsw_export_files").withColumnRenamed(
            "content", "body"
        )
    )
    requests = export_form.build_export_requests(stations, YEARS)
    saved_dfs = spy_on_first_argument(monkeypatch, exports, "save_named_files")

    outcomes = exports.download_exports(requests, submit_form, fetch, output)

    assert collect_sorted_rows(
        outcomes.filter("state = 'stored'"), "station_id", "n_bytes"
    ) == [(1, len(WORKBOOK_BYTES))]
    assert "body" not in broadcast_columns(saved_dfs[0])
    assert not broadcast_columns(submit_form(requests))


def test_decoded_workbooks_are_never_broadcast(stations, tmp_path, output, monkeypatch):
    (tmp_path / "books").mkdir()
    (tmp_path / "books/OsierPark1_2019-2020.xls").write_bytes(WORKBOOK_BYTES)
    workbooks_df = workbooks.read_workbooks(
        workbooks.workbook_manifest(stations, YEARS), str(tmp_path)
    )
    readings = spy_on_first_argument(monkeypatch, jobs, "write_observations")
    reports = spy_on_first_argument(monkeypatch, jobs, "save_table")

    loaded_df = jobs.ingest_workbooks(stations, workbooks_df, YEARS, output)

    assert collect_sorted_rows(loaded_df, "station_id", "ts", "wind_speed_kmh") == [
        (1, at("2020-01-01"), 9.0)
    ]
    assert [
        broadcast_columns(df) & {"sheets", "state"} for df in readings + reports
    ] == [set()] * 3


def test_wrangle_partitions_by_year_without_buffering_rows(spark, long_record, output):
    peak_memory = measure_write_stage_memory(
        spark,
        2 * len(DECADES),
        lambda: loads.qld_wrangle(spark, long_record, output=output),
    )

    readings = stored(spark, output, "readings")
    assert peak_memory == [0]
    assert collect_sorted_rows(readings, "year", "pm10") == [
        (year, value) for year in DECADES for value in (10.0, 20.0)
    ]
    assert sorted(path.split("/")[-2] for path in readings.inputFiles()) == [
        f"year={year}" for year in DECADES
    ]


def test_writes_all_rows_when_partitions_exceed_open_file_limit(spark, output):
    readings = spark.range(0, 140, 1, 1).selectExpr("id", "int(1950 + id % 70) AS year")
    assert collect_sorted_rows(
        write_observations(readings, output)
    ) == collect_sorted_rows(readings)


def test_temporary_defaults_apply_until_last_context_exits(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    original_conf = spark.conf.getAll
    defaults = {configured_key: "3", unset_key: "32m"}
    with ExitStack() as outer_stack:
        outer_stack.enter_context(temporary_defaults(spark, defaults))
        with temporary_defaults(spark, defaults):
            outer_stack.close()
            assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
                "8",
                "32m",
            )
    assert spark.conf.getAll == original_conf


def test_study_writes_readings_from_small_splits_without_buffering_rows(
    spark, long_record, output, monkeypatch
):
    original_conf, split_sizes = spark.conf.getAll, []

    def write_spy(readings, path):
        split_sizes.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        return write_observations(readings, path)

    monkeypatch.setattr(wrangle, "write_observations", write_spy)
    peak_memory = measure_write_stage_memory(
        spark,
        2 * len(DECADES),
        lambda: studies.station_study_report(
            spark, long_record, ["qld"], output=output
        ),
    )

    assert (peak_memory, split_sizes) == ([0], ["32m"])
    assert spark.conf.getAll == original_conf
    statistics = stored(spark, output, "study/qld/statistics")
    assert collect_sorted_rows(statistics, "year", "annual_mean", "hourly_max") == [
        (year, 15.0, 20.0) for year in DECADES
    ]
