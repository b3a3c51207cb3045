"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from airledger.cli import get_commands
from tests.support import get_physical_plan, session_settings

QUERIES = get_commands()


@pytest.fixture(autouse=True)
def no_table_is_small(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("annual_mean", 1),
        ("summary_1hr", 1),
        ("summary_24hr", 2),
        ("daily_exceedances", 1),
        ("exceedance_episodes", 2),
        ("transpose_summary", 2),
        ("peak_hourly", 1),
        ("data_capture", 2),
        ("record_gaps", 2),
        ("stuck_sensor_runs", 2),
        ("climate_table", 3),
        ("wind_rose_season", 3),
        ("temperature_cycle_model", 2),
        ("workbook_header_mapping", 0),
    ],
)
def test_reports_scan_once_and_stay_in_the_jvm(spark, tables, name, shuffles):
    plan = get_physical_plan(QUERIES[name](spark, tables))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange ") <= shuffles
    assert not re.search("Python|InArrow|InPandas|Join|SinglePartition", plan)


def test_single_measure_query_prunes_columns_and_pushes_down_filter(spark, tables):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(QUERIES["rolling_24h_mean"](spark, tables))
    assert (
        "ReadSchema: struct<station_id:bigint,date_text:string,time_text:string,pm10:double>"
        in plan
    )
    assert "IsNotNull(pm10)" in plan


def test_preview_limit_is_applied_before_shuffle(spark, tables):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(QUERIES["first_rows"](spark, tables)),
    )


@pytest.mark.parametrize("name", ["station_correlation", "wind_rose_validation"])
def test_matching_uses_equi_joins_without_broadcasts(spark, tables, name):
    assert not re.search(
        "Cartesian|Broadcast", get_physical_plan(QUERIES[name](spark, tables))
    )
