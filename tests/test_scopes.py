"""Tests for reports scoped by station, year, network and limit, using both raw data and stored readings."""

import re
import shutil
from pathlib import Path

import pytest

from airledger.cli import get_commands
from airledger.plans import limits, loads, summaries
from airledger.plans.studies import station_study_report
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
    stored,
)

QUERIES = get_commands()


@pytest.fixture(scope="module")
def wrangled(spark, awkward, tmp_path_factory) -> dict[str, str]:
    folder = tmp_path_factory.mktemp("wrangled")
    loads.qld_wrangle(spark, awkward, output=f"{folder}/qld")
    loads.nsw_wrangle(spark, awkward, output=f"{folder}/nsw")
    return {"stored_qld": f"{folder}/qld", "stored_nsw": f"{folder}/nsw"}


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize(
    "name", ["summary_1hr", "nsw_summary_24hr", "assess_criteria_corrected"]
)
def test_scoped_query_matches_filtered_result_for_raw_and_stored_sources(
    spark, awkward, wrangled, name
):
    expected = collect_sorted_rows(
        QUERIES[name](spark, awkward).filter(
            "station_id IN (1, 4, 11, 13, 77) AND year IN (2019, 2024)"
        )
    )
    scope = {
        "stations": ["Mill Creek", "Velmo"],
        "station_ids": [77],
        "years": [2019, 2024],
    }
    assert expected
    assert_rows_equal(QUERIES[name](spark, awkward, **scope), expected)
    assert_rows_equal(QUERIES[name](spark, awkward, **scope, **wrangled), expected)


def test_unknown_station_name_returns_no_rows(spark, awkward):
    assert summaries.annual_mean(spark, awkward, stations=["Nowhere"]).isEmpty()


def test_station_and_year_filters_are_pushed_down_to_raw_scan(spark, awkward):
    plan = get_physical_plan(
        summaries.nsw_annual_mean(spark, awkward, stations=["Velmo"], years=[2020])
    )
    (pushed_filters,) = re.findall(r"PushedFilters: (.*), ReadSchema", plan)
    assert (
        "In(station_id, [11,13])" in pushed_filters
        and "StringEndsWith(date_text,/2020)" in pushed_filters
    )


def test_stored_readings_use_partition_pruning_and_skip_deduplication(
    spark, awkward, wrangled
):
    plan = get_physical_plan(
        summaries.nsw_annual_mean(
            spark, awkward, stations=["Velmo"], years=[2020], **wrangled
        )
    )
    assert (
        re.search(r"PartitionFilters: \[[^]]*year", plan)
        and "In(station_id, [11,13])" in plan
    )
    assert plan.count("Exchange ") == 1 and "date_text" not in plan


def test_hour_filter_is_applied_before_deduplication_shuffle(spark, awkward):
    plan = get_physical_plan(QUERIES["filter_hour"](spark, awkward))
    assert plan.index("Exchange ") < plan.index("hour(ts")


def test_networks_and_limits_are_configurable(spark, awkward):
    expected_df = limits.nsw_background_particles(spark, awkward).filter(
        "measure = 'pm10' AND daily_mean > 12"
    )
    exceedances = limits.daily_exceedances(spark, awkward, "nsw", ["pm10=12"])
    assert_rows_equal(
        exceedances.select("daily_mean", "criterion"),
        collect_sorted_rows(expected_df.selectExpr("daily_mean", "12D")),
    )
    transposed_df = summaries.transpose_summary(spark, awkward, network="nsw")
    assert set(collect_sorted_rows(transposed_df, "measure")) == {
        ("no2",),
        ("pm10",),
        ("pm2_5",),
    }
    with pytest.raises(ValueError, match="known measure"):
        limits.daily_exceedances(spark, awkward, limits=["pm11=12"])


def test_subsequent_study_reuses_stored_readings_without_raw_data(
    spark, awkward, tmp_path, output
):
    full_report = station_study_report(spark, awkward, ["nsw"], output=output)
    files_before = set(Path(output, "nsw_hourly").rglob("*"))
    shutil.copy(f"{awkward}/criteria.parquet", tmp_path)
    options = {
        "station_ids": [11],
        "years": [2020],
        "limits": ["pm10/1hr=20", "pm10/24hr=10"],
        "name": "further",
    }
    scoped_report = station_study_report(
        spark, str(tmp_path), ["nsw"], output=output, **options
    )
    assert files_before == set(Path(output, "nsw_hourly").rglob("*"))

    unchanged_cols = [
        name
        for name in full_report.columns
        if name not in ("values_above", "days_above")
    ]
    assert_rows_equal(
        scoped_report.select(*unchanged_cols),
        collect_sorted_rows(
            full_report.filter("station_id = 11 AND year = 2020"), *unchanged_cols
        ),
    )
    study_path = f"{output}/further/nsw"
    is_pm10 = "measure = 'pm10'"
    exceedance_counts = [
        stored(spark, study_path, name).filter(is_pm10).count()
        for name in ("readings_above", "days_above")
    ]
    assert all(exceedance_counts) and collect_sorted_rows(
        scoped_report.filter(is_pm10), "values_above", "days_above"
    ) == [tuple(exceedance_counts)]
    assert stored(spark, study_path, "statistics_by_year").columns[-2:] == [
        "statistic",
        "y2020",
    ]
    for name in ("roses", "calms", "climate"):
        assert set(
            collect_sorted_rows(stored(spark, study_path, name), "station_id")
        ) == {(11,)}
