"""Tests for reports, using datasets small enough to verify by hand."""

import math
from datetime import date

import pytest

from airledger.networks import NSW, QLD, Limit, Measure, Network
from airledger.operators import climate, criteria, filters, normalize, summary, wind
from airledger.operators.grouping import union_extracts
from tests.support import assert_rows_equal, at, make_dataframe, collect_sorted_rows

RAW_SCHEMA = "station_id bigint, date_text string, time_text string"


@pytest.fixture
def qld_readings(spark):
    rows_2019 = [
        (1, "01/01/2019", "00:00", 0.010, 40.0),
        (1, "01/01/2019", "01:00", 0.020, 60.0),
        (1, "02/01/2019", "00:00", math.nan, 70.0),
        (1, "02/01/2019", "01:00", 0.100, None),
        (1, "03/01/2019", "00:00", 0.005, 10.0),
        (1, "03/01/2019", "24:00", 9.0, 999.0),
    ]
    extracts = [
        make_dataframe(spark, f"{RAW_SCHEMA}, no2 double, pm10 double", rows_2019),
        make_dataframe(
            spark,
            f"{RAW_SCHEMA}, pm2_5 int, pm10 double",
            [(1, "1/1/2020", "0:00", 21, -1.5)],
        ),
    ]
    return normalize.to_readings(
        union_extracts(extracts), QLD, ["no2", "pm10", "pm2_5"]
    )


@pytest.fixture
def nsw_lines(spark):
    schema = (
        f"{RAW_SCHEMA}, wind_dir double, wind_speed double, no2 double, file_id bigint"
    )
    first_rows = [
        (1, "31/12/2019", "23:00", 350, 0.0, 1.0, 1),
        (1, "31/12/2019", "24:00", 10, 2.5, math.nan, 1),
    ]
    second_rows = [
        (1, "31/12/2019", "24:00", 10, 2.5, None, 2),
        (1, "01/01/2020", "01:00", 90, 5.0, 9.0, 2),
        (1, "01/01/2020", "02:00", 180, None, 0.5, 2),
    ]
    return normalize.union_extracts_distinct(
        [
            make_dataframe(spark, schema, first_rows),
            make_dataframe(spark, schema, second_rows),
        ]
    )


@pytest.mark.parametrize(
    ("period", "figures_2019", "figures_2020"),
    [
        ("year", (63.45, 45.0, None), (None, -1.5, 21.0)),
        (
            "1hr",
            (188.0, 142.88, 70.0, 67.0, None, None),
            (None, None, -1.5, -1.5, 21.0, 21.0),
        ),
        (
            "24hr",
            (188.0, 156.04, 70.0, 66.0, None, None),
            (None, None, -1.5, -1.5, 21.0, 21.0),
        ),
    ],
)
def test_yearly_summaries(qld_readings, period, figures_2019, figures_2020):
    assert_rows_equal(
        summary.summarize(qld_readings, period),
        [(1, 2019, *figures_2019), (1, 2020, *figures_2020)],
    )


def test_rejects_unknown_periods_groups_and_seasons(qld_readings):
    with pytest.raises(ValueError, match="unknown period"):
        summary.summarize(qld_readings, "week")
    with pytest.raises(ValueError, match="unknown quantity groups"):
        QLD.in_groups(["Dust"])
    with pytest.raises(ValueError, match="unknown season"):
        filters.filter_season(qld_readings, "fall")
    with pytest.raises(ValueError, match="no measure"):
        summary.summarize(qld_readings, "year", NSW.in_groups(["voc"]))


def test_select_groups_returns_available_measures_in_requested_order(nsw_lines):
    readings = normalize.to_readings(nsw_lines, NSW)
    selected_df = normalize.select_groups(
        readings, NSW, ["dust", "voc", "wind", "dust"]
    )
    assert selected_df.columns == [
        "station_id",
        "ts",
        "no2",
        "pm10",
        "pm2_5",
        "wind_dir",
        "wind_speed_kmh",
    ]
    assert normalize.select_groups(readings, NSW, []).columns == readings.columns


def test_daily_mean_equal_to_limit_is_not_an_exceedance(qld_readings):
    assert_rows_equal(
        criteria.daily_exceedances(qld_readings, {"pm10": 50}),
        [(1, "pm10", date(2019, 1, 2), 70.0, 1, 50.0)],
    )
    exceedances = criteria.hourly_vs_criterion(qld_readings, "no2", 164).filter(
        "exceeds"
    )
    assert collect_sorted_rows(exceedances, "ts") == [(at("2019-01-02 01:00"),)]


def test_deduplicates_overlapping_workbooks_and_rolls_hour_24_to_next_day(nsw_lines):
    readings = normalize.with_calendar_parts(
        normalize.to_readings(nsw_lines, NSW, ["wind_speed", "no2"]), ["season"]
    )
    assert_rows_equal(
        readings,
        [
            (1, at("2019-12-31 23:00"), "winter", 0.0, 1.0),
            (1, at("2020-01-01 00:00"), "winter", 9.0, None),
            (1, at("2020-01-01 01:00"), "winter", 18.0, 9.0),
            (1, at("2020-01-01 02:00"), "winter", None, 0.5),
        ],
    )


def test_calm_percentage_uses_all_rows_and_wind_rose_counts_only_binned_rows(nsw_lines):
    readings = normalize.to_readings(nsw_lines, NSW)
    assert_rows_equal(wind.calm_percentage(readings), [(1, 4, 1, 25.0)])
    assert_rows_equal(
        wind.rose_with_calms(wind.count_wind_cells(readings)),
        [(1, 0, 0, 2, 25.0), (1, 4, 1, 1, 25.0)],
    )
    assert_rows_equal(
        wind.wind_rose(readings, edges=[1, 15], sectors=4), [(1, 0, 0, 1), (1, 1, 1, 1)]
    )


def test_corrected_conversion_factor_changes_nsw_assessment(nsw_lines):
    def assess_hourly(network):
        assessments = criteria.assess_criteria(
            normalize.to_readings(nsw_lines, network), network
        )
        return assessments.filter("year = 2020 AND avg_period = '1hr'").select(
            "value", "exceeds"
        )

    assert_rows_equal(assess_hourly(NSW), [(9.0, False)])
    assert_rows_equal(assess_hourly(NSW.corrected()), [(169.2, True)])


def test_new_network_requires_only_configuration(spark):
    network = Network(
        "vic", (Measure("co", "CO ppm", "mg/m3", 1.15),), (Limit("co", "year", 2),)
    )
    extract = make_dataframe(
        spark,
        "station_id int, Date string, Time string, `CO ppm` double",
        [(7, "1/1/2020", "1:00", 2)],
    )
    readings = normalize.to_readings(
        normalize.rename_headers(extract, network), network
    )
    assert_rows_equal(
        criteria.assess_criteria(readings, network),
        [(7, 2020, "co", "year", 2.3, 2.0, True)],
    )
    assert criteria.assess_criteria(
        readings, Network("vic", network.measures)
    ).isEmpty()


def test_rename_headers_maps_by_first_token_and_rejects_collisions(spark):
    extract = make_dataframe(
        spark,
        "Date string, `VELMO PM2.5 1h` double, `TEMPE WSP 1h` double, Other double",
        [],
    )
    assert normalize.rename_headers(extract, NSW).columns == [
        "date_text",
        "pm2_5",
        "wind_speed",
        "Other",
    ]
    with pytest.raises(ValueError, match="air_temp"):
        normalize.rename_headers(
            make_dataframe(spark, "`TEMPE NO2` double, `TEMPE RAIN` double", []), NSW
        )


def test_climate_table_weights_months_equally_and_treats_null_rain_as_zero(spark):
    rows = [
        (1, at("2018-01-01 14:00"), 99, 99),
        (1, at("2019-01-01 01:00"), 10, 1),
        (1, at("2019-01-01 14:00"), 30, 2),
        (1, at("2019-01-02 14:00"), 20, None),
        (1, at("2019-02-01 14:00"), 16, 5),
        (1, at("2020-01-01 14:00"), 40, None),
        (2, at("2020-02-01 14:00"), None, None),
    ]
    readings = make_dataframe(
        spark, "station_id bigint, ts timestamp_ntz, air_temp double, rain double", rows
    )
    table = climate.pivot_months(climate.climate_table(readings))
    assert_rows_equal(
        table.select(
            "station_id",
            "statistic",
            "jan",
            "feb",
            "annual",
            "max_months",
            "min_months",
        ),
        [
            (1, "max_temp", 30.0, 16.0, 23.0, "Jan", "Feb"),
            (1, "min_temp", 23.33, 16.0, 19.67, "Jan", "Feb"),
            (1, "rain", 1.5, 5.0, 4.0, "Feb", "Jan"),
            (2, "max_temp", None, None, None, "", ""),
            (2, "min_temp", None, None, None, "", ""),
            (2, "rain", None, 0.0, 0.0, "Feb", ""),
        ],
    )
