"""Property-based tests for invariants that hold for any set of readings."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.networks import NSW, QLD
from airledger.operators import normalize, summary, wind
from tests.support import assert_rows_equal, make_dataframe, collect_sorted_rows

SCHEMA = "station_id bigint, date_text string, time_text string, wind_dir double, wind_speed double, pm10 double"

VALUES = st.integers(-200, 4000).map(lambda tenths: tenths / 10) | st.sampled_from(
    [None, math.nan, math.inf, 0.0]
)
LINES = st.lists(
    st.tuples(
        st.integers(1, 2),
        st.sampled_from(
            ["31/12/2019", "1/1/2020", "02/01/2020", "29/02/2020", "30/02/2020"]
        ),
        st.sampled_from(["0:00", "09:00", "15:30", "24:00"]),
        VALUES,
        VALUES,
        VALUES,
    ),
    min_size=40,
    max_size=120,
)
HYPOTHESIS_SETTINGS = settings(max_examples=4, deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(LINES)
def test_yearly_statistics_are_bounded_and_independent_of_partitioning(spark, rows):
    def compute_statistics(df):
        return summary.reported(
            summary.yearly_statistics(normalize.to_readings(df, QLD, ["pm10"]))
        )

    raw_df = make_dataframe(spark, SCHEMA, rows)
    yearly_rows = collect_sorted_rows(compute_statistics(raw_df.coalesce(1)))
    for *_, annual_mean, hourly_max, hourly_p90, daily_max, daily_p90 in yearly_rows:
        assert (
            max(annual_mean, daily_p90) <= daily_max <= hourly_max
            and hourly_p90 <= hourly_max
        )
    assert_rows_equal(compute_statistics(raw_df.repartition(5)), yearly_rows)


@HYPOTHESIS_SETTINGS
@given(LINES)
def test_wind_rose_counts_each_valid_row_once(spark, rows):
    readings = normalize.to_readings(make_dataframe(spark, SCHEMA, rows), NSW)
    wind_rows = collect_sorted_rows(readings, "wind_dir", "wind_speed_kmh")
    valid_speeds = [
        speed
        for direction, speed in wind_rows
        if direction is not None and speed is not None and speed >= 0
    ]
    assert sum(n for (n,) in collect_sorted_rows(wind.wind_rose(readings), "n")) == len(
        valid_speeds
    )


@HYPOTHESIS_SETTINGS
@given(LINES)
def test_deduplication_is_idempotent_across_reloads(spark, rows):
    raw_df = make_dataframe(spark, SCHEMA, rows)
    deduplicated_df = normalize.drop_duplicate_rows(raw_df)
    assert_rows_equal(
        normalize.union_extracts_distinct([deduplicated_df, raw_df]),
        collect_sorted_rows(deduplicated_df),
    )
