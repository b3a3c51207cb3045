"""Test that approximate aggregates stay within their documented error bounds."""

import math

from airledger.plans import estimates
from airledger.plans.inputs_sql import (
    AREAS_CTE,
    DUST,
    PARTICLES,
    POLLUTANTS,
    QLD_CTE,
    unpivot_sql,
)
from tests.support import collect_sorted_rows, sql_rows


def is_within_rank_tolerance(
    estimate: float, sorted_values: list[float], quantile: float, tolerance: float
) -> bool:
    n = len(sorted_values)
    min_rank = math.floor((quantile - tolerance) * n)
    max_rank = math.ceil((quantile + tolerance) * n) + 1
    return (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


def test_hourly_p90_rank_error_is_within_one_percent(spark, data_dir):
    query = f"""WITH {QLD_CTE} SELECT station_id, year, measure, list(value ORDER BY value)
        FROM {unpivot_sql("qld", POLLUTANTS)} GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in sql_rows(data_dir, query)}
    result = collect_sorted_rows(estimates.approx_hourly_p90(spark, data_dir))
    assert sorted(row[:3] for row in result) == sorted(exact)
    for *key, n, max_value, p90 in result:
        values = exact[tuple(key)]
        assert (n, max_value) == (len(values), values[-1]) and is_within_rank_tolerance(
            p90, values, 0.9, 0.01
        )


def test_area_percentile_rank_error_is_within_two_percent(spark, data_dir):
    query = f"""WITH {QLD_CTE}, {AREAS_CTE} SELECT area_id, measure, coalesce(year, 0), list(value ORDER BY value)
        FROM {unpivot_sql("qld", PARTICLES)} JOIN areas USING (station_id) GROUP BY area_id, measure, ROLLUP (year)"""
    exact = {row[:3]: row[3] for row in sql_rows(data_dir, query)}
    result = collect_sorted_rows(estimates.approx_area_percentiles(spark, data_dir))
    assert sorted(row[:3] for row in result) == sorted(exact)
    for *key, n, p50, p90, p99 in result:
        values = exact[tuple(key)]
        assert n == len(values) and p50 <= p90 <= p99
        assert all(
            is_within_rank_tolerance(p, values, quantile, 0.02)
            for p, quantile in ((p50, 0.5), (p90, 0.9), (p99, 0.99))
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    query = f"""WITH {QLD_CTE} SELECT measure, year, coalesce(month, 0),
        count(*), count(DISTINCT (station_id, date, hour)), count(DISTINCT station_id)
        FROM {unpivot_sql("qld", DUST)} GROUP BY measure, year, ROLLUP (month)"""
    exact = {row[:3]: row[3:] for row in sql_rows(data_dir, query)}
    result = collect_sorted_rows(estimates.approx_station_hours(spark, data_dir))
    assert sorted(row[:3] for row in result) == sorted(exact)
    for row in result:
        n_values, *distinct_counts = exact[row[:3]]
        assert row[3] == n_values
        assert all(
            abs(estimate - expected) <= max(2, 0.05 * expected)
            for estimate, expected in zip(row[4:], distinct_counts)
        )
