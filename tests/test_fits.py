"""Compare model fits with single-machine reference implementations."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from airledger.models import distributions, regression
from airledger.plans import models
from airledger.plans.inputs_sql import AREAS_CTE, NSW_CTES, QLD_CTE
from tests.support import (
    assert_rows_equal,
    at,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def qld(data_dir) -> pd.DataFrame:
    return run_sql(
        data_dir,
        f"WITH {QLD_CTE}, {AREAS_CTE} FROM qld LEFT JOIN areas USING (station_id)",
    ).to_pandas()


def ordinary_least_squares(target, *predictors):
    design = np.column_stack([np.ones(len(target)), *predictors])
    coefficients, _, rank, _ = np.linalg.lstsq(design, target, rcond=None)
    rmse = float(np.sqrt(np.mean((design @ coefficients - target) ** 2)))
    return (coefficients.tolist(), rmse) if rank == design.shape[1] else None


def weibull_by_bisection(speeds: np.ndarray) -> tuple:
    if speeds.min() == speeds.max():
        return None, None
    normalized = speeds / speeds.max()
    low = 1e-3
    high = 1e9
    for _ in range(200):
        shape = (low * high) ** 0.5
        slope = (
            np.average(np.log(normalized), weights=normalized**shape)
            - 1 / shape
            - np.log(normalized).mean()
        )
        low, high = (low, shape) if slope > 0 else (shape, high)
    return shape, float(speeds.max() * np.mean(normalized**shape) ** (1 / shape))


def test_weibull_fit(spark, data_dir, qld):
    speeds = qld[qld.wind_speed > 0].groupby("station_id").wind_speed
    expected = [
        (station, len(group), *weibull_by_bisection(group.to_numpy()))
        for station, group in speeds
    ]
    assert_rows_equal(models.wind_weibull_fit(spark, data_dir), expected, 1e-8)


def test_weibull_fit_handles_extreme_samples(spark):
    samples = [
        [5.0, 5.001],
        [1e-6, 1e6],
        [2.0] * 5000 + [2.1],
        [2.0] * 5000 + [0.1],
        [3.0, 3.0],
    ]
    rows = [
        (station, speed) for station, speeds in enumerate(samples) for speed in speeds
    ]
    expected = [
        (station, len(speeds), *weibull_by_bisection(np.array(speeds)))
        for station, speeds in enumerate(samples)
    ]
    readings_df = make_dataframe(spark, "station_id bigint, wind_speed double", rows)
    assert_rows_equal(distributions.wind_weibull_fit(readings_df), expected, 1e-8)


def clip_by_removal(values: np.ndarray) -> tuple:
    inliers, n_iterations = values, 0
    while (is_outlier := inliers > inliers.mean() + 3 * inliers.std() + 1e-9).any():
        inliers = inliers[~is_outlier]
        n_iterations = n_iterations + 1
    return len(values), len(inliers), n_iterations, float(inliers.mean())


def test_clipped_background(spark, data_dir, qld):
    station_years = qld.dropna(subset="pm10").groupby(["station_id", "year"]).pm10
    expected = [
        (*key, *clip_by_removal(values.to_numpy())) for key, values in station_years
    ]
    assert_rows_equal(models.clipped_background_level(spark, data_dir), expected)


def test_sigma_clipping_removes_one_extreme_outlier_per_iteration(spark):
    values = np.array([0.1] * 100 + [10.0**power for power in range(40)])
    rows = [(1, at("2020-01-01"), value) for value in values]
    readings_df = make_dataframe(
        spark, "station_id bigint, ts timestamp_ntz, pm10 double", rows
    )
    assert_rows_equal(
        distributions.clipped_background_level(readings_df, "pm10"),
        [(1, 2020, 140, 100, 40, 0.1)],
    )


def test_coverage_adjusted_means(spark, data_dir, qld):
    daily_means = (
        qld.dropna(subset=["pm10", "area_id"])
        .groupby(["area_id", "station_id", "date"])
        .pm10.mean()
        .reset_index()
    )
    expected = []
    for area, group in daily_means.groupby("area_id"):
        date_dummies = pd.get_dummies(group.date, dtype=float)
        station_dummies = pd.get_dummies(group.station_id, dtype=float)
        n_dates = date_dummies.shape[1]
        n_stations = station_dummies.shape[1]
        penalty = [np.zeros((n_stations, n_dates)), np.eye(n_stations)]
        design = np.block(
            [[date_dummies.to_numpy(), station_dummies.to_numpy()], penalty]
        )
        solution = np.linalg.lstsq(
            design, np.r_[group.pm10, np.zeros(n_stations)], rcond=None
        )[0]
        for (station, means), offset in zip(
            group.groupby("station_id").pm10, solution[n_dates:]
        ):
            expected.append(
                (
                    station,
                    int(area),
                    len(means),
                    means.mean(),
                    offset + solution[:n_dates].mean(),
                )
            )
    assert_rows_equal(models.coverage_adjusted_means(spark, data_dir), expected)


def test_temperature_cycles(spark, data_dir):
    nsw = run_sql(
        data_dir, f"WITH {NSW_CTES} FROM nsw WHERE air_temp IS NOT NULL"
    ).to_pandas()
    expected = []
    for station, group in nsw.groupby("station_id"):
        yearly_phase = 2 * np.pi * group.ts.dt.dayofyear / 365.25
        daily_phase = 2 * np.pi * group.hour / 24
        fit = ordinary_least_squares(
            group.air_temp,
            np.sin(yearly_phase),
            np.cos(yearly_phase),
            np.sin(daily_phase),
            np.cos(daily_phase),
        )
        fit_stats = [None] * 4
        if fit and group.month.nunique() >= 4:
            (mean, *harmonic_coefs), rmse = fit
            fit_stats = [
                mean,
                float(np.hypot(*harmonic_coefs[:2])),
                float(np.hypot(*harmonic_coefs[2:])),
                rmse,
            ]
        expected.append((station, len(group), *fit_stats))
    assert_rows_equal(models.temperature_cycle_model(spark, data_dir), expected, 1e-8)


def test_daily_cycle_requires_three_distinct_hours(spark):
    hours_by_station = {1: [9], 2: [0, 12], 3: [6, 18], 4: [9, 15], 5: [9, 10, 11]}
    rows = [
        (station, at("2021-01-01") + timedelta(days=day, hours=hour), 20.0)
        for station in hours_by_station
        for hour in hours_by_station[station]
        for day in range(0, 360, 10)
    ]
    fits_df = regression.temperature_cycles(
        make_dataframe(
            spark, "station_id bigint, ts timestamp_ntz, air_temp double", rows
        )
    )
    assert_rows_equal(
        fits_df.select("station_id", "mean_temp"),
        [(1, None), (2, None), (3, None), (4, None), (5, 20.0)],
    )
    assert collect_sorted_rows(fits_df.where("rmse IS NOT NULL"), "station_id") == [
        (5,)
    ]


def test_weather_adjusted_trend(spark, data_dir, qld):
    daily_means = (
        qld.groupby(["station_id", "date"])[
            ["pm10", "air_temp", "humidity", "wind_speed", "year"]
        ]
        .mean()
        .dropna()
    )
    expected = []
    for station, group in daily_means.reset_index().groupby("station_id"):
        elapsed_years = (
            np.array([(day - group.date.min()).days for day in group.date]) / 365.25
        )
        adjusted_fit = ordinary_least_squares(
            group.pm10, elapsed_years, group.air_temp, group.humidity, group.wind_speed
        )
        trends = (None, None)
        if adjusted_fit and len(group) >= 10 and group.year.nunique() >= 2:
            trends = (
                ordinary_least_squares(group.pm10, elapsed_years)[0][1],
                adjusted_fit[0][1],
            )
        expected.append((station, len(group), *trends))
    assert_rows_equal(models.weather_adjusted_trend(spark, data_dir), expected, 1e-8)


def test_constant_weather_predictor_yields_null_trend(spark):
    schema = "station_id bigint, ts timestamp_ntz, pm10 double, air_temp double, humidity double, wind_speed double"
    rows = [
        (1, at("2020-06-01") + timedelta(days=30 * n), n, n * n % 7, 0.1, n % 3)
        for n in range(20)
    ]
    assert_rows_equal(
        regression.weather_adjusted_trend(
            make_dataframe(spark, schema, rows * 3), "pm10"
        ),
        [(1, 20, None, None)],
    )
