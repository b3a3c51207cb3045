"""Evaluate ML models on held-out rows or on synthetic data with known ground truth."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from airledger.models import (
    fine_particles,
    next_day,
    sensor_faults,
    source_factors,
    wind_regimes,
)
from airledger.networks import QLD
from airledger.plans import inputs_sql, models
from airledger.plans.inputs import readings
from airledger.sources.tables import SCHEMAS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_dataframe,
    collect_sorted_rows,
    sql_rows,
    stored,
)


def test_fine_particle_model_outperforms_mean_baseline(spark, tables, output):
    estimates_df = models.pm2_5_gap_model(spark, tables, output)
    training_sql = "SELECT DISTINCT * FROM qld WHERE pm10 IS NOT NULL AND year < 2023"
    ((training_mean,),) = sql_rows(
        tables, f"WITH {inputs_sql.QLD_CTE} SELECT avg(pm2_5) FROM ({training_sql})"
    )
    observed, estimated = np.array(
        collect_sorted_rows(
            estimates_df.filter("role = 'test'"), "observed", "estimate"
        )
    ).T
    mean_abs_errors = float(np.abs(observed - estimated).mean()), float(
        np.abs(observed - training_mean).mean()
    )
    assert mean_abs_errors[0] <= 0.8 * mean_abs_errors[1]
    assert_rows_equal(
        stored(spark, output, "quality"), [(len(observed), *mean_abs_errors)]
    )


def test_every_eligible_row_gets_one_finite_estimate(spark, awkward):
    estimates_df = models.pm2_5_gap_model(spark, awkward)
    expected_sql = f"""WITH {inputs_sql.QLD_CTE}
        SELECT DISTINCT file_id, line_no, station_id, ts, if(pm2_5 IS NULL, 'fill', 'test') AS role, pm2_5 AS observed
        FROM qld WHERE pm10 IS NOT NULL AND (pm2_5 IS NULL OR year >= 2023)"""
    assert_matches_sql(estimates_df.drop("estimate"), awkward, expected_sql)
    assert all(
        math.isfinite(estimate)
        for (estimate,) in collect_sorted_rows(estimates_df, "estimate")
    )


def test_fine_particle_model_has_no_test_label_leakage(spark, awkward, output):
    readings_df = readings(
        spark, awkward, QLD, fine_particles.MEASURES, keep=["file_id", "line_no"]
    )
    perturbed_df = readings_df.selectExpr(
        "* EXCEPT (pm2_5)", "if(year(ts) >= 2023, pm2_5 + 500, pm2_5) AS pm2_5"
    )
    expected = collect_sorted_rows(
        fine_particles.fill_gaps(readings_df, output).drop("observed")
    )
    assert_rows_equal(
        fine_particles.fill_gaps(perturbed_df, output).drop("observed"), expected
    )
    untrained_df = fine_particles.fill_gaps(readings_df, output, first_test_year=1900)
    assert set(collect_sorted_rows(untrained_df, "estimate")) == {(None,)}


def test_next_day_forecasts_cover_eligible_station_days(spark, data_dir):
    forecasts_df = models.next_day_exceedance_model(spark, data_dir)
    expected_sql = f"""WITH {inputs_sql.QLD_CTE},
        days AS (SELECT station_id, date, avg(pm10) AS mean FROM qld WHERE pm10 IS NOT NULL GROUP BY ALL)
        SELECT station_id, date, mean > 50 + 1e-9 AS exceeded
        FROM days SEMI JOIN (SELECT station_id, date + 1 AS date FROM days) USING (station_id, date)
        WHERE year(date) >= 2023"""
    assert_matches_sql(forecasts_df.drop("probability"), data_dir, expected_sql)
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted_rows(forecasts_df, "probability")
    )


def test_next_day_forecasts_meet_holdout_auc_without_leakage(spark, tables, output):
    pm10_df = readings(spark, tables, QLD, ["pm10"])
    forecasts_df = next_day.forecast_exceedances(
        pm10_df, "pm10", 50, output, first_test_year=2022
    )
    outcomes = collect_sorted_rows(forecasts_df, "exceeded", "probability")
    auc = np.mean(
        [
            p > q
            for label, p in outcomes
            if label
            for other_label, q in outcomes
            if not other_label
        ]
    )
    assert auc >= 0.75
    assert stored(spark, output, "quality").first().area_under_roc == pytest.approx(
        auc, abs=0.01
    )

    cutoff_date = collect_sorted_rows(forecasts_df, "date")[len(outcomes) // 2][0]
    perturbed_df = pm10_df.selectExpr(
        "station_id", "ts", f"if(date(ts) >= '{cutoff_date}', pm10 + 500, pm10) AS pm10"
    )
    forecasts_to_cutoff = [
        collect_sorted_rows(df.filter(f"date <= '{cutoff_date}'").drop("exceeded"))
        for df in (
            forecasts_df,
            next_day.forecast_exceedances(
                perturbed_df, "pm10", 50, output, first_test_year=2022
            ),
        )
    ]
    assert_rows_equal(*forecasts_to_cutoff, tolerance=1e-6)


@pytest.mark.parametrize(
    ("criterion", "first_test_year"), [(1e9, 2023), (-1e9, 2023), (50, 1900)]
)
def test_single_class_or_empty_training_set_yields_probabilities(
    spark, awkward, output, criterion, first_test_year
):
    pm10_df = readings(spark, awkward, QLD, ["pm10"])
    forecasts_df = next_day.forecast_exceedances(
        pm10_df, "pm10", criterion, output, first_test_year
    )
    ((probability,),) = set(collect_sorted_rows(forecasts_df, "probability"))
    assert 0 < probability < 1


def test_every_station_is_assigned_to_nearest_regime_centroid(spark, data_dir, output):
    counts = {}
    query = f"""WITH {inputs_sql.NSW_CTES} SELECT station_id, {inputs_sql.SECTOR_EXPR}, count(*)
        FROM nsw WHERE wind_speed > 0 AND wind_dir IS NOT NULL GROUP BY ALL"""
    for station, sector, n in sql_rows(data_dir, query):
        counts.setdefault(station, np.zeros(16))[sector] = n
    profiles = {
        station: sector_counts / sector_counts.sum()
        for station, sector_counts in counts.items()
    }

    result = collect_sorted_rows(models.wind_regime_clusters(spark, data_dir, output))
    assert sorted(row[0] for row in result) == sorted(counts) and {
        row[2] for row in result
    } == {0, 1, 2, 3}
    centroids = [
        np.mean([profiles[row[0]] for row in result if row[2] == cluster], axis=0)
        for cluster in range(4)
    ]
    for station, n, cluster, distance in result:
        distances = np.linalg.norm(centroids - profiles[station], axis=1)
        assert n == counts[station].sum()
        assert (
            distance == pytest.approx(distances[cluster], abs=1e-9)
            and distance <= distances.min() + 1e-3
        )
    regimes = collect_sorted_rows(
        stored(spark, output, "regimes"), "cluster", "mean_profile"
    )
    assert np.allclose([centroid for _, centroid in regimes], centroids)


@pytest.mark.parametrize("directions", [[0], [0, 90], [0] * 300 + [90, 180, 270]])
def test_regime_count_matches_distinct_profile_count(spark, output, directions):
    rows = [(station, direction, 5.0) for station, direction in enumerate(directions)]
    wind_df = make_dataframe(
        spark, "station_id bigint, wind_dir double, wind_speed_kmh double", rows
    )
    regimes = set(
        collect_sorted_rows(
            wind_regimes.wind_regimes(wind_df, output), "cluster", "distance"
        )
    )
    assert regimes == {(cluster, 0.0) for cluster in range(len(set(directions)))}


def test_flags_injected_faults_but_not_regional_smoke_event(spark, output):
    rng = np.random.default_rng(4)
    hours = np.arange(40 * 24)
    day = hours // 24
    regional_signal = np.exp(
        0.4 * np.sin(hours / 9) + 0.3 * rng.normal(size=40)[day]
    ) * np.where(day == 30, 8, 1)
    faults = {(1, 5), (2, 10), (3, 15), (4, 20)}
    rows = []
    for station in range(1, 7):
        pm10 = (10 + 2 * station) * regional_signal * rng.lognormal(0, 0.1, len(hours))
        values = {"pm10": pm10, "pm2_5": 0.4 * pm10 * rng.lognormal(0, 0.1, len(hours))}
        values["air_temp"] = (
            22 + 5 * np.sin(hours * np.pi / 12) + rng.normal(0, 0.5, len(hours))
        )
        if station == 1:
            values["pm10"][5 * 24 + 3 : 5 * 24 + 10] = values["pm10"][5 * 24 + 6]
        if station == 2:
            values["pm2_5"][day == 10] *= 4
        if station == 3:
            values["air_temp"][day == 15] += 12
        if station == 4:
            values["pm10"][20 * 24 + 7] = 900.0
        for hour in hours.tolist():
            ts = at("2021-01-01") + timedelta(hours=hour)
            rows.append(
                {
                    "station_id": station,
                    "ts": ts,
                    **{m: series[hour] for m, series in values.items()},
                }
            )
    schema = "station_id bigint, ts timestamp_ntz, " + ", ".join(
        f"{m} double" for m in sensor_faults.MEASURES
    )
    stations_df = make_dataframe(
        spark,
        SCHEMAS["stations"],
        [{"station_id": station, "area_id": 1} for station in range(1, 6)],
    )
    scores_df = sensor_faults.fault_scores(
        make_dataframe(spark, schema, rows), stations_df, output
    )
    assert scores_df.count() == 6 * 40
    flagged_days = collect_sorted_rows(
        scores_df.filter("suspect"), "station_id", "date"
    )
    assert set(flagged_days) == {
        (station, date(2021, 1, 1) + timedelta(days=n)) for station, n in faults
    }


def test_every_station_day_with_a_value_has_one_finite_fault_score(spark, data_dir):
    scores = collect_sorted_rows(
        models.sensor_fault_scores(spark, data_dir),
        "station_id",
        "date",
        "n_readings",
        "score",
    )
    non_null_sql = (
        f"qld WHERE coalesce({', '.join(sensor_faults.MEASURES)}) IS NOT NULL"
    )
    daily_counts = sql_rows(
        data_dir,
        f"WITH {inputs_sql.QLD_CTE} SELECT station_id, date, count(*) FROM {non_null_sql} GROUP BY ALL",
    )
    assert_rows_equal([row[:3] for row in scores], daily_counts)
    assert all(0 <= row[3] < math.inf for row in scores)


def test_fault_scores_use_single_neighbour_and_downweight_sparse_days(spark, output):
    rng, rows = np.random.default_rng(5), []
    for hour in range(30 * 24):
        day = hour // 24
        ts = at("2021-01-01") + timedelta(hours=hour)
        base_temp = 22 + 5 * math.sin(hour / 50)
        if day != 20 or hour % 24 == 0:
            rows.append(
                {
                    "station_id": 1,
                    "ts": ts,
                    "air_temp": base_temp + rng.normal(0, 0.2) + 3 * (day in (10, 20)),
                }
            )
            rows.append(
                {"station_id": 2, "ts": ts, "air_temp": base_temp + rng.normal(0, 0.2)}
            )
    schema = "station_id bigint, ts timestamp_ntz, " + ", ".join(
        f"{m} double" for m in sensor_faults.MEASURES
    )
    stations_df = make_dataframe(
        spark,
        SCHEMAS["stations"],
        [{"station_id": station, "area_id": 1} for station in (1, 2)],
    )
    scores_df = sensor_faults.fault_scores(
        make_dataframe(spark, schema, rows), stations_df, output
    )
    assert_rows_equal(
        scores_df.filter("station_id = 1 AND score > 1.5").selectExpr(
            "day(date)", "n_readings", "evidence", "suspect"
        ),
        [(11, 24, "neighbours", True), (21, 1, "neighbours", False)],
    )


def test_apportionment_recovers_synthetic_sources(spark, output):
    measures = ["no2", "so2", "pm2_5", "pm10", "benzene"]
    true_profiles = {
        "traffic": [30, 0, 1, 2, 3],
        "industry": [0, 20, 1, 4, 2],
        "smoke": [0, 0, 15, 20, 0.2],
    }
    rng, rows = np.random.default_rng(6), []
    for station, strengths in enumerate(np.eye(3) * 5 + 0.5):
        hourly = (rng.gamma(0.7, size=(1500, 3)) * strengths) @ np.array(
            list(true_profiles.values())
        )
        hourly *= rng.lognormal(0, 0.03, hourly.shape)
        rows += [
            (station, *(None if rng.random() < 0.05 else value for value in row))
            for row in hourly
        ]
    schema = "station_id bigint, " + ", ".join(f"{m} double" for m in measures)
    shares_df = source_factors.apportion_sources(
        make_dataframe(spark, schema, rows), measures, output
    )

    assert_rows_equal(
        shares_df.filter("share > 0.5").select("station_id", "source"),
        enumerate(true_profiles),
    )
    assert shares_df.filter("unexplained > 0.05").isEmpty()
    fitted_profiles = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            stored(spark, output, "profiles"), "source", "measure", "mass_share"
        )
    }
    for source, masses in true_profiles.items():
        assert [fitted_profiles[source, m] for m in measures] == pytest.approx(
            np.array(masses) / sum(masses), abs=0.08
        )


@pytest.mark.parametrize(("max_passes", "settled"), [(1, False), (200, True)])
def test_hours_missing_tracers_are_undetermined_with_many_measures(
    spark, output, max_passes, settled
):
    measures = ["no2", "so2", "pm2_5", "pm10", *(f"gas_{n}" for n in range(8))]
    rng = np.random.default_rng(7)
    complete_rows = rng.gamma(0.7, size=(300, 3)) @ np.hstack(
        [np.eye(3), rng.random((3, 9))]
    )
    rows = [(1, *row) for row in complete_rows] + [
        {"station_id": 2, "pm10": 9.0},
        {"station_id": 2, "pm10": -1.0},
    ]
    rows.append({"station_id": 3, "no2": 5.0, "pm10": 9.0})
    readings_df = make_dataframe(
        spark, "station_id bigint, " + ", ".join(f"{m} double" for m in measures), rows
    )
    shares_df = source_factors.apportion_sources(
        readings_df, measures, output, max_passes=max_passes
    )
    assert_rows_equal(
        shares_df.filter("source = 'undetermined'").select(
            "station_id", "n_hours", "share", "settled"
        ),
        [(1, 300, 0.0, settled), (2, 2, 1.0, settled), (3, 1, 1.0, settled)],
    )


def test_source_shares_sum_to_one_per_station(spark, data_dir):
    totals = collect_sorted_rows(
        models.pollution_source_factors(spark, data_dir)
        .groupBy("station_id")
        .sum("share")
    )
    assert totals and all(total == pytest.approx(1, abs=1e-6) for _, total in totals)
