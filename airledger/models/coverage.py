"""Coverage-adjusted means for neighbouring stations that reported on different days.

A daily mean is modelled as the area's level on that date plus the station's offset, fitted by least squares
with a unit ridge penalty on the offsets. A date's optimal level is the mean of its values minus their offsets,
which leaves one linear equation per station::

    offset + sum over its days of (offset - the day's mean offset)
        = sum over its days of (value - the day's mean value)
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airledger.functions.literals import double
from airledger.operators.areas import daily_station_means
from airledger.operators.grouping import STATION_KEYS, aggregate
from airledger.operators.joins import split_skewed_keys
from airledger.session import checkpoint

# Areas with up to this many stations use the direct solver; the date range bounds the other matrix dimension.
MAX_DIRECT_STATIONS = 500

_RESULT_SCHEMA = "station_id bigint, area_id bigint, n_days bigint, plain_mean double, adjusted_mean double"
_AREA_DAY_KEYS = ["area_id", "date"]
_CONVERGENCE_TOLERANCE = 1e-11


def _solve_area(days: pa.Table) -> pa.Table:
    station_ids, col_indices = np.unique(
        days["station_id"].to_numpy(), return_inverse=True
    )
    dates, row_indices = np.unique(days["date"].to_numpy(), return_inverse=True)
    observed, values = np.zeros((2, len(dates), len(station_ids)))
    observed[row_indices, col_indices], values[row_indices, col_indices] = (
        1,
        days["level"].to_numpy(),
    )

    n_days = observed.sum(axis=0)
    day_weights = observed / observed.sum(axis=1, keepdims=True)
    day_means = (day_weights * values).sum(axis=1)
    offsets = np.linalg.solve(
        np.diag(n_days + 1) - observed.T @ day_weights,
        values.sum(axis=0) - day_means @ observed,
    )
    return pa.table(
        {
            "station_id": station_ids,
            "area_id": np.full(len(station_ids), days["area_id"][0].as_py()),
            "n_days": n_days.astype(np.int64),
            "plain_mean": values.sum(axis=0) / n_days,
            "adjusted_mean": offsets + (day_means - day_weights @ offsets).mean(),
        }
    )


def _sum_daily_deviations(days: DataFrame, column: str) -> DataFrame:
    """Sum each station's deviations from the area's daily mean of ``column``, as ``departure``."""
    means = aggregate(days, _AREA_DAY_KEYS, f"avg({column}) AS day_mean")
    return aggregate(
        days.join(means, _AREA_DAY_KEYS),
        STATION_KEYS,
        f"sum({column} - day_mean) AS departure",
    )


def _solve_conjugate_gradient(days: DataFrame) -> DataFrame:
    """Solve for each station's ``offset`` matrix-free, computing matrix-vector products with aggregations and joins."""

    def collect_sum(df: DataFrame, expr: str) -> float:
        return df.selectExpr(f"coalesce(sum({expr}), 0D)").first()[0]

    preconditioned = "residual / (n_days + 1)"
    stations = aggregate(
        days,
        ["station_id", "area_id"],
        "count(*) AS n_days",
        "avg(level) AS plain_mean",
    )
    station_cols = stations.columns
    state = checkpoint(
        stations.join(_sum_daily_deviations(days, "level"), "station_id").selectExpr(
            *station_cols, "0D AS offset", "departure AS residual", "0D AS direction"
        )
    )
    error = prev_error = collect_sum(state, f"residual * {preconditioned}")
    threshold = _CONVERGENCE_TOLERANCE**2 * max(error, 1.0)
    while error > threshold:
        directions = state.selectExpr(
            *station_cols,
            "offset",
            "residual",
            f"{preconditioned} + {double(error / prev_error)} * direction AS direction",
        )
        deviations = _sum_daily_deviations(
            days.join(directions.select("station_id", "direction"), "station_id"),
            "direction",
        )
        joined = checkpoint(directions.join(deviations, "station_id"))
        step_size = double(
            error / collect_sum(joined, "direction * (direction + departure)")
        )
        state = joined.selectExpr(
            *station_cols,
            f"offset + {step_size} * direction AS offset",
            f"residual - {step_size} * (direction + departure) AS residual",
            "direction",
        )
        prev_error = error
        error = collect_sum(state, f"residual * {preconditioned}")
    return state


def _solve_distributed(days: DataFrame) -> DataFrame:
    days = checkpoint(days)
    stations = _solve_conjugate_gradient(days)
    days_with_offsets = days.join(stations.select("station_id", "offset"), "station_id")
    area_levels = aggregate(
        days_with_offsets, _AREA_DAY_KEYS, "avg(level - offset) AS area_level"
    )
    area_means = aggregate(area_levels, ["area_id"], "avg(area_level) AS area_mean")
    return stations.join(area_means, "area_id").selectExpr(
        "station_id",
        "area_id",
        "n_days",
        "plain_mean",
        "offset + area_mean AS adjusted_mean",
    )


def coverage_adjusted_means(
    readings: DataFrame,
    stations: DataFrame,
    measure: str,
    max_direct_stations: int = MAX_DIRECT_STATIONS,
) -> DataFrame:
    """Return each station's unadjusted mean of daily means and its estimated mean over all its area's dates."""
    area_stations = stations.filter("area_id IS NOT NULL")
    small, large = split_skewed_keys(
        daily_station_means(readings, stations, measure),
        "area_id",
        max_direct_stations,
        area_stations,
    )
    means = small.groupBy("area_id").applyInArrow(_solve_area, _RESULT_SCHEMA)
    return means if large is None else means.unionByName(_solve_distributed(large))
