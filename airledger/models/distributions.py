"""Iterative per-station fits: Weibull wind speed distributions and sigma-clipped background levels."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame

from airledger.functions.numbers import TOLERANCE
from airledger.models.passes import fit_iteratively
from airledger.operators.grouping import STATION_KEYS, STATION_YEAR_KEYS
from airledger.operators.joins import MAX_STATION_ROWS
from airledger.operators.summary import YEAR_KEYS

CLIP_DEVIATIONS = 3
_SHAPE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class WeibullFit:
    """Maximum likelihood estimation of a two-parameter Weibull distribution.

    The scale is derived from the shape. The shape is the root of an increasing function, found by Newton's method
    with a bisection fallback. Speeds are normalised by their maximum so that powers don't overflow.
    """

    SCHEMA: ClassVar[str] = (
        "low double, high double, n bigint, shape double, scale double, under double, over double, done boolean"
    )
    N_SUMS: ClassVar[int] = 5

    low: float
    high: float
    n: int = 0
    shape: float | None = None
    scale: float | None = None
    under: float = 0.0
    over: float = math.inf
    done: bool = False

    def sums(self, values: np.ndarray, counts: np.ndarray) -> list[float]:
        logs = np.log(values) - np.log(self.high)
        powers = counts * np.exp((self.shape or 0.0) * logs)
        return [
            float(total)
            for total in (
                counts.sum(),
                counts @ logs,
                powers.sum(),
                powers @ logs,
                powers @ logs**2,
            )
        ]

    def step(self, sums: Sequence[float]) -> "WeibullFit":
        n, log_sum, power_sum, first_moment, second_moment = sums
        mean = first_moment / power_sum
        variance = second_moment / power_sum - mean * mean
        if self.shape is None:
            if self.low == self.high or variance <= 0:
                return replace(self, n=int(n), done=True)
            # The method of moments on the log values gives a close initial estimate of the shape.
            return replace(self, n=int(n), shape=math.pi / math.sqrt(6 * variance))

        residual = mean - log_sum / n - 1 / self.shape
        lower, upper = (
            (self.under, self.shape) if residual > 0 else (self.shape, self.over)
        )
        shape = self.shape - residual / (max(variance, 0.0) + self.shape**-2)
        if min(abs(shape - self.shape), upper - lower) <= _SHAPE_TOLERANCE * self.shape:
            return replace(
                self, scale=self.high * (power_sum / n) ** (1 / self.shape), done=True
            )
        return replace(
            self,
            shape=shape if lower < shape < upper else (lower + upper) / 2,
            under=lower,
            over=upper,
        )


@dataclass(frozen=True)
class Clipping:
    """One-sided sigma clipping: repeatedly remove high outliers until an iteration removes none."""

    SCHEMA: ClassVar[str] = (
        "low double, high double, n_values bigint, n_kept bigint, n_rounds int, background double, done boolean"
    )
    N_SUMS: ClassVar[int] = 3

    low: float
    high: float
    n_values: int = 0
    n_kept: int = 0
    n_rounds: int = 0
    background: float | None = None
    done: bool = False

    def sums(self, values: np.ndarray, counts: np.ndarray) -> list[float]:
        is_inlier = values <= self.high
        # Shift by the minimum, which is never clipped, to avoid catastrophic cancellation in the variance.
        shifted = values[is_inlier] - self.low
        weights = counts[is_inlier]
        return [
            float(weights.sum()),
            float(weights @ shifted),
            float(weights @ shifted**2),
        ]

    def step(self, sums: Sequence[float]) -> "Clipping":
        n, shifted_sum, shifted_sum_sq = sums
        if n == self.n_kept:
            return replace(self, done=True)
        shifted_mean = shifted_sum / n
        stddev = math.sqrt(max(shifted_sum_sq / n - shifted_mean * shifted_mean, 0.0))
        return replace(
            self,
            high=min(
                self.high,
                self.low + shifted_mean + CLIP_DEVIATIONS * stddev + TOLERANCE,
            ),
            n_values=self.n_values or int(n),
            n_kept=int(n),
            n_rounds=self.n_rounds + bool(self.n_values),
            background=self.low + shifted_mean,
        )


def wind_weibull_fit(
    readings: DataFrame,
    speed_col: str = "wind_speed",
    max_station_rows: int = MAX_STATION_ROWS,
) -> DataFrame:
    """Fit a Weibull ``shape`` and ``scale`` to each station's positive speeds; both are null for constant speeds."""
    speeds = readings.filter(f"{speed_col} > 0").selectExpr(
        "station_id", f"{speed_col} AS value"
    )
    return fit_iteratively(speeds, STATION_KEYS, WeibullFit, max_station_rows).select(
        *STATION_KEYS, "n", "shape", "scale"
    )


def clipped_background_level(
    readings: DataFrame, measure: str, max_station_rows: int = MAX_STATION_ROWS
) -> DataFrame:
    """Compute each station-year's ``background``: its mean after `Clipping` removes smoke events and spikes."""
    values = readings.selectExpr(*STATION_YEAR_KEYS, f"{measure} AS value")
    fits = fit_iteratively(values, YEAR_KEYS, Clipping, max_station_rows)
    return fits.select(*YEAR_KEYS, "n_values", "n_kept", "n_rounds", "background")
