"""Source apportionment: model each hourly pollutant mix as a non-negative combination of learned source profiles.

Pollutants are scaled by their network means. A row's *mix* is its scaled values normalised to sum to 1,
so a smoke event has the same weight as any other hour. Missing pollutants are masked out of a row's fit
rather than treated as zero.

The profiles are fitted by alternating least squares (ALS). In each pass, the executors estimate each row's source
contributions from the current profiles and accumulate the update's normal equations (a few values per pollutant).
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from airledger.functions.literals import double, text
from airledger.operators.grouping import STATION_KEYS, aggregate, struct_array_expr
from airledger.session import checkpoint
from airledger.sources.store import save_table

# The tracer pollutant that identifies each source and initialises its profile.
TRACERS = {"traffic": "no2", "industry": "so2", "smoke": "pm2_5"}

# Source label for hours with a missing tracer, which cannot be apportioned reliably.
UNDETERMINED = "undetermined"

_SOLVER_SWEEPS = 12
_CONVERGENCE_TOLERANCE = 1e-3
_ANDERSON_HISTORY_SIZE = 5
# The factorisation is not unique. This penalty favours profiles with the least weight on other sources' tracers.
_CROSS_TRACER_PENALTY = 0.3


def _solve_nnls(gram: np.ndarray, rhs: np.ndarray, n_sweeps: int) -> np.ndarray:
    """Approximately solve ``gram[:, :, i] @ x = rhs[:, i]`` for each i, subject to x >= 0, by coordinate descent."""
    solution = np.zeros_like(rhs)
    for _ in range(n_sweeps):
        for k in range(len(rhs)):
            residual = rhs[k] - (gram[k] * solution).sum(axis=0)
            solution[k] = np.maximum(solution[k] + residual / (gram[k, k] + 1e-3), 0)
    return solution


def _estimate_contributions(
    shares: np.ndarray, observed: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    """Estimate each mix's source contributions by non-negative least squares over its observed measures."""
    gram = (profiles[:, None] * profiles) @ observed.T
    return _solve_nnls(gram, profiles @ shares.T, _SOLVER_SWEEPS).T


def _to_matrix_and_mask(
    mixes: pa.Array, n_measures: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow arrays of shares to a matrix with nulls filled with zero, and a mask of observed values."""
    shares = mixes.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_measures)
    return np.nan_to_num(shares), 1.0 - np.isnan(shares)


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch], profiles: np.ndarray, marks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Accumulate each measure's Gram matrix of contributions and right-hand side over one partition."""
    n_sources, n_measures = profiles.shape
    sums = np.zeros((n_sources + 1, n_sources, n_measures))
    for batch in batches:
        shares, observed = _to_matrix_and_mask(batch["mix"], n_measures)
        # Any profiles fit a mix with no more measures than sources, so keep it only if those measures are the tracers.
        is_informative = (observed @ marks.T).all(axis=1) | (
            observed.sum(axis=1) > n_sources
        )
        shares = shares[is_informative]
        observed = observed[is_informative]
        contributions = _estimate_contributions(shares, observed, profiles).T
        sums[:-1] += (contributions[:, None] * contributions) @ observed
        sums[-1] += contributions @ shares
    yield pa.record_batch({"place": np.arange(sums.size), "total": sums.ravel()})


def _update_profiles(
    mixes: DataFrame, marks: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    """Run one ALS pass over all mixes and return the updated profiles."""
    partial_sums = mixes.mapInArrow(
        partial(_accumulate_normal_equations, profiles=profiles, marks=marks),
        "place bigint, total double",
    )
    sums = np.zeros((len(marks) + 1, *marks.shape))
    for flat_idx, total in partial_sums.groupBy("place").sum("total").collect():
        sums.flat[flat_idx] = total
    diag_idx = np.arange(len(marks))
    sums[diag_idx, diag_idx] *= 1 + _CROSS_TRACER_PENALTY * (marks.any(axis=0) - marks)
    # The epsilon term keeps a source with no contributions at its initial profile.
    profiles = _solve_nnls(sums[:-1], sums[-1], _SOLVER_SWEEPS**2) + 1e-12 * marks
    return profiles / profiles.sum(axis=1, keepdims=True)


def _find_fixed_point(
    update_fn: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    max_iterations: int,
) -> tuple[np.ndarray, bool]:
    """Run fixed-point iteration with Anderson acceleration. Return the result and whether it converged."""
    estimate, results, residuals = initial, [], []
    for _ in range(max_iterations):
        result = update_fn(estimate)
        residual = (result - estimate).ravel()
        if np.abs(residual).max() < _CONVERGENCE_TOLERANCE:
            return result, True
        if residuals and residual @ residual > residuals[-1] @ residuals[-1]:
            results, residuals = [], []
        results = [*results, result][-_ANDERSON_HISTORY_SIZE:]
        residuals = [*residuals, residual][-_ANDERSON_HISTORY_SIZE:]
        weights = np.linalg.lstsq(np.diff(residuals, axis=0).T, residual, rcond=1e-3)[0]
        estimate = np.maximum(
            result - np.tensordot(weights, np.diff(results, axis=0), 1), 0
        )
    return (results or [initial])[-1], False


def apportion_sources(
    readings: DataFrame,
    measures: Sequence[str],
    output_path: str,
    tracers: Mapping[str, str] = TRACERS,
    max_passes: int = 200,
) -> DataFrame:
    """Compute the mean ``share`` of the hourly mixes and the number of dominant hours per station and ``source``.

    Hours with a missing tracer or no positive values are assigned entirely to ``undetermined``, so a station's shares
    sum to 1. ``unexplained`` is the mean L1 reconstruction error of its remaining mixes. The fitted ``profiles`` are
    saved as each source's shares of the scaled mix and of the pollutant mass. In both tables, ``settled`` indicates
    whether the fit converged within ``max_passes``.
    """
    clipped = checkpoint(
        readings.selectExpr(
            "station_id", *(f"if({m} < 0, 0D, {m}) AS {m}" for m in measures)
        )
    )
    means = clipped.selectExpr(
        *(f"coalesce(nullif(avg({m}), 0), 1) AS {m}" for m in measures)
    ).first()
    scaled_exprs = [f"{m} / {double(means[m])}" for m in measures]
    total_expr = " + ".join(f"coalesce({expr}, 0)" for expr in scaled_exprs)
    mix_expr = f"array({', '.join(f'try_divide({expr}, total)' for expr in scaled_exprs)}) AS mix"
    mixes = clipped.selectExpr("*", f"{total_expr} AS total").selectExpr(
        "station_id", mix_expr
    )
    tracer_mask = np.array(
        [[float(m == tracer) for m in measures] for tracer in tracers.values()]
    )
    profiles, converged = _find_fixed_point(
        partial(_update_profiles, mixes.select("mix"), tracer_mask),
        tracer_mask,
        max_passes,
    )

    mass_shares = profiles * np.array(means)
    mass_shares /= mass_shares.sum(axis=1, keepdims=True)
    profile_table = pa.Table.from_pylist(
        [
            dict(
                source=source,
                measure=m,
                mix_share=profiles[k, j],
                mass_share=mass_shares[k, j],
                settled=converged,
            )
            for k, source in enumerate(tracers)
            for j, m in enumerate(measures)
        ]
    )
    save_table(
        readings.sparkSession.createDataFrame(profile_table).coalesce(1),
        f"{output_path}/profiles",
    )

    def apportion_batch(batch: pa.Array) -> pa.Array:
        """Return, per mix, each source's share of the explained total, the undetermined share and the L1 error."""
        shares, observed = _to_matrix_and_mask(batch, profiles.shape[1])
        contributions = _estimate_contributions(shares, observed, profiles)
        source_totals = (
            contributions
            * (observed @ profiles.T)
            * (observed @ tracer_mask.T).all(axis=1, keepdims=True)
        )
        explained = source_totals.sum(axis=1, keepdims=True)
        l1_error = (observed * np.abs(shares - contributions @ profiles)).sum(axis=1)
        metrics = np.column_stack(
            [
                source_totals / np.where(explained > 0, explained, 1),
                explained == 0,
                l1_error,
            ]
        )
        return pa.FixedSizeListArray.from_arrays(
            metrics.ravel(), metrics.shape[1]
        ).cast(pa.list_(pa.float64()))

    n_sources = len(tracers)
    hourly_shares = mixes.withColumn(
        "parts", arrow_udf(apportion_batch, "array<double>")("mix")
    )
    hourly_shares = hourly_shares.selectExpr(
        "*", f"array_max(slice(parts, 1, {n_sources + 1})) AS largest"
    )
    source_structs = struct_array_expr(
        [
            f"{text(source)} AS source",
            "count(*) AS n_hours",
            f"count_if(parts[{k}] = largest) AS n_dominant",
            f"avg(parts[{k}]) AS share",
            f"avg(parts[{n_sources + 1}]) FILTER (WHERE parts[{n_sources}] = 0) AS unexplained",
            f"{converged} AS settled",
        ]
        for k, source in enumerate([*tracers, UNDETERMINED])
    )
    return aggregate(
        hourly_shares, STATION_KEYS, f"{source_structs} AS sources"
    ).selectExpr("station_id", "inline(sources)")
