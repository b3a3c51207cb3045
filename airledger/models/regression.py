"""Per-station ordinary least squares (OLS) regression for temperature cycles and long-term trends."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from airledger.functions.literals import double
from airledger.operators.grouping import STATION_KEYS, aggregate
from airledger.operators.summary import daily_mean

DAYS_PER_YEAR = 365.25
MIN_CYCLE_MONTHS = 4
MIN_TREND_DAYS = 10
TREND_COVARIATES = ("air_temp", "humidity", "wind_speed")

# A predictor is collinear if eliminating the earlier ones leaves less than this fraction of its sum of squares.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    predictors: Mapping[str, str],
    *agg_exprs: str,
) -> DataFrame:
    """Fit OLS per group, returning ``n``, ``intercept``, each predictor's coefficient, ``rmse`` and ``agg_exprs``.

    The fit is null if it has no unique solution. Each group is reduced to cross-product sums before the
    shuffle, regardless of its size, and the normal equations are solved by Gauss-Jordan elimination on those columns.
    """
    terms = ["1D", *predictors.values(), target]
    indices = range(len(terms))
    target_idx = len(terms) - 1
    equations = aggregate(
        df.selectExpr("*", *(f"{term} AS _x{i}" for i, term in enumerate(terms))),
        keys,
        "count(*) AS n",
        *agg_exprs,
        *(f"sum(_x{i} * _x{i}) AS _size{i}" for i in indices),
        *(
            f"sum(_x{min(i, j)} * _x{max(i, j)}) AS _a{i}_{j}"
            for i in indices
            for j in indices
        ),
    )
    output_cols = [name for name in equations.columns if not name.startswith("_")]
    for k in range(target_idx):
        pivot = f"if(_a{k}_{k} > {double(_COLLINEARITY_TOLERANCE)} * _size{k}, _a{k}_{k}, NULL)"
        elimination_exprs = (
            f"{'' if i == k else f'_a{i}_{j} - _a{i}_{k} * '}_a{k}_{j} / {pivot} AS _a{i}_{j}"
            for i in indices
            for j in indices[k + 1 :]
        )
        equations = equations.selectExpr(
            *output_cols, *(f"_size{i}" for i in indices[k + 1 :]), *elimination_exprs
        )
    return equations.selectExpr(
        *output_cols,
        *(
            f"_a{i}_{target_idx} AS {name}"
            for i, name in enumerate(["intercept", *predictors])
        ),
        f"sqrt(if(_a{target_idx}_{target_idx} < 0, 0, _a{target_idx}_{target_idx}) / n) AS rmse",
    )


def temperature_cycles(readings: DataFrame) -> DataFrame:
    """Estimate each station's mean temperature and the amplitudes of its yearly and daily cycles.

    The metrics are null if a station's data covers too few calendar months to estimate the yearly cycle.
    """
    angles = readings.filter("air_temp IS NOT NULL").selectExpr(
        "*",
        f"2 * pi() * dayofyear(ts) / {double(DAYS_PER_YEAR)} AS yearly",
        "2 * pi() * hour(ts) / 24 AS daily",
    )
    harmonics = {
        f"{cycle}_{func}": f"{func}({cycle})"
        for cycle in ("yearly", "daily")
        for func in ("sin", "cos")
    }
    fits = fit_least_squares(
        angles,
        STATION_KEYS,
        "air_temp",
        harmonics,
        "bit_count(bit_or(shiftleft(1, month(ts)))) AS n_months",
    )
    metrics = {
        "mean_temp": "intercept",
        "yearly_amplitude": "hypot(yearly_sin, yearly_cos)",
        "daily_amplitude": "hypot(daily_sin, daily_cos)",
        "rmse": "rmse",
    }
    metric_exprs = (
        f"if(n_months >= {MIN_CYCLE_MONTHS}, {expr}, NULL) AS {name}"
        for name, expr in metrics.items()
    )
    return fits.selectExpr("station_id", "n", *metric_exprs)


def weather_adjusted_trend(
    readings: DataFrame, measure: str, covariates: Sequence[str] = TREND_COVARIATES
) -> DataFrame:
    """Estimate each station's change per year in a measure's daily mean, both raw and adjusted for weather.

    Days with any null mean are dropped. Both trends are null if the data covers too few days or only one calendar year.
    """
    daily_means = daily_mean(readings, [measure, *covariates]).dropna()
    # The origin does not affect the slope; choosing one close to the data keeps the sums of squares small.
    features = daily_means.selectExpr(
        "*", f"datediff(date, DATE '2020-01-01') / {double(DAYS_PER_YEAR)} AS years"
    )
    fits = fit_least_squares(
        features,
        STATION_KEYS,
        measure,
        {"adjusted": "years", **{f"per_{name}": name for name in covariates}},
        f"regr_slope({measure}, years) AS raw",
        "year(min(date)) < year(max(date)) AS spans_years",
    )
    is_valid_fit = f"n >= {MIN_TREND_DAYS} AND spans_years AND adjusted IS NOT NULL"
    trend_exprs = (
        f"if({is_valid_fit}, {name}, NULL) AS {name}_trend"
        for name in ("raw", "adjusted")
    )
    return fits.selectExpr("station_id", "n AS n_days", *trend_exprs)
