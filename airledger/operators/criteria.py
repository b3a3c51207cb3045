"""Compare readings with air-quality limits. A value equal to its limit is not an exceedance."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from airledger.functions.literals import double, text
from airledger.functions.numbers import exceeds_limit
from airledger.networks import PERIODS, Network
from airledger.operators.grouping import (
    STATION_DAY_KEYS,
    STATION_YEAR_KEYS,
    aggregate,
    aggregate_per_measure,
    struct_array_expr,
)

# Limits for one averaging period, by measure.
Criteria = Mapping[str, float]

_LIMIT_KEYS = ("station_id", "year", "measure", "avg_period")

# Expressions that roll daily statistics up to a year, by averaging period.
_AGGREGATES_BY_PERIOD = {
    "1hr": [
        "max(peak) AS value",
        "sum(n) AS n_assessed",
        "sum(n_above) AS n_exceeding",
    ],
    "24hr": [
        "max(mean) AS value",
        "count(*) AS n_assessed",
        f"count_if({exceeds_limit('mean', 'limit_24hr')}) AS n_exceeding",
    ],
    "year": [
        "sum(n * mean) / sum(n) AS value",
        "bigint(NULL) AS n_assessed",
        "bigint(NULL) AS n_exceeding",
    ],
}


def daily_levels(readings: DataFrame, criteria: Criteria) -> DataFrame:
    """Return ``daily_mean``, ``n_values``, ``criterion`` and ``exceeds`` per station, measure and day with rows."""
    daily_df = aggregate_per_measure(
        readings,
        STATION_DAY_KEYS,
        criteria,
        lambda m: [
            f"avg({m}) AS daily_mean",
            f"count({m}) AS n_values",
            f"{double(criteria[m])} AS criterion",
        ],
    )
    exceeds_expr = f"{exceeds_limit('daily_mean', 'criterion')} AS exceeds"
    return daily_df.selectExpr(
        "station_id",
        "measure",
        "date",
        "daily_mean",
        "n_values",
        "criterion",
        exceeds_expr,
    )


def daily_exceedances(readings: DataFrame, criteria: Criteria) -> DataFrame:
    """Return the days whose unrounded mean exceeds the limit."""
    return daily_levels(readings, criteria).filter("exceeds").drop("exceeds")


def background_series(readings: DataFrame, criteria: Criteria) -> DataFrame:
    """Return daily levels with their limit and ``record_max``, the highest daily mean per station and measure."""
    return daily_levels(readings, criteria).selectExpr(
        "* EXCEPT (n_values)",
        "max(daily_mean) OVER (PARTITION BY station_id, measure) AS record_max",
    )


def exceedance_episodes(readings: DataFrame, criteria: Criteria) -> DataFrame:
    """Find runs of consecutive exceedance days, with their length and highest daily mean."""
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the run.
    run_id_expr = "date - row_number() OVER (PARTITION BY station_id, measure ORDER BY date) AS run"
    return aggregate(
        daily_exceedances(readings, criteria).selectExpr("*", run_id_expr),
        ["station_id", "measure", "run"],
        "min(date) AS start_date",
        "max(date) AS end_date",
        "int(count(*)) AS n_days",
        "max(daily_mean) AS peak",
    ).drop("run")


def hourly_vs_criterion(
    readings: DataFrame, measure: str, criterion: float
) -> DataFrame:
    """Add the limit to each reading and flag readings strictly above it."""
    limit = double(criterion)
    return readings.selectExpr(
        "*", f"{limit} AS criterion", f"coalesce({measure} > {limit}, false) AS exceeds"
    )


def _compute_yearly_compliance(readings: DataFrame, network: Network) -> DataFrame:
    """Compute `_AGGREGATES_BY_PERIOD` per station, year and network limit, skipping measures with no values."""

    def daily_agg_exprs(name: str) -> list[str]:
        column = network.measure(name).column
        limits = {
            period: double(network.criteria(period).get(name)) for period in PERIODS
        }
        return [
            f"count({column}) AS n",
            f"avg({column}) AS mean",
            f"max({column}) AS peak",
            f"count_if({exceeds_limit(column, limits['1hr'])}) AS n_above",
            *(f"{limit} AS limit_{period}" for period, limit in limits.items()),
        ]

    measures_with_limits = {limit.measure for limit in network.limits}
    # A network without limits still needs one measure to define the schema of its empty result.
    measures = [
        name for name in network.names if name in measures_with_limits
    ] or network.names[:1]
    daily_df = aggregate_per_measure(
        readings, STATION_DAY_KEYS, measures, daily_agg_exprs
    ).filter("n > 0")
    periods_expr = struct_array_expr(
        [
            f"{text(period)} AS avg_period",
            f"max(limit_{period}) AS criterion",
            *agg_exprs,
        ]
        for period, agg_exprs in _AGGREGATES_BY_PERIOD.items()
    )
    yearly_df = aggregate(
        daily_df,
        ["station_id", "year(date) AS year", "measure"],
        f"{periods_expr} AS periods",
    )
    return yearly_df.selectExpr("* EXCEPT (periods)", "inline(periods)").filter(
        "criterion IS NOT NULL"
    )


def assess_criteria(readings: DataFrame, network: Network) -> DataFrame:
    """Assess compliance per station, year and network limit, skipping measures with no values.

    The assessed ``value`` is the highest reading for a 1-hour limit, the highest daily mean for a 24-hour
    limit, and the mean of all readings for a yearly limit. All three are computed in a single pass.
    """
    exceeds_expr = f"{exceeds_limit('value', 'criterion')} AS exceeds"
    return _compute_yearly_compliance(readings, network).selectExpr(
        *_LIMIT_KEYS, "value", "criterion", exceeds_expr
    )


def exceedance_counts(readings: DataFrame, network: Network) -> DataFrame:
    """Count the assessed readings or days, and their exceedances, per station, year and short-term limit."""
    short_term_network = replace(
        network,
        limits=tuple(limit for limit in network.limits if limit.period != "year"),
    )
    return _compute_yearly_compliance(readings, short_term_network).select(
        *_LIMIT_KEYS, "n_assessed", "n_exceeding"
    )


def breaches(
    readings: DataFrame, network: Network, measures: Sequence[str]
) -> DataFrame:
    """Return ``values_above``, ``days_above`` and ``year_above`` per station, year and measure with a limit.

    Each is null where the network has no limit for that period. Input columns must use the raw measure names.
    """
    assessed_network = replace(
        network,
        measures=tuple(
            replace(network.measure(name), converted_name=None) for name in measures
        ),
    )
    return aggregate(
        _compute_yearly_compliance(readings, assessed_network),
        _LIMIT_KEYS[:-1],
        "max(n_exceeding) FILTER (WHERE avg_period = '1hr') AS values_above",
        "max(n_exceeding) FILTER (WHERE avg_period = '24hr') AS days_above",
        f"max({exceeds_limit('value', 'criterion')}) FILTER (WHERE avg_period = 'year') AS year_above",
    )


def factor_impact(
    unconverted_df: DataFrame,
    measure: str,
    factors: Mapping[str, float],
    criterion: float | None,
) -> DataFrame:
    """Compute a measure's mean, maximum and exceedance count per station and year for each conversion factor.

    ``unconverted_df`` holds readings in which the measure is still in its source units.
    """
    agg_exprs = []
    for name, factor in factors.items():
        value_expr = f"{measure} * {double(factor)}"
        count_expr = (
            "bigint(NULL)"
            if criterion is None
            else f"count_if({value_expr} > {double(criterion)})"
        )
        agg_exprs += [
            f"avg({value_expr}) AS {name}_mean",
            f"max({value_expr}) AS {name}_max",
            f"{count_expr} AS {name}_above",
        ]
    non_null_df = unconverted_df.filter(f"{measure} IS NOT NULL")
    return aggregate(
        non_null_df, STATION_YEAR_KEYS, f"{text(measure)} AS measure", *agg_exprs
    )
