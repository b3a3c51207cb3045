"""Validate and process a queue of summary requests in bulk.

A request specifies a ``station_id``, ``report_years``, ``quantity_groups`` (default: all measures) and an
``avg_period`` (default: ``year``).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from airledger.functions.literals import text, string_array_literal
from airledger.networks import PERIODS, Network
from airledger.operators.grouping import STATION_KEYS, struct_array_expr
from airledger.operators.joins import fits_broadcast, lookup_join
from airledger.operators.normalize import to_readings
from airledger.operators.summary import YEAR_KEYS, reported, yearly_statistics
from airledger.session import checkpoint, run_concurrently
from airledger.sources.store import save_table

_PERIOD_EXPR = "coalesce(avg_period, 'year')"
_IS_KNOWN_PERIOD = f"array_contains({string_array_literal(PERIODS)}, {_PERIOD_EXPR})"


def _validation_errors_expr(network: Network, **extra_checks: str) -> str:
    """Build a request's validation errors as an array of ``(problem, n_items)``. Each check counts invalid items."""
    is_unknown_group = f"item IS NULL OR NOT array_contains({string_array_literal(network.groups)}, item)"
    checks = {
        **extra_checks,
        "no_years": "int(coalesce(array_size(array_compact(report_years)), 0) = 0)",
        "unknown_group": f"array_size(filter(quantity_groups, item -> {is_unknown_group}))",
        "unknown_period": f"int(NOT {_IS_KNOWN_PERIOD})",
    }
    results = struct_array_expr(
        [f"{text(name)} AS problem", f"{count} AS n_items"]
        for name, count in checks.items()
    )
    return f"filter({results}, found -> found.n_items > 0)"


def screen_requests(
    requests: DataFrame, stations: DataFrame, network: Network, output: str
) -> DataFrame:
    """Write valid requests to ``sound_requests`` and invalid ones to ``faulty_requests``. Return one row per error."""
    joined = lookup_join(
        requests,
        stations.selectExpr("station_id", "true AS listed"),
        STATION_KEYS,
        "left",
    )
    errors_expr = _validation_errors_expr(
        network, unknown_station="int(listed IS NULL)"
    )
    validated = joined.selectExpr(*requests.columns, f"{errors_expr} AS problems")
    _, invalid_requests = run_concurrently(
        requests.sparkSession,
        lambda: save_table(
            validated.filter("size(problems) = 0").drop("problems"),
            f"{output}/sound_requests",
        ),
        lambda: save_table(
            validated.filter("size(problems) > 0"), f"{output}/faulty_requests"
        ),
    )
    return invalid_requests.selectExpr("request_id", "inline(problems)")


def _explode_requests(requests: DataFrame, network: Network) -> DataFrame:
    """Explode each request with a station and a known period into one row per distinct year and selected measure."""
    group_exprs = (
        f"if(array_contains(quantity_groups, {text(group)}), {string_array_literal(network.in_groups([group]))}, array())"
        for group in network.groups
    )
    measures = f"if(array_size(quantity_groups) > 0, concat({', '.join(group_exprs)}), {string_array_literal(network.names)})"
    return (
        requests.filter(f"station_id IS NOT NULL AND {_IS_KNOWN_PERIOD}")
        .selectExpr("*", "explode(array_distinct(array_compact(report_years))) AS year")
        .selectExpr(
            "request_id",
            *YEAR_KEYS,
            f"{_PERIOD_EXPR} AS period",
            f"explode({measures}) AS measure",
        )
    )


def _compute_answers(
    requests: DataFrame, raw: DataFrame, network: Network
) -> DataFrame:
    requested_stations = checkpoint(requests.select(*STATION_KEYS).distinct())
    if fits_broadcast(requested_stations):
        # Filtering to the requested stations is only worthwhile if it doesn't shuffle the raw lines.
        raw = raw.join(broadcast(requested_stations), list(STATION_KEYS), "left_semi")
    statistics = reported(
        yearly_statistics(to_readings(raw, network), network.names, census=raw)
    )
    selected = lookup_join(
        _explode_requests(requests, network),
        checkpoint(statistics),
        [*YEAR_KEYS, "measure"],
    )
    return selected.selectExpr(
        "request_id",
        "year",
        "measure",
        "CASE period WHEN '1hr' THEN hourly_max WHEN '24hr' THEN daily_max ELSE annual_mean END AS value",
        "CASE period WHEN '1hr' THEN hourly_p90 WHEN '24hr' THEN daily_p90 END AS value_90",
    )


def answer_requests(
    requests: DataFrame, raw: DataFrame, network: Network, output: str
) -> DataFrame:
    """Write and return ``answers``: one row per request, selected year and selected measure with a value.

    Statistics are computed once per station-year and shared across requests. Unknown periods and
    groups match no rows and are reported in ``request_problems``.
    """
    errors = requests.selectExpr(
        "request_id", f"inline({_validation_errors_expr(network)})"
    )
    answers, _ = run_concurrently(
        requests.sparkSession,
        lambda: save_table(
            _compute_answers(requests, raw, network), f"{output}/answers"
        ),
        lambda: save_table(errors, f"{output}/request_problems"),
    )
    return answers
