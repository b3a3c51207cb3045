"""Filter readings by calendar fields and completeness."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from airledger.functions import clock
from airledger.functions.literals import text
from airledger.networks import Network
from airledger.operators.grouping import STATION_KEYS, aggregate
from airledger.operators.joins import lookup_join
from airledger.session import checkpoint


def _date_part_expr(readings: DataFrame, part: str) -> str:
    """Return a date part expression, preferring a stored column so that filters prune partitions and files."""
    return part if part in readings.columns else f"{part}(ts)"


def filter_years(readings: DataFrame, years: Iterable[int]) -> DataFrame:
    """Filter readings to the given calendar years."""
    years_sql = ", ".join(str(int(year)) for year in years)
    return readings.filter(
        f"{_date_part_expr(readings, 'year')} IN ({years_sql})"
        if years_sql
        else "false"
    )


def filter_raw_lines_by_year(
    raw_df: DataFrame, network: Network, years: Sequence[int]
) -> DataFrame:
    """Keep raw lines that may fall in the given years, matching on ``date_text`` to allow predicate pushdown."""
    predicates = [f"endswith(date_text, '/{int(year):04d}')" for year in years]
    if network.hour_ending:
        predicates += [f"date_text = '31/12/{int(year) - 1:04d}'" for year in years]
    return raw_df.filter(" OR ".join(predicates) or "false")


def filter_hour(readings: DataFrame, hour: int, *more_hours: int) -> DataFrame:
    """Filter readings to one or more hours of the day, across all months."""
    hours_sql = ", ".join(str(int(h)) for h in (hour, *more_hours))
    return readings.filter(f"{_date_part_expr(readings, 'hour')} IN ({hours_sql})")


def filter_month_hour(readings: DataFrame, month: int, hour: int) -> DataFrame:
    """Filter readings to one hour of the day within one calendar month, across all years."""
    return filter_hour(readings, hour).filter(
        f"{_date_part_expr(readings, 'month')} = {int(month)}"
    )


def filter_season(
    readings: DataFrame, season: str, season_scheme: str = "legacy"
) -> DataFrame:
    """Filter readings to one season, across all hours."""
    season_expr = clock.season(_date_part_expr(readings, "month"), season_scheme)
    if season not in clock.SEASON_SCHEMES[season_scheme]:
        raise ValueError(f"unknown season {season!r}")
    return readings.filter(f"{season_expr} = {text(season)}")


def drop_incomplete_rows(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``measures``, ignoring measures that the station never reports."""
    availability_df = aggregate(
        readings, STATION_KEYS, *(f"count({m}) > 0 AS has_{m}" for m in measures)
    )
    is_complete = " AND ".join(f"({m} IS NOT NULL OR NOT has_{m})" for m in measures)
    return (
        lookup_join(readings, checkpoint(availability_df), STATION_KEYS)
        .filter(is_complete)
        .select(*readings.columns)
    )
