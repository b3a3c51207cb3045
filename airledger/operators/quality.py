"""Data quality checks. They report problems and never remove or correct a value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from airledger.functions import clock
from airledger.functions.literals import double
from airledger.functions.numbers import percentage
from airledger.networks import Network
from airledger.operators.grouping import (
    STATION_KEYS,
    STATION_DAY_KEYS,
    aggregate,
    aggregate_per_measure,
    stack_measures,
)
from airledger.operators.joins import lookup_join
from airledger.operators.normalize import (
    nullify_non_finite,
    unreadable_rows,
    with_timestamp,
)
from airledger.session import checkpoint

# Inclusive bounds on physically possible raw values; None means unbounded.
Range = tuple[float | None, float | None]
PHYSICAL_RANGES: Mapping[str, Range] = {
    "wind_dir": (0, 360),
    "humidity": (0, 100),
    "wind_speed": (0, None),
    "no2": (0, None),
    "pm10": (0, None),
    "pm2_5": (0, None),
}


def unreadable_lines(raw_df: DataFrame, network: Network) -> DataFrame:
    """Return each line with an unparseable date or time, with the reason and the number of times it was loaded."""
    line_keys = ["file_id", "line_no", "station_id", "date_text", "time_text", "reason"]
    return aggregate(unreadable_rows(raw_df, network), line_keys, "count(*) AS n_rows")


def count_by_range_status(
    raw_df: DataFrame, ranges: Mapping[str, Range] = PHYSICAL_RANGES
) -> DataFrame:
    """Count the raw values that are missing, below, above and within range, per station and measure."""

    def count_exprs(m: str) -> list[str]:
        low, high = map(double, ranges[m])
        below_expr = f"count_if({m} < {low})"
        above_expr = f"count_if({m} > {high})"
        return [
            f"count(*) - count({m}) AS n_missing",
            f"{below_expr} AS n_below",
            f"{above_expr} AS n_above",
            f"count({m}) - {below_expr} - {above_expr} AS n_good",
        ]

    return aggregate_per_measure(
        nullify_non_finite(raw_df.select("station_id", *ranges)),
        STATION_KEYS,
        ranges,
        count_exprs,
    )


def _build_hour_bitmasks(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Build a bitmask of the hours with a value per station, day and measure, or null if there are none.

    Bitwise OR acts as a set union, so distinct hours are counted without shuffling the hourly rows.
    """
    hour_bits_df = readings.selectExpr("*", "shiftleft(1, hour(ts)) AS hour_bit")
    return aggregate(
        hour_bits_df,
        STATION_DAY_KEYS,
        *(f"bit_or(if({m} IS NULL, NULL, hour_bit)) AS {m}" for m in measures),
    )


def data_capture(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count the hours and days with a value in each year, and compute the percentage of hours captured."""
    yearly_df = aggregate_per_measure(
        _build_hour_bitmasks(readings, measures),
        ["station_id", "year(date) AS year"],
        measures,
        lambda m: [
            f"coalesce(sum(bit_count({m})), 0) AS n_hours",
            f"count({m}) AS n_days",
        ],
    )
    return yearly_df.selectExpr(
        "*", f"{percentage('n_hours', clock.hours_in_year('year'))} AS capture_pct"
    )


def record_gaps(readings: DataFrame, measure: str) -> DataFrame:
    """Find runs of consecutive missing hours between a station's first and last value."""
    hours_expr = f"transform(filter(sequence(0, 23), h -> getbit({measure}, h) = 1), h -> unix_date(date) * 24L + h)"
    daily_df = _build_hour_bitmasks(readings, [measure]).filter(
        f"{measure} IS NOT NULL"
    )
    # Only this value depends on another day, so the window runs over daily rather than hourly rows.
    previous_hour_expr = (
        "lag(array_max(hours)) OVER (PARTITION BY station_id ORDER BY date)"
    )
    hour_pairs_df = (
        daily_df.selectExpr("station_id", "date", f"{hours_expr} AS hours")
        .selectExpr(
            "station_id",
            "hours",
            f"array_prepend(hours, {previous_hour_expr}) AS previous",
        )
        .selectExpr(
            "station_id", "inline(arrays_zip(previous, hours)) AS (previous, covered)"
        )
    )
    return hour_pairs_df.filter("covered - previous > 1").selectExpr(
        "station_id",
        f"{clock.epoch_hour_to_timestamp('previous + 1')} AS gap_start",
        f"{clock.epoch_hour_to_timestamp('covered - 1')} AS gap_end",
        "covered - previous - 1 AS n_hours",
    )


def find_duplicate_timestamps(raw_df: DataFrame, network: Network) -> DataFrame:
    """Find timestamps loaded more than once for a station, and flag those with conflicting values."""
    parsed_df = with_timestamp(nullify_non_finite(raw_df), network)
    keys = ["station_id", "ts"]
    # Distinct counts shuffle every row three times, so first find the few duplicate keys with a plain count.
    duplicate_keys_df = checkpoint(
        aggregate(parsed_df, keys, "count(*) AS n").filter("n > 1").select(*keys)
    )
    counts_df = aggregate(
        lookup_join(parsed_df, duplicate_keys_df, keys, "left_semi"),
        keys,
        "count(*) AS n_rows",
        "count(DISTINCT file_id) AS n_files",
        f"count(DISTINCT struct({', '.join(network.names)})) AS n_versions",
    )
    return counts_df.selectExpr("*", "n_versions > 1 AS conflicting")


def stuck_sensor_runs(
    readings: DataFrame, measures: Sequence[str], min_readings: int = 6
) -> DataFrame:
    """Find runs of identical values, one hour apart, per station and file. Requires a ``file_id`` column."""
    deduplicated_df = aggregate(
        readings,
        ["station_id", "file_id", "ts"],
        *(f"max({m}) AS {m}" for m in measures),
    )
    window = "OVER (PARTITION BY station_id, file_id ORDER BY ts)"

    def matches_adjacent_expr(m: str, window_func: str, sign: str) -> str:
        condition = f"{window_func}({m}) {window} = {m} AND {window_func}(ts) {window} = ts {sign} INTERVAL 1 HOUR"
        return f"coalesce({condition}, false)"

    flagged_df = deduplicated_df.selectExpr(
        "*",
        *(f"{matches_adjacent_expr(m, 'lag', '-')} AS {m}_continues" for m in measures),
        *(f"{matches_adjacent_expr(m, 'lead', '+')} AS {m}_goes_on" for m in measures),
    )
    long_df = stack_measures(
        flagged_df,
        ["station_id", "file_id", "ts"],
        measures,
        lambda m: [
            f"{m} AS value",
            f"{m}_continues AS continues",
            f"{m}_goes_on AS goes_on",
        ],
    )
    # Keep only the first and last reading of each run. They alternate, so lead() pairs each start with its end.
    boundaries_df = long_df.filter("continues != goes_on").selectExpr(
        "*",
        "lead(ts) OVER (PARTITION BY station_id, file_id, measure ORDER BY ts) AS end_ts",
    )
    runs_df = boundaries_df.filter("goes_on").selectExpr(
        "station_id",
        "file_id",
        "measure",
        "ts AS start_ts",
        "end_ts",
        "bigint(end_ts - ts) DIV 3600 + 1 AS n_readings",
        "value",
    )
    return runs_df.filter(f"n_readings >= {int(min_readings)}")
