"""Normalize raw station lines into readings: parsed timestamps, standard names, reporting units, null for missing.

A *raw* table has ``station_id``, the unparsed ``date_text`` and ``time_text``, and measures in their
source units. A table of *readings* has ``station_id``, ``ts`` and converted measures.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from airledger.functions import clock
from airledger.functions.literals import double
from airledger.functions.numbers import finite_or_null, is_finite
from airledger.networks import Network
from airledger.operators.grouping import (
    with_column_no_pushdown,
    deduplicate_rows,
    stack_measures,
    union_extracts,
)

# Maps the date and time headers in source files to their raw column names.
CLOCK_HEADERS = {"Date": "date_text", "Time": "time_text"}

# Lineage metadata columns, as opposed to data that the station logged.
PROVENANCE_COLUMNS = ("file_id", "line_no", "loaded_at", "file_path", "row_no", "url")


def rename_headers(source_df: DataFrame, network: Network) -> DataFrame:
    """Rename source headers to raw column names, leaving unknown columns unchanged."""
    names = []
    for header in source_df.columns:
        measure = network.measure_for(header)
        names.append(measure.name if measure else CLOCK_HEADERS.get(header, header))
    collisions = sorted({name for name in names if names.count(name) > 1})
    if collisions:
        raise ValueError(f"several headers stand for {', '.join(collisions)}")
    return source_df.toDF(*names)


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise ValueError(
            f"the input lacks the required columns {', '.join(missing_cols)}"
        )


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the names of the measure columns, identified by their floating-point type."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]


def select_groups(
    readings: DataFrame, network: Network, groups: Sequence[str] | None
) -> DataFrame:
    """Drop measures outside the given quantity groups. Keep all columns if no groups are given."""
    if not groups:
        return readings
    measures = get_measure_columns(readings)
    selected_cols = (network.measure(name).column for name in network.in_groups(groups))
    non_measure_cols = (name for name in readings.columns if name not in measures)
    return readings.select(
        *non_measure_cols, *(name for name in selected_cols if name in measures)
    )


def nullify_non_finite(raw_df: DataFrame) -> DataFrame:
    """Replace NaN and infinite measure values with null, so that all missing values compare equal."""
    measures = get_measure_columns(raw_df)
    return raw_df.selectExpr(
        *(
            (
                f"{finite_or_null(f'`{name}`')} AS `{name}`"
                if name in measures
                else f"`{name}`"
            )
            for name in raw_df.columns
        )
    )


def drop_duplicate_rows(raw_df: DataFrame) -> DataFrame:
    """Drop the provenance columns and deduplicate on the rest, regardless of source file."""
    return deduplicate_rows(nullify_non_finite(raw_df.drop(*PROVENANCE_COLUMNS)))


def union_extracts_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union overlapping raw tables by column name and deduplicate the result."""
    return drop_duplicate_rows(union_extracts(dfs))


def _timestamp_expr(raw_df: DataFrame, network: Network) -> str:
    require_columns(raw_df, CLOCK_HEADERS.values())
    parse = clock.parse_hour_ending if network.hour_ending else clock.parse_timestamp
    return parse("date_text", "time_text")


def with_timestamp(raw_df: DataFrame, network: Network) -> DataFrame:
    """Parse the date and time into ``ts`` using the network's time convention, dropping unparseable rows."""
    return with_column_no_pushdown(
        raw_df, "ts", _timestamp_expr(raw_df, network)
    ).filter("ts IS NOT NULL")


def convert_units(
    raw_df: DataFrame, network: Network, measures: Iterable[str], keep: Iterable[str]
) -> DataFrame:
    """Select the ``keep`` columns and convert ``measures`` to reporting units. Missing values or columns are null."""
    existing_cols = set(raw_df.columns)

    def conversion_expr(name: str) -> str:
        measure = network.measure(name)
        value_expr = (
            finite_or_null(f"try_cast({name} AS double)")
            if name in existing_cols
            else double(None)
        )
        scaled_expr = (
            value_expr
            if measure.factor == 1
            else f"{value_expr} * {double(measure.factor)}"
        )
        return f"{scaled_expr} AS {measure.column}"

    return raw_df.selectExpr(*keep, *map(conversion_expr, measures))


def to_readings(
    raw_df: DataFrame,
    network: Network,
    measures: Sequence[str] | None = None,
    keep: Sequence[str] = ("station_id",),
    drop_empty_rows: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns, ``ts`` and the converted measures for rows with a parseable timestamp.

    ``measures`` are raw names and default to all. ``drop_empty_rows`` drops rows where all of them are missing;
    this filter runs in the scan, before timestamp parsing and deduplication. Duplicates share a timestamp, so
    Spark also pushes any later filter on ``ts`` below the deduplication shuffle.
    """
    measures = network.names if measures is None else measures
    if drop_empty_rows:
        raw_df = raw_df.filter(
            " OR ".join(is_finite(name) for name in measures if name in raw_df.columns)
            or "false"
        )
    parsed_df = with_timestamp(raw_df, network)
    if network.drop_copies:
        parsed_df = drop_duplicate_rows(parsed_df)
    return convert_units(parsed_df, network, measures, keep=[*keep, "ts"])


def rescale_readings(
    stored_df: DataFrame,
    stored_network: Network,
    network: Network,
    measures: Sequence[str] | None = None,
    keep: Sequence[str] = ("station_id",),
    drop_empty_rows: bool = False,
) -> DataFrame:
    """Rescale already converted readings to the factors of ``network``, matching the output of `to_readings`."""
    measures = network.names if measures is None else measures
    measure_pairs = [
        (stored_network.measure(name), network.measure(name)) for name in measures
    ]
    require_columns(stored_df, [*keep, *(old.column for old, _ in measure_pairs)])
    if drop_empty_rows:
        stored_df = stored_df.filter(
            " OR ".join(f"{old.column} IS NOT NULL" for old, _ in measure_pairs)
            or "false"
        )
    rescaled_exprs = (
        f"{old.column} * {double(new.factor / old.factor)} AS {new.column}"
        for old, new in measure_pairs
    )
    return stored_df.selectExpr(*keep, "ts", *rescaled_exprs)


def unpivot_measures(readings: DataFrame) -> DataFrame:
    """Unpivot readings into ``measure`` and ``value`` columns, with one row per non-null value."""
    measures = get_measure_columns(readings)
    non_measure_cols = [name for name in readings.columns if name not in measures]
    return stack_measures(readings, non_measure_cols, measures).filter(
        "value IS NOT NULL"
    )


def unreadable_rows(raw_df: DataFrame, network: Network) -> DataFrame:
    """Return the raw rows that `to_readings` rejects for an unparseable timestamp, with a ``reason`` added."""
    rejected_df = raw_df.filter(f"{_timestamp_expr(raw_df, network)} IS NULL")
    return rejected_df.selectExpr(
        "*", f"{clock.parse_failure_reason('date_text', 'time_text')} AS reason"
    )


def with_calendar_parts(
    readings: DataFrame,
    parts: Sequence[str] = ("year", "month", "day", "hour"),
    season_scheme: str = "legacy",
) -> DataFrame:
    """Add any of year, month, day, hour and season right after ``ts``, replacing columns with those names."""
    part_exprs = {part: f"{part}(ts)" for part in ("year", "month", "day", "hour")}
    part_exprs["season"] = clock.season("month(ts)", season_scheme)
    columns = [name for name in readings.columns if name not in parts]
    insert_at = columns.index("ts") + 1
    return readings.selectExpr(
        *columns[:insert_at],
        *(f"{part_exprs[part]} AS {part}" for part in parts),
        *columns[insert_at:],
    )
