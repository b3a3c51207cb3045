"""Streaming queries that maintain summary tables.

Each takes a stream of readings, produced by the same `to_readings` as in batch, and most aggregate it with the
batch operator. Spark's state store holds the running aggregates and each micro-batch upserts only changed rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airledger.functions.numbers import round_float_noise, round_report
from airledger.operators import climate, criteria, summary, wind
from airledger.operators.filters import filter_years
from airledger.operators.grouping import (
    STATION_KEYS,
    STATION_YEAR_KEYS,
    aggregate,
    aggregate_per_measure,
)
from airledger.session import checkpoint
from airledger.sources.store import KeyedTable
from airledger.streaming.live import LiveTable, upsert_stream

_STATION_DAY_KEYS = ["station_id", "date"]


def _year_partitioned_table(
    spark: SparkSession, path: str, keys: Sequence[str], deleted: str | None = None
) -> KeyedTable:
    """Return a table partitioned by year, so that upserts read and rewrite only the affected partitions."""
    return KeyedTable(spark, path, [*keys, "year"], ["year"], deleted=deleted)


def _with_year(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "year(date) AS year")


def daily_means(
    readings: DataFrame,
    measures: Sequence[str],
    output_dir: str,
    every: str | None = None,
) -> LiveTable:
    """Publish a day to ``daily_means`` once its station reports a later day, and update it for late-arriving rows.

    Stations deliver with different delays, so a global watermark cannot determine when a day is complete. Each
    station's latest day is staged in ``open_days`` instead.
    """
    spark = readings.sparkSession
    published = _year_partitioned_table(
        spark, f"{output_dir}/daily_means", _STATION_DAY_KEYS
    )
    open_days = KeyedTable(spark, f"{output_dir}/open_days", STATION_KEYS)

    def upsert_batch(changes: DataFrame) -> None:
        if open_days.exists():
            changes = checkpoint(changes)
            pending = (
                open_days.read()
                .join(changes, "station_id", "left_semi")
                .join(changes, _STATION_DAY_KEYS, "left_anti")
            )
            changes = changes.unionByName(pending)
        days = checkpoint(
            changes.selectExpr(
                "*", "date < max(date) OVER (PARTITION BY station_id) AS is_over"
            )
        )
        # Publish a day before replacing it in open_days, so a failure between the two writes loses no data.
        published.upsert(_with_year(days.filter("is_over").drop("is_over")))
        open_days.upsert(days.filter("NOT is_over").drop("is_over"))

    return upsert_stream(
        summary.daily_mean(readings, measures), published, every, upsert_batch
    )


def exceedance_register(
    readings: DataFrame,
    limits: criteria.Criteria,
    output_dir: str,
    every: str | None = None,
) -> LiveTable:
    """Maintain the ``register`` of days exceeding a limit, retracting those that late rows bring back within it."""
    keys = ["station_id", "measure", "date"]
    register = _year_partitioned_table(
        readings.sparkSession, f"{output_dir}/register", keys, deleted="withdrawn"
    )

    def upsert_batch(changes: DataFrame) -> None:
        # Most days never exceed a limit, so write a tombstone only for days already in the register.
        changes = _with_year(changes)
        if register.exists():
            changes = checkpoint(changes)
            existing = filter_years(
                register.read(),
                [row.year for row in changes.select("year").distinct().collect()],
            )
            joined = changes.join(
                existing.selectExpr(*keys, "true AS listed"), keys, "left"
            )
            register.upsert(joined.filter("NOT withdrawn OR listed").drop("listed"))
        else:
            register.upsert(changes.filter("NOT withdrawn"))

    days = criteria.daily_levels(readings, limits).selectExpr(
        "* EXCEPT (exceeds)", "NOT exceeds AS withdrawn"
    )
    return upsert_stream(days, register, every, upsert_batch)


def annual_summary(
    readings: DataFrame,
    measures: Sequence[str],
    output_dir: str,
    every: str | None = None,
) -> LiveTable:
    """Maintain ``annual_summary``: the running count, mean and maximum per station, year and measure."""
    annual_stats = aggregate_per_measure(
        readings,
        STATION_YEAR_KEYS,
        measures,
        lambda m: [
            f"count({m}) AS n_values",
            f"{round_report(f'avg({m})')} AS annual_mean",
            f"{round_report(f'max({m})')} AS hourly_max",
        ],
    )
    table = _year_partitioned_table(
        readings.sparkSession, f"{output_dir}/annual_summary", ["station_id", "measure"]
    )
    return upsert_stream(annual_stats.filter("n_values > 0"), table, every)


def wind_roses(
    readings: DataFrame,
    group_cols: Sequence[str],
    output_dir: str,
    every: str | None = None,
) -> LiveTable:
    """Maintain ``wind_roses``, grouped by station and ``group_cols``."""
    table = KeyedTable(
        readings.sparkSession,
        f"{output_dir}/wind_roses",
        ["station_id", *group_cols, "sector", "speed_bin"],
    )
    return upsert_stream(wind.wind_rose(readings, group_cols), table, every)


def daily_weather(
    readings: DataFrame, output_dir: str, every: str | None = None
) -> LiveTable:
    """Maintain ``daily_weather``, the temperature extremes and rain totals that feed the climate tables."""
    days = climate.daily_weather(readings).selectExpr(
        "* EXCEPT (rain_total)", f"{round_float_noise('rain_total')} AS rain_total"
    )
    table = _year_partitioned_table(
        readings.sparkSession, f"{output_dir}/daily_weather", _STATION_DAY_KEYS
    )
    return upsert_stream(
        days, table, every, lambda changes: table.upsert(_with_year(changes))
    )


def station_status(
    readings: DataFrame,
    measures: Sequence[str],
    output_dir: str,
    every: str | None = None,
) -> LiveTable:
    """Maintain ``station_status``: each station's row count, last load time and latest reading.

    Readings must have ``loaded_at``, ``file_id`` and ``line_no``, which break ties between equal timestamps.
    """
    status = aggregate(
        readings,
        STATION_KEYS,
        "count(*) AS n_rows",
        "max(loaded_at) AS last_loaded_at",
        f"max(struct(ts, loaded_at, file_id, line_no, {', '.join(measures)})) AS latest",
    ).selectExpr(
        "* EXCEPT (latest)",
        "latest.ts AS latest_ts",
        *(f"latest.{m}" for m in measures),
    )
    return upsert_stream(
        status,
        KeyedTable(readings.sparkSession, f"{output_dir}/station_status", STATION_KEYS),
        every,
    )
