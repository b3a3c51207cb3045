"""Incremental batch loads whose cost scales with the size of the batch rather than the table.

Every step is idempotent: it can be interrupted or retried without losing or duplicating rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from airledger.functions.literals import text
from airledger.functions.numbers import round_report
from airledger.jobs.wrangle import standardize_readings
from airledger.networks import Network
from airledger.operators.filters import filter_years
from airledger.operators.grouping import STATION_DAY_KEYS, aggregate
from airledger.operators.joins import MAX_BROADCAST_ROWS, is_broadcast_enabled
from airledger.operators.normalize import (
    PROVENANCE_COLUMNS,
    with_calendar_parts,
    nullify_non_finite,
    to_readings,
    unreadable_rows,
)
from airledger.operators.percentiles import bounded_distribution
from airledger.operators.summary import P90, YEAR_KEYS
from airledger.session import run_concurrently
from airledger.sources.folders import Folder
from airledger.sources.store import KeyedTable, Table, latest_per_key


@dataclass(frozen=True)
class Batch:
    """Raw lines ingested together. The source is append-only, so the line count shows whether a batch has changed."""

    name: str
    lines: DataFrame
    n_lines: int

    @property
    def edition(self) -> str:
        """The batch version, made up of its name and current line count."""
        return f"{self.name}-{self.n_lines}"


def split_by_arrival(
    raw: DataFrame, batch_expr: str = "year(loaded_at)"
) -> list[Batch]:
    """Split raw lines into batches by a coarse load-time expression, oldest first. Empty input gives one empty batch."""
    batch_stats = aggregate(
        raw,
        [f"string({batch_expr})"],
        "count(*)",
        "min(file_id)",
        "max(file_id)",
        "min(loaded_at) AS start",
    )
    # Filters on timestamp_ntz aren't pushed down to Parquet, so also filter on the batch's file_id range.
    batches = [
        Batch(
            name,
            raw.filter(
                f"file_id BETWEEN {min_id} AND {max_id} AND string({batch_expr}) = {text(name)}"
            ),
            n_lines,
        )
        for name, n_lines, min_id, max_id, _ in sorted(
            batch_stats.collect(), key=lambda row: row.start
        )
    ]
    return batches or [Batch("empty", raw, 0)]


class BatchCommitLog:
    """Log of the batch versions a load has committed, stored as ``finished_batches`` next to its tables."""

    def __init__(self, spark: SparkSession, output: str):
        self.folder = Folder(spark, f"{output}/finished_batches")

    def finished(self) -> set[str]:
        """Return all committed batch versions."""
        return set(self.folder.glob("*"))

    def once(self, batch: Batch, load: Callable[[], object]) -> bool:
        """Load and commit a batch unless this version is already committed. Return whether it was loaded."""
        if self.folder.holds(batch.edition):
            return False
        load()
        self.folder.create(batch.edition, "")
        return True


class AppendLoader:
    """Append each batch to an hourly table exactly once."""

    def __init__(self, spark: SparkSession, network: Network, output: str):
        self.network = network
        self.readings = Table(spark, f"{output}/readings", ["year"])
        self.quarantine = Table(spark, f"{output}/unreadable_rows")
        self.record = BatchCommitLog(spark, output)

    def offer(self, batch: Batch) -> bool:
        """Load a batch unless it is already committed, overwriting output from a partial run or an earlier version."""
        writes = (
            lambda: self.readings.put_batch(
                standardize_readings(batch.lines, self.network), batch.name
            ),
            lambda: self.quarantine.put_batch(
                unreadable_rows(batch.lines, self.network), batch.name
            ),
        )
        return self.record.once(
            batch, lambda: run_concurrently(batch.lines.sparkSession, *writes)
        )

    def holdings(self, measure: str = "pm10") -> DataFrame:
        """Return control totals per station and year, for reconciling the table with its sources."""
        return aggregate(
            self.readings.read(),
            YEAR_KEYS,
            "count(*) AS n_rows",
            "count(DISTINCT file_id) AS n_files",
            "min(ts) AS first_ts",
            "max(ts) AS last_ts",
            f"avg({measure}) AS {measure}_mean",
        )


class DeduplicatingLoader:
    """Maintain a deduplicated table of raw rows, each with the time it was first loaded."""

    # The year at the end of the date string, or 0. Duplicates share it even if their timestamp can't be parsed.
    _YEAR = (
        r"int(concat('0', regexp_extract(coalesce(date_text, ''), r'/([0-9]{4})\z')))"
    )

    def __init__(self, spark: SparkSession, output: str):
        self.table = Table(spark, f"{output}/lines", ["year"])
        self.record = BatchCommitLog(spark, output)

    def offer(self, batch: Batch) -> bool:
        """Run `merge` on a batch unless it is already committed."""
        return self.record.once(batch, lambda: self.merge(batch.lines))

    def merge(self, raw: DataFrame) -> None:
        """Insert rows that aren't already in the table. Batches must be merged in arrival order."""
        data_columns = raw.drop(*PROVENANCE_COLUMNS).columns
        new_rows = aggregate(
            nullify_non_finite(raw), data_columns, "min(loaded_at) AS first_loaded_at"
        )
        if self.table.exists():
            condition = " AND ".join(
                f"new.{name} <=> held.{name}" for name in data_columns
            )
            new_rows = new_rows.alias("new").join(
                self._possible_copies(raw).alias("held"), expr(condition), "left_anti"
            )
        self.table.append(new_rows.selectExpr("*", f"{self._YEAR} AS year"))

    def read(self) -> DataFrame:
        """Return the stored rows."""
        return self.table.read().drop("year")

    def _possible_copies(self, raw: DataFrame) -> DataFrame:
        """Return candidate duplicates: stored rows in the batch's years, limited to its stations if broadcastable."""
        batch_keys = raw.selectExpr("station_id", f"{self._YEAR} AS year").distinct()
        n_stations_by_year = dict(batch_keys.groupBy("year").count().collect())
        existing_rows = filter_years(self.table.read(), n_stations_by_year)
        if sum(
            n_stations_by_year.values()
        ) > MAX_BROADCAST_ROWS or not is_broadcast_enabled(raw.sparkSession):
            return existing_rows
        return existing_rows.join(broadcast(batch_keys), list(YEAR_KEYS), "left_semi")


class UpsertLoader:
    """Upsert one reading per station and timestamp, taking the entire row from the latest file and line."""

    _KEYS = ("station_id", "ts", "year")
    _VERSION = ("loaded_at", "file_id", "line_no")

    def __init__(
        self,
        spark: SparkSession,
        network: Network,
        measures: Sequence[str],
        output: str,
    ):
        self.network = network
        self.measures = measures
        self.table = KeyedTable(
            spark, f"{output}/current_readings", self._KEYS, ["year"], self._VERSION
        )
        self.record = BatchCommitLog(spark, output)

    def offer(self, batch: Batch) -> bool:
        """Run `apply` on a batch unless it is already committed."""
        return self.record.once(batch, lambda: self.apply(batch.lines))

    def apply(self, raw: DataFrame) -> None:
        """Upsert new and revised readings. An older batch never overwrites a newer value."""
        readings = to_readings(
            raw, self.network, self.measures, ["station_id", *self._VERSION]
        )
        self.table.upsert(
            latest_per_key(
                with_calendar_parts(readings, ["year"]), self._KEYS, self._VERSION
            )
        )

    def read(self) -> DataFrame:
        """Return the current readings with their provenance columns."""
        return self.table.read().select(
            "station_id", "ts", "file_id", "line_no", "loaded_at", *self.measures
        )


class DailySummary:
    """Incrementally maintain a measure's 24-hour summary, recomputing only the station-years a batch changes.

    Daily sums and counts are stored alongside it. They are additive across batches, so a refresh never rescans
    earlier hourly rows. Each row is also compared with the ``baseline`` batch: it reports that batch's maximum
    and a state of ``kept`` (baseline rows only), ``new`` (no baseline rows) or ``refreshed`` (a mix).
    """

    def __init__(
        self,
        spark: SparkSession,
        network: Network,
        measure: str,
        output: str,
        baseline: str = "early",
    ):
        self.network = network
        self.measure = measure
        self.in_baseline = f"batch = {text(baseline)}"
        self.days = Table(spark, f"{output}/daily_totals", ["year"])
        self.summary = KeyedTable(spark, f"{output}/summary", YEAR_KEYS, ["year"])
        self.record = BatchCommitLog(spark, f"{output}/summary")

    def refresh(self, batch: Batch) -> bool:
        """Update the summary from a batch unless this version is already committed."""
        return self.record.once(batch, lambda: self._take_in(batch))

    def read(self) -> DataFrame:
        """Return the summary with each row's state relative to the baseline."""
        state = "CASE n_baseline WHEN n_rows THEN 'kept' WHEN 0 THEN 'new' ELSE 'refreshed' END AS state"
        return self.summary.read().selectExpr("* EXCEPT (n_rows, n_baseline)", state)

    def _take_in(self, batch: Batch) -> None:
        m = self.measure
        readings = to_readings(batch.lines, self.network, [m])
        batch_totals = aggregate(
            readings,
            STATION_DAY_KEYS,
            f"sum({m}) AS total",
            f"count({m}) AS n",
            "count(*) AS n_rows",
        )
        self.days.put_batch(
            batch_totals.selectExpr(
                "*", "year(date) AS year", f"{text(batch.name)} AS batch"
            ),
            batch.name,
        )

        totals = self.days.read().selectExpr(
            "*", f"if({self.in_baseline}, n_rows, 0) AS n_baseline"
        )
        count_exprs = ("sum(n_rows) AS n_rows", "sum(n_baseline) AS n_baseline")
        if self.summary.exists():
            years = (
                totals.filter(f"batch = {text(batch.name)}")
                .select("year")
                .distinct()
                .collect()
            )
            totals, existing = (
                filter_years(df, [row.year for row in years])
                for df in (totals, self.summary.read())
            )
            # The source is append-only, so a station-year is unchanged if its row counts match the existing summary.
            row_counts = aggregate(totals, YEAR_KEYS, *count_exprs)
            totals = totals.join(
                row_counts.join(existing, row_counts.columns, "left_anti"),
                list(YEAR_KEYS),
                "left_semi",
            )
        daily_means = aggregate(
            totals,
            [*YEAR_KEYS, "date"],
            f"try_divide(sum(total), sum(n)) AS {m}",
            f"max(try_divide(total, n)) FILTER (WHERE {self.in_baseline}) AS previous",
            *count_exprs,
        )
        self.summary.upsert(
            bounded_distribution(
                daily_means,
                YEAR_KEYS,
                [m],
                P90,
                ["max(previous) AS previous", *count_exprs],
            ).selectExpr(
                *YEAR_KEYS,
                f"{round_report(f'{m}_max')} AS {m}",
                f"{round_report(f'{m}_percentile')} AS {m}_90",
                f"{round_report('previous')} AS previous_{m}",
                "n_rows",
                "n_baseline",
            )
        )
