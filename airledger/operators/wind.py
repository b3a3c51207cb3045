"""Wind roses and calm percentages from readings with ``wind_dir`` and ``wind_speed_kmh``.

A wind rose is a table of non-empty cells, each keyed by a direction ``sector`` and a ``speed_bin``. Time
slices are grouping keys, so the roses for all stations and slices are computed in a single pass.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from airledger.functions import clock, compass
from airledger.functions.literals import integers
from airledger.functions.numbers import percentage
from airledger.operators.grouping import aggregate, aggregate_per_measure

# Slice label expressions for `with_slices`: all readings, and the hour of day from '00' to '23'.
WHOLE_RECORD = "'all'"
HOUR_OF_DAY = "lpad(string(hour(ts)), 2, '0')"

_CALM_COUNT_EXPR = "count_if(wind_speed_kmh = 0) AS n_calm"
_IS_BINNED = "sector IS NOT NULL AND speed_bin IS NOT NULL"


def with_slices(readings: DataFrame, label_exprs: Iterable[str]) -> DataFrame:
    """Explode each reading into one row per matching slice. Each label expression is null outside its slice."""
    return readings.selectExpr(
        "*", f"explode(array({', '.join(label_exprs)})) AS slice"
    ).filter("slice IS NOT NULL")


def build_report_slices(
    months: Sequence[int], hours: Sequence[int], seasons: str = "legacy"
) -> list[str]:
    """Build slice expressions for ``hours`` in ``months`` (``Jan 09``) or all year (``annual 09``), and seasons."""
    hour_expr = f"if(array_contains({integers(hours)}, hour(ts)), {HOUR_OF_DAY}, NULL)"
    month_expr = f"if(array_contains({integers(months)}, month(ts)), {clock.month_label('month(ts)')}, NULL)"
    return [
        f"concat({month_expr}, ' ', {hour_expr})",
        f"concat('annual ', {hour_expr})",
        clock.season("month(ts)", seasons),
    ]


def _with_wind_bins(
    readings: DataFrame, edges: Sequence[float], sectors: int
) -> DataFrame:
    return readings.selectExpr(
        "*",
        f"{compass.sector('wind_dir', sectors)} AS sector",
        f"{compass.speed_bin('wind_speed_kmh', edges)} AS speed_bin",
    )


def _slice_total_expr(column: str, group_by: Sequence[str]) -> str:
    """Build a window expression that sums ``column`` over the few cells of one wind rose."""
    return f"sum({column}) OVER (PARTITION BY {', '.join(['station_id', *group_by])})"


def wind_rose(
    readings: DataFrame,
    group_by: Sequence[str] = (),
    edges: Sequence[float] = compass.SPEED_BIN_EDGES,
    sectors: int = compass.N_SECTORS,
) -> DataFrame:
    """Count rows as ``n`` per station, ``group_by`` columns, sector and speed bin.

    Calms fall in the lowest speed bin. Rows with a null direction or a null or negative speed are excluded.
    """
    binned = _with_wind_bins(readings, edges, sectors).filter(_IS_BINNED)
    return aggregate(
        binned, ["station_id", *group_by, "sector", "speed_bin"], "count(*) AS n"
    )


def with_percentages(rose: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Add ``pct``, each cell's count as a percentage of its wind rose's total."""
    return rose.selectExpr(
        "*", f"{percentage('n', _slice_total_expr('n', group_by))} AS pct"
    )


def count_wind_cells(
    readings: DataFrame,
    group_by: Sequence[str] = (),
    edges: Sequence[float] = compass.SPEED_BIN_EDGES,
    sectors: int = compass.N_SECTORS,
) -> DataFrame:
    """Count rows and calms per cell, keeping null bins so that both roses and calm percentages can be derived."""
    binned = _with_wind_bins(readings, edges, sectors)
    return aggregate(
        binned,
        ["station_id", *group_by, "sector", "speed_bin"],
        "count(*) AS n",
        _CALM_COUNT_EXPR,
    )


def rose_with_calms(cell_counts: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Build wind roses from `count_wind_cells` output, adding the slice's `calm_percentage` to each cell."""
    calm_pct = percentage(
        _slice_total_expr("n_calm", group_by), _slice_total_expr("n", group_by)
    )
    return cell_counts.selectExpr(
        "* EXCEPT (n_calm)", f"{calm_pct} AS calm_pct"
    ).filter(_IS_BINNED)


def calm_percentage_from_cells(
    cell_counts: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `calm_percentage` from `count_wind_cells` output."""
    return aggregate(
        cell_counts,
        ["station_id", *group_by],
        "sum(n) AS n_rows",
        "sum(n_calm) AS n_calm",
        f"{percentage('sum(n_calm)', 'sum(n)')} AS calm_pct",
    )


def calm_percentage(readings: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the percentage of rows with a wind speed of exactly 0. The denominator includes null speeds."""
    return calm_percentage_from_cells(
        readings.selectExpr("*", "1 AS n", "int(wind_speed_kmh <=> 0) AS n_calm"),
        group_by,
    )


def pollution_rose(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each pollutant's count, mean and maximum by the sector the wind blew from; calms are sector -1."""
    sector_expr = f"CASE sign(wind_speed_kmh) WHEN 0 THEN -1 WHEN 1 THEN {compass.sector('wind_dir')} END AS sector"
    sector_stats = aggregate_per_measure(
        readings.selectExpr("*", sector_expr).filter("sector IS NOT NULL"),
        ["station_id", "sector"],
        measures,
        lambda m: [
            f"count({m}) AS n",
            f"avg({m}) AS mean_value",
            f"max({m}) AS max_value",
        ],
    )
    return sector_stats.filter("n > 0").selectExpr(
        "station_id", "measure", "sector", "n", "mean_value", "max_value"
    )
