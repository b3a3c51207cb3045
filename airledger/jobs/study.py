"""Build a full station study from stored readings: statistics, exceedances, wind and climate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airledger.functions import clock
from airledger.functions.literals import double
from airledger.functions.numbers import exceeds_limit
from airledger.networks import Network
from airledger.operators import climate, criteria, summary, wind
from airledger.operators.grouping import stack_measures
from airledger.session import checkpoint, run_concurrently
from airledger.sources.store import save_table


def pollutant_study(
    readings: DataFrame, network: Network, measures: Sequence[str], output: str
) -> DataFrame:
    """Write and return ``statistics``: rounded statistics and limit exceedances per station, year and measure.

    ``statistics_by_year`` pivots the years into columns, and ``readings_above`` and ``days_above`` list the
    1-hour and 24-hour exceedances. The columns of ``readings`` must use the raw measure names.
    """
    hourly_limits, daily_limits = (
        {m: network.criteria(period).get(m) for m in measures}
        for period in ("1hr", "24hr")
    )
    values = stack_measures(
        readings,
        ["station_id", "ts"],
        measures,
        lambda m: [f"{m} AS value", f"{double(hourly_limits[m])} AS criterion"],
    )

    def write_statistics() -> DataFrame:
        stats = summary.reported(summary.yearly_statistics(readings, measures))
        with_breaches = stats.join(
            criteria.breaches(readings, network, measures),
            [*summary.YEAR_KEYS, "measure"],
            "left",
        )
        stored = save_table(with_breaches, f"{output}/statistics")
        years = sorted(row.year for row in stored.select("year").distinct().collect())
        save_table(
            summary.transpose_summary(stored, years), f"{output}/statistics_by_year"
        )
        return stored

    statistics, _, _ = run_concurrently(
        readings.sparkSession,
        write_statistics,
        lambda: save_table(
            values.filter(exceeds_limit("value", "criterion")),
            f"{output}/readings_above",
        ),
        lambda: save_table(
            criteria.daily_exceedances(readings, daily_limits), f"{output}/days_above"
        ),
    )
    return statistics


def weather_study(readings: DataFrame, output: str, seasons: str = "legacy") -> None:
    """Write the ``climate`` tables, plus ``roses`` and ``calms`` for the full period, each hour and each season."""
    slices = [wind.WHOLE_RECORD, wind.HOUR_OF_DAY, clock.season("month(ts)", seasons)]
    cell_counts = checkpoint(
        wind.count_wind_cells(wind.with_slices(readings, slices), ["slice"])
    )
    run_concurrently(
        readings.sparkSession,
        lambda: save_table(
            wind.rose_with_calms(cell_counts, ["slice"]), f"{output}/roses"
        ),
        lambda: save_table(
            wind.calm_percentage_from_cells(cell_counts, ["slice"]), f"{output}/calms"
        ),
        lambda: save_table(
            climate.pivot_months(climate.climate_table(readings, years=None)),
            f"{output}/climate",
        ),
    )
