"""DuckDB reference SQL for the extract queries."""

from airledger.plans.inputs_sql import (
    NSW_CTES,
    NSW_MEASURES,
    POLLUTANTS,
    QLD_CTE,
    QLD_MEASURES,
    format_per_measure,
)

UNION_EXTRACTS = f"""
SELECT * REPLACE ({format_per_measure(f"{QLD_MEASURES}, rain", "CASE WHEN isfinite({m}) THEN {m} END AS {m}")})
FROM (SELECT 'qld' AS network, * FROM qld_hourly UNION ALL BY NAME SELECT 'nsw' AS network, * FROM nsw_hourly)"""

DROP_DUPLICATE_ROWS = f"WITH {NSW_CTES} SELECT DISTINCT station_id, date_text, time_text, {NSW_MEASURES} FROM nsw_lines"

SELECT_GROUPS = f"WITH {QLD_CTE} SELECT station_id, ts, {POLLUTANTS} FROM qld"

FILTER_YEARS = f"WITH {NSW_CTES} SELECT station_id, ts, air_temp, rain FROM nsw WHERE year BETWEEN 2019 AND 2023"

_WINDS = f"WITH {NSW_CTES} SELECT station_id, ts, wind_dir, wind_speed_kmh FROM nsw"

FILTER_MONTH_HOUR = f"{_WINDS} WHERE month = 1 AND hour = 9"

FILTER_HOUR = f"{_WINDS} WHERE hour = 15"

FILTER_SEASON = f"{_WINDS} WHERE month IN (3, 4, 5)"
