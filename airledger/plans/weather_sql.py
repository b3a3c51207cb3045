"""DuckDB queries for the climate tables, wind roses and calm percentages."""

from airledger.plans.inputs_sql import (
    IS_BINNED,
    DUST,
    NSW_CTES,
    QLD_CTE,
    SECTOR_EXPR,
    SPEED_BIN_EXPR,
    format_per_measure,
    round_sql,
    unpivot_sql,
)

_MONTH_COLUMNS = "jan, feb, mar, apr, may, jun, jul, aug, sep, oct, nov, dec, annual"
_CALM_PCT_EXPR = "100e0 * count(*) FILTER (wind_speed = 0) / count(*)"


def climate_table_sql(table: str) -> str:
    """Build a subquery for the long-format 2019-2023 climate table from readings with calendar columns."""
    return f"""(
WITH kept AS (FROM {table} WHERE year BETWEEN 2019 AND 2023),
days AS (SELECT station_id, month, max(air_temp) AS max_temp, min(air_temp) AS min_temp
         FROM kept GROUP BY station_id, month, date),
temperatures AS (SELECT station_id, measure AS statistic, month, avg(value) AS figure
                 FROM {unpivot_sql("days", "max_temp, min_temp", keep_nulls=True)} GROUP BY ALL),
totals AS (SELECT station_id, coalesce(month, 0) AS month, coalesce(sum(rain), 0) AS total
           FROM kept GROUP BY station_id, year, ROLLUP (month)),
figures AS (
    SELECT station_id, statistic, month, {round_sql("figure")} AS value
    FROM (FROM temperatures
          UNION ALL SELECT station_id, statistic, 0, avg(figure) FROM temperatures GROUP BY 1, 2
          UNION ALL SELECT station_id, 'rain', month, avg(total) FROM totals GROUP BY 1, 3))
SELECT station_id, statistic, month,
       CASE month WHEN 0 THEN 'annual' ELSE strftime(make_date(2000, greatest(month, 1), 1), '%b') END AS label,
       value,
       CASE WHEN month = 0 THEN NULL WHEN value = highest THEN 'max' WHEN value = lowest THEN 'min' END AS extreme
FROM figures
JOIN (SELECT station_id, statistic, max(value) AS highest, min(value) AS lowest
      FROM figures WHERE month > 0 GROUP BY ALL) USING (station_id, statistic))"""


def climate_by_month_sql(table: str, value_expr: str = "value") -> str:
    """Build a query that pivots `climate_table_sql` to one column per month, with values from ``value_expr``."""
    column_template = f"max({value_expr}) FILTER (lower(label) = '{{m}}') AS \"{{m}}\""
    return f"""SELECT station_id, statistic, {format_per_measure(_MONTH_COLUMNS, column_template)},
       coalesce(string_agg(label, ',' ORDER BY month) FILTER (extreme = 'max'), '') AS max_months,
       coalesce(string_agg(label, ',' ORDER BY month) FILTER (extreme = 'min'), '') AS min_months
FROM {climate_table_sql(table)} GROUP BY 1, 2"""


def wind_rose_sql(table: str, group_cols: str) -> str:
    """Build a subquery that counts readings per group, sector and speed bin, omitting empty bins."""
    return f"""(SELECT {group_cols}, {SECTOR_EXPR} AS sector, {SPEED_BIN_EXPR} AS speed_bin, count(*) AS n
    FROM {table} WHERE {IS_BINNED} GROUP BY ALL)"""


def rose_with_calms_sql(table: str, group_cols: str) -> str:
    """Build a subquery that joins each group's wind rose to its calm percentage."""
    return f"""(FROM {wind_rose_sql(table, group_cols)}
    JOIN (SELECT {group_cols}, {_CALM_PCT_EXPR} AS calm_pct FROM {table} GROUP BY ALL) USING ({group_cols}))"""


CLIMATE_TABLE = f"WITH {NSW_CTES} FROM {climate_table_sql('nsw')}"

PIVOT_MONTHS = f"WITH {NSW_CTES} " + climate_by_month_sql(
    "nsw", "printf('%.2f', value)"
)

CLIMATE_ANOMALIES = f"""WITH {NSW_CTES},
days AS (SELECT station_id, year, month, max(air_temp) AS high, sum(rain) AS rain FROM nsw GROUP BY 1, 2, 3, date),
months AS (SELECT station_id, year, month, avg(high) AS high, coalesce(sum(rain), 0) AS total
           FROM days GROUP BY ALL)
SELECT station_id, year, month, {round_sql("high")} AS max_temp, {round_sql("total")} AS rain,
       {round_sql("high - normal_high")} AS temp_anomaly, {round_sql("total - normal_total")} AS rain_anomaly
FROM months
LEFT JOIN (SELECT station_id, month, avg(high) AS normal_high FROM days
           WHERE year BETWEEN 2019 AND 2023 GROUP BY ALL) USING (station_id, month)
LEFT JOIN (SELECT station_id, month, avg(total) AS normal_total FROM months
           WHERE year BETWEEN 2019 AND 2023 GROUP BY ALL) USING (station_id, month)"""

EXCEEDANCE_DAY_WEATHER = f"""WITH {NSW_CTES}
FROM (SELECT station_id, date, avg(pm10) AS pm10_mean, avg(wind_speed_kmh) AS speed_kmh,
             max(air_temp) AS max_temp, round(sum(rain), 8) + 0 AS rain_total
      FROM nsw GROUP BY ALL HAVING pm10_mean > 50 + 1e-9)
LEFT JOIN (SELECT station_id, date, first(sector ORDER BY n DESC, sector) AS main_sector
           FROM (SELECT station_id, date, {SECTOR_EXPR} AS sector, count(*) AS n
                 FROM nsw WHERE wind_dir IS NOT NULL AND wind_speed > 0 GROUP BY ALL)
           GROUP BY ALL) USING (station_id, date)"""

WIND_ROSE = f"""WITH {QLD_CTE}, {NSW_CTES},
winds AS (SELECT 'qld' AS network, station_id, wind_dir, wind_speed FROM qld
          UNION ALL SELECT 'nsw', station_id, wind_dir, wind_speed FROM nsw)
SELECT *, 100e0 * n / sum(n) OVER (PARTITION BY network, station_id) AS pct
FROM {wind_rose_sql("winds", "network, station_id")}"""

WIND_ROSE_MONTH_HOUR = (
    f"WITH {NSW_CTES} FROM {wind_rose_sql('nsw', 'station_id, month, hour')}"
)

WIND_ROSE_HOUR = (
    f"WITH {NSW_CTES} FROM {rose_with_calms_sql('nsw', 'station_id, hour')}"
)

WIND_ROSE_SEASON = (
    f"WITH {NSW_CTES} FROM {rose_with_calms_sql('nsw', 'station_id, season')}"
)

CALM_PERCENTAGE = f"""WITH {NSW_CTES}
SELECT station_id, slice, count(*) AS n_rows, count(*) FILTER (wind_speed = 0) AS n_calm, {_CALM_PCT_EXPR} AS calm_pct
FROM (SELECT *, unnest(['all', strftime(ts, '%H'), season]) AS slice FROM nsw) GROUP BY 1, 2"""

POLLUTION_ROSE = f"""WITH {QLD_CTE}
SELECT station_id, measure, CASE WHEN wind_speed = 0 THEN -1 ELSE {SECTOR_EXPR} END AS sector,
       count(*) AS n, avg(value) AS mean_value, max(value) AS max_value
FROM {unpivot_sql("qld", DUST)}
WHERE wind_speed = 0 OR wind_speed > 0 AND wind_dir IS NOT NULL GROUP BY ALL"""
