"""DuckDB queries for the data quality audits."""

from airledger.plans.inputs_sql import (
    DATE_EXPR,
    DUST,
    NSW_CTES,
    NSW_MEASURES,
    NSW_TS_EXPR,
    QLD_CTE,
    QLD_TS_EXPR,
    unpivot_sql,
)

_RANGE_CHECKED_MEASURES = "wind_dir, humidity, wind_speed, no2, pm10, pm2_5"

VALIDATE_TIMESTAMPS = f"""
SELECT network, file_id, line_no, station_id, date_text, time_text,
       CASE WHEN date_text IS NULL OR date_text = '' THEN 'missing_date'
            WHEN time_text IS NULL OR time_text = '' THEN 'missing_time'
            WHEN {DATE_EXPR} IS NULL THEN 'bad_date' ELSE 'bad_time' END AS reason,
       count(*) AS n_rows
FROM (SELECT 'qld' AS network, * FROM qld_hourly WHERE {QLD_TS_EXPR} IS NULL
      UNION ALL BY NAME SELECT 'nsw' AS network, * FROM nsw_hourly WHERE {NSW_TS_EXPR} IS NULL)
GROUP BY ALL"""

VALIDATE_RANGES = f"""WITH lines AS (
    SELECT 'qld' AS network, station_id, {_RANGE_CHECKED_MEASURES} FROM qld_hourly
    UNION ALL SELECT 'nsw', station_id, {_RANGE_CHECKED_MEASURES} FROM nsw_hourly)
SELECT network, station_id, measure,
       count(*) FILTER (state = 'missing') AS n_missing, count(*) FILTER (state = 'below') AS n_below,
       count(*) FILTER (state = 'above') AS n_above, count(*) FILTER (state = 'good') AS n_good
FROM (SELECT *, CASE WHEN value IS NULL OR NOT isfinite(value) THEN 'missing' WHEN value < 0 THEN 'below'
                     WHEN measure = 'wind_dir' AND value > 360 OR measure = 'humidity' AND value > 100 THEN 'above'
                     ELSE 'good' END AS state
      FROM {unpivot_sql("lines", _RANGE_CHECKED_MEASURES, keep_nulls=True)})
GROUP BY ALL"""

DATA_CAPTURE = f"""WITH {QLD_CTE}
SELECT *, 100e0 * n_hours / date_diff('hour', make_date(year, 1, 1), make_date(year + 1, 1, 1)) AS capture_pct
FROM (SELECT station_id, year, measure,
             count(DISTINCT (date, hour)) FILTER (value IS NOT NULL) AS n_hours,
             count(DISTINCT date) FILTER (value IS NOT NULL) AS n_days
      FROM {unpivot_sql("qld", DUST, keep_nulls=True)} GROUP BY ALL)"""

RECORD_GAPS = f"""WITH {QLD_CTE},
hours AS (SELECT DISTINCT station_id, date + to_hours(hour) AS covered FROM qld WHERE pm10 IS NOT NULL)
SELECT station_id, covered + INTERVAL 1 HOUR AS gap_start, upcoming - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', covered, upcoming) - 1 AS n_hours
FROM (SELECT *, lead(covered) OVER (PARTITION BY station_id ORDER BY covered) AS upcoming FROM hours)
WHERE n_hours > 0"""

REPEATED_TIME_AUDIT = f"""WITH {NSW_CTES}
SELECT station_id, ts, count(*) AS n_rows, count(DISTINCT file_id) AS n_files,
       count(DISTINCT [{NSW_MEASURES}]) AS n_versions, n_versions > 1 AS conflicting
FROM nsw_lines WHERE ts IS NOT NULL GROUP BY 1, 2 HAVING n_rows > 1"""

STUCK_SENSOR_RUNS = f"""WITH {QLD_CTE},
points AS (SELECT station_id, file_id, measure, ts, max(value) AS value
           FROM {unpivot_sql("qld", "pm10, pm2_5, air_temp")} GROUP BY ALL),
flagged AS (
    SELECT *, CASE WHEN lag(value) OVER series = value AND lag(ts) OVER series + INTERVAL 1 HOUR = ts
                   THEN 0 ELSE 1 END AS starts
    FROM points WINDOW series AS (PARTITION BY station_id, file_id, measure ORDER BY ts))
SELECT station_id, file_id, measure, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings,
       max(value) AS value
FROM (SELECT *, sum(starts) OVER (PARTITION BY station_id, file_id, measure ORDER BY ts) AS run FROM flagged)
GROUP BY station_id, file_id, measure, run HAVING n_readings >= 6"""
