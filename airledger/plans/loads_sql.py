"""DuckDB queries that compute each load's final table contents in a single batch."""

from airledger.plans.inputs_sql import (
    DUST,
    NSW_CTES,
    NSW_MEASURES,
    QLD_CTE,
    QLD_MEASURES,
    round_sql,
)

QLD_WRANGLE = f"""WITH {QLD_CTE}
SELECT station_id, file_id, line_no, ts, year, month, day, hour, {QLD_MEASURES} FROM qld"""

NSW_WRANGLE = f"""WITH {NSW_CTES}
SELECT station_id, ts, year, month, day, hour, season,
       wind_dir, wind_speed_kmh, air_temp, no2, pm10, pm2_5, humidity, rain
FROM nsw"""

UNIFIED_OBSERVATIONS = f"""WITH {QLD_CTE}, {NSW_CTES}
SELECT readings.network, station_id, station_name, ts, wind_dir, wind_speed * 3.6e0 AS wind_speed_kmh,
       air_temp, humidity, no2, no2_unit, so2, pm10, pm2_5, rain
FROM (SELECT 'qld' AS network, 'ug/m3' AS no2_unit, * FROM qld
      UNION ALL BY NAME SELECT 'nsw' AS network, 'pphm' AS no2_unit, * FROM nsw) readings
LEFT JOIN stations USING (station_id)"""

QLD_INCREMENTAL_APPEND = f"""WITH {QLD_CTE}
SELECT station_id, year, count(*) AS n_rows, count(DISTINCT file_id) AS n_files,
       min(ts) AS first_ts, max(ts) AS last_ts, avg(pm10) AS pm10_mean
FROM qld GROUP BY ALL"""

NSW_INCREMENTAL_MERGE = f"""WITH {NSW_CTES}
SELECT station_id, date_text, time_text, {NSW_MEASURES}, min(loaded_at) AS first_loaded_at
FROM nsw_lines GROUP BY ALL"""

QLD_REVISION_UPSERT = f"""WITH {QLD_CTE}
SELECT station_id, ts, file_id, line_no, loaded_at, {DUST} FROM qld
QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY loaded_at DESC, file_id DESC, line_no DESC) = 1"""

SUMMARY_REFRESH = f"""WITH {QLD_CTE},
days AS (
    SELECT station_id, year, avg(pm10) AS mean, avg(pm10) FILTER (early) AS early_mean,
           bool_and(early) AS all_early, bool_or(early) AS any_early
    FROM (SELECT *, loaded_at < TIMESTAMP '2023-01-01' AS early FROM qld) GROUP BY 1, 2, date)
SELECT station_id, year, {round_sql("max(mean)")} AS pm10, {round_sql("quantile_cont(mean, 0.9e0)")} AS pm10_90,
       {round_sql("max(early_mean)")} AS previous_pm10,
       CASE WHEN bool_and(all_early) THEN 'kept' WHEN bool_or(any_early) THEN 'refreshed' ELSE 'new' END AS state
FROM days GROUP BY 1, 2"""
