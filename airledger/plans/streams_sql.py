"""DuckDB queries for the final contents of the streaming sink tables, regardless of how files were batched."""

from airledger.plans.inputs_sql import (
    DUST,
    NSW_CTES,
    POLLUTANTS,
    QLD_CTE,
    QLD_MEASURES,
    QLD_TS_EXPR,
    format_per_measure,
    round_sql,
    unpivot_sql,
)
from airledger.plans.limits_sql import DAILY_EXCEEDANCES
from airledger.plans.portal_sql import CSV_CTES
from airledger.plans.weather_sql import wind_rose_sql

STREAM_QLD_INGEST = f"WITH {QLD_CTE} SELECT station_id, file_id, line_no, ts, year, {POLLUTANTS} FROM qld"

STREAM_CSV_ARRIVALS = f"WITH {CSV_CTES} SELECT * EXCLUDE (content_type) FROM csv_values WHERE content_type = 'text/csv'"

STREAM_NSW_DEDUP = f"""WITH {NSW_CTES}
SELECT station_id, ts, wind_dir, wind_speed_kmh, air_temp, no2, pm10, pm2_5, humidity, rain FROM nsw"""

STREAM_HOURLY_ALERTS = f"""
SELECT DISTINCT station_id, measure, {QLD_TS_EXPR} AS ts, criterion, station_name
FROM {unpivot_sql("qld_hourly", QLD_MEASURES)}
JOIN (FROM measure_headers JOIN criteria USING (network, measure) WHERE network = 'qld') USING (measure)
LEFT JOIN stations USING (station_id)
WHERE avg_period = '1hr' AND isfinite(value) AND value * factor > criterion AND ts IS NOT NULL"""

STREAM_DAILY_MEAN = f"""WITH {QLD_CTE}
SELECT station_id, date, count(*) AS n_rows, {format_per_measure(DUST, "avg({m}) AS {m}")} FROM qld GROUP BY 1, 2
QUALIFY date < max(date) OVER (PARTITION BY station_id)"""

STREAM_DAILY_EXCEEDANCES = DAILY_EXCEEDANCES

STREAM_ANNUAL_SUMMARY = f"""WITH {QLD_CTE}
SELECT station_id, year, measure, count(*) AS n_values,
       {round_sql("avg(value)")} AS annual_mean, {round_sql("max(value)")} AS hourly_max
FROM {unpivot_sql("qld", POLLUTANTS)} GROUP BY ALL"""

STREAM_WIND_ROSE = f"WITH {NSW_CTES} FROM {wind_rose_sql('nsw', 'station_id, season')}"

STREAM_DAILY_WEATHER = f"""WITH {NSW_CTES}
SELECT station_id, date, count(*) AS n_rows, max(air_temp) AS max_temp, min(air_temp) AS min_temp,
       round(coalesce(sum(rain), 0), 8) + 0 AS rain_total
FROM nsw GROUP BY ALL"""

STREAM_STATION_STATUS = f"""WITH {QLD_CTE}
SELECT station_id, count(*) OVER station AS n_rows, max(loaded_at) OVER station AS last_loaded_at,
       ts AS latest_ts, pm10, no2
FROM qld WINDOW station AS (PARTITION BY station_id)
QUALIFY row_number() OVER (station ORDER BY ts DESC, loaded_at DESC, file_id DESC, line_no DESC) = 1"""
