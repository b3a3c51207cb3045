"""DuckDB queries for the time series, previews and peaks."""

from airledger.plans.inputs_sql import (
    DUST,
    NSW_CTES,
    PARTICLES,
    POLLUTANTS,
    QLD_CTE,
    unpivot_sql,
)

_PARTICLE_DAYS_CTE = f"""days AS (
    SELECT station_id, year, measure, date, avg(value) AS daily_mean FROM {unpivot_sql("qld", PARTICLES)} GROUP BY ALL)"""

HOURLY_SERIES = f"""WITH {NSW_CTES}
SELECT station_id, measure, ts, value FROM {unpivot_sql("nsw", "wind_speed_kmh, pm2_5, pm10, no2", keep_nulls=True)}"""

DROP_INCOMPLETE = f"""WITH {QLD_CTE}
SELECT station_id, ts, {DUST} FROM qld
WINDOW station AS (PARTITION BY station_id)
QUALIFY (no2 IS NOT NULL OR count(no2) OVER station = 0) AND (so2 IS NOT NULL OR count(so2) OVER station = 0)
    AND (pm10 IS NOT NULL OR count(pm10) OVER station = 0) AND (pm2_5 IS NOT NULL OR count(pm2_5) OVER station = 0)"""

SORT_BY_TIME = f"""WITH {QLD_CTE}
SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY ts, file_id, line_no) AS position, ts, {DUST}
FROM qld"""

FIRST_ROWS = f"SELECT * REPLACE (position::INT AS position) FROM ({SORT_BY_TIME}) WHERE position <= 5"

PEAK_HOURLY = f"""WITH {QLD_CTE}
SELECT station_id, measure, max(value) AS peak, first(ts ORDER BY value DESC, ts) AS peak_ts
FROM {unpivot_sql("qld", POLLUTANTS)} GROUP BY ALL"""

PEAK_DAILY = f"""WITH {QLD_CTE}, {_PARTICLE_DAYS_CTE}
SELECT station_id, measure, peak, min(date) AS peak_date
FROM days JOIN (SELECT station_id, measure, max(daily_mean) AS peak FROM days GROUP BY ALL) USING (station_id, measure)
WHERE abs(daily_mean - peak) <= 1e-9 GROUP BY ALL"""

HIGHEST_DAYS = f"""WITH {QLD_CTE}, {_PARTICLE_DAYS_CTE}
SELECT station_id, year, measure,
       (row_number() OVER (PARTITION BY station_id, year, measure ORDER BY round(daily_mean, 8) DESC, date))::INT
           AS position,
       date, daily_mean
FROM days QUALIFY position <= 5"""

ROLLING_24H_MEAN = f"""WITH {QLD_CTE}
SELECT DISTINCT ON (station_id, ts) station_id, ts, avg(pm10) OVER span AS mean_24h, count(*) OVER span AS n_values,
       avg(pm10) OVER span > 50 + 1e-9 AS exceeds
FROM qld WHERE pm10 IS NOT NULL
WINDOW span AS (PARTITION BY station_id ORDER BY ts RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW)"""

CHART_ENVELOPE = f"""WITH {QLD_CTE}
SELECT station_id, measure, date_trunc('week', date)::DATE AS week_start, count(*) AS n,
       min(value) AS low, first(ts ORDER BY value, ts) AS low_ts,
       max(value) AS high, first(ts ORDER BY value DESC, ts) AS high_ts
FROM {unpivot_sql("qld", DUST)} GROUP BY ALL"""

DIURNAL_SEASON_PROFILE = f"""WITH {QLD_CTE}
SELECT station_id, measure, coalesce(season, 'all') AS season, coalesce(hour, -1) AS hour,
       count(*) AS n, avg(value) AS mean_value
FROM {unpivot_sql("qld", DUST)} GROUP BY station_id, measure, CUBE (season, hour)"""
