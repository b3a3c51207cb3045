"""DuckDB queries for compliance with air-quality limits."""

from airledger.plans.inputs_sql import (
    NSW_CTES,
    NSW_MEASURES,
    PARTICLES,
    QLD_CTE,
    QLD_MEASURES,
    QLD_TS_EXPR,
    unpivot_sql,
)

DAILY_EXCEEDANCES = f"""WITH {QLD_CTE}
SELECT station_id, measure, date, avg(value) AS daily_mean, count(*) AS n_values,
       CASE measure WHEN 'pm10' THEN 50e0 ELSE 20e0 END AS criterion
FROM {unpivot_sql("qld", PARTICLES)} GROUP BY 1, 2, 3 HAVING daily_mean > criterion + 1e-9"""

EXCEEDANCE_EPISODES = f"""WITH days AS (
    SELECT *, (lag(date) OVER (PARTITION BY station_id, measure ORDER BY date) + 1 IS DISTINCT FROM date)::INT
              AS starts
    FROM ({DAILY_EXCEEDANCES}))
SELECT station_id, measure, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS n_days,
       max(daily_mean) AS peak
FROM (SELECT *, sum(starts) OVER (PARTITION BY station_id, measure ORDER BY date) AS episode FROM days)
GROUP BY station_id, measure, episode"""

NSW_BACKGROUND_PARTICLES = f"""WITH {NSW_CTES}
SELECT *, coalesce(daily_mean > criterion + 1e-9, false) AS exceeds,
       max(daily_mean) OVER (PARTITION BY station_id, measure) AS record_max
FROM (SELECT station_id, measure, date, avg(value) AS daily_mean,
             CASE measure WHEN 'pm10' THEN 50e0 ELSE 25e0 END AS criterion
      FROM {unpivot_sql("nsw", PARTICLES, keep_nulls=True)} GROUP BY 1, 2, 3)"""

HOURLY_NO2_VS_CRITERION = f"""WITH {QLD_CTE}, {NSW_CTES}
SELECT *, 164e0 AS criterion, coalesce(no2 > 164, false) AS exceeds
FROM (SELECT 'qld' AS network, station_id, ts, no2 FROM qld UNION ALL SELECT 'nsw', station_id, ts, no2 FROM nsw)"""

# ``assessed``: the values compared with the limit for each averaging period, converted using measure_headers.
_ASSESSMENT_CTES = f"""{NSW_CTES},
converted AS (
    SELECT network, station_id, year(ts)::INT AS year, ts::DATE AS date, measure, value * factor AS value
    FROM (SELECT 'qld' AS network, station_id, {QLD_TS_EXPR} AS ts, measure, value
          FROM {unpivot_sql("qld_hourly", QLD_MEASURES)}
          UNION ALL
          SELECT 'nsw', station_id, ts, measure, value FROM {unpivot_sql("nsw", NSW_MEASURES)})
    JOIN measure_headers USING (network, measure)
    WHERE ts IS NOT NULL AND isfinite(value)),
assessed AS (
    FROM (SELECT network, station_id, year, measure, '1hr' AS avg_period, value FROM converted
          UNION ALL
          SELECT network, station_id, year, measure, '24hr', avg(value) FROM converted GROUP BY 1, 2, 3, 4, date
          UNION ALL
          SELECT network, station_id, year, measure, 'year', avg(value) FROM converted GROUP BY 1, 2, 3, 4)
    JOIN criteria USING (network, measure, avg_period))"""

ASSESS_CRITERIA = f"""WITH {_ASSESSMENT_CTES}
SELECT network, station_id, year, measure, avg_period, max(value) AS value, criterion,
       max(value) > criterion + 1e-9 AS exceeds
FROM assessed GROUP BY 1, 2, 3, 4, 5, criterion"""

ASSESS_CRITERIA_CORRECTED = f"""WITH listed AS (FROM measure_headers)
FROM (WITH measure_headers AS (
          SELECT * REPLACE (CASE network || ' ' || measure WHEN 'qld o3' THEN 2140 WHEN 'nsw no2' THEN 18.8e0
                                 ELSE factor END AS factor)
          FROM listed)
      FROM ({ASSESS_CRITERIA}))"""

EXCEEDANCE_COUNTS = f"""WITH {_ASSESSMENT_CTES}
SELECT network, station_id, year, measure, avg_period, count(*) AS n_assessed,
       count(*) FILTER (value > criterion + 1e-9) AS n_exceeding
FROM assessed WHERE avg_period <> 'year' GROUP BY ALL"""

CORRECTED_FACTOR_IMPACT = f"""WITH {QLD_CTE}, {NSW_CTES}
SELECT 'qld' AS network, station_id, year, 'o3' AS measure,
       avg(o3) AS listed_mean, max(o3) AS listed_max, NULL::BIGINT AS listed_above,
       avg(o3 * 10) AS corrected_mean, max(o3 * 10) AS corrected_max, NULL::BIGINT AS corrected_above
FROM qld WHERE o3 IS NOT NULL GROUP BY station_id, year
UNION ALL
SELECT 'nsw', station_id, year, 'no2', avg(no2), max(no2), count(*) FILTER (no2 > 164),
       avg(no2 * 18.8e0), max(no2 * 18.8e0), count(*) FILTER (no2 * 18.8e0 > 164)
FROM nsw WHERE no2 IS NOT NULL GROUP BY station_id, year"""
