"""DuckDB queries for the yearly and daily pollutant statistics."""

from airledger.plans.inputs_sql import (
    DUST,
    NSW_CTES,
    POLLUTANTS,
    QLD_CTE,
    QLD_MEASURES,
    QLD_TS_EXPR,
    format_per_measure,
    round_sql,
    yearly_statistics_sql,
    unpivot_sql,
)

_MAX_AND_P90_TEMPLATE = (
    round_sql("max({m})")
    + " AS {m}, "
    + round_sql("quantile_cont({m}, 0.9e0)")
    + " AS {m}_90"
)
_MEAN_TEMPLATE = round_sql("avg({m})") + " AS {m}"

DAILY_MEAN = f"""WITH {QLD_CTE}
SELECT station_id, date, count(*) AS n_rows, {format_per_measure(POLLUTANTS, "avg({m}) AS {m}")} FROM qld GROUP BY ALL"""

SUMMARY_24HR = f"""
SELECT station_id, year(date)::INT AS year, {format_per_measure(POLLUTANTS, _MAX_AND_P90_TEMPLATE)} FROM ({DAILY_MEAN}) GROUP BY 1, 2"""

SUMMARY_1HR = f"WITH {QLD_CTE} SELECT station_id, year, {format_per_measure(POLLUTANTS, _MAX_AND_P90_TEMPLATE)} FROM qld GROUP BY 1, 2"

ANNUAL_MEAN = f"WITH {QLD_CTE} SELECT station_id, year, {format_per_measure(POLLUTANTS, _MEAN_TEMPLATE)} FROM qld GROUP BY 1, 2"

YEARLY_SUMMARY = f"WITH {QLD_CTE} SELECT station_id, year, {format_per_measure(QLD_MEASURES, _MEAN_TEMPLATE)} FROM qld GROUP BY 1, 2"

_NSW_DUST = "no2, pm10, pm2_5"

NSW_SUMMARY_24HR = f"""WITH {NSW_CTES}
SELECT station_id, year, {format_per_measure(_NSW_DUST, _MAX_AND_P90_TEMPLATE)}
FROM (SELECT station_id, year, {format_per_measure(_NSW_DUST, "avg({m}) AS {m}")} FROM nsw GROUP BY 1, 2, date) GROUP BY 1, 2"""

NSW_SUMMARY_1HR = f"WITH {NSW_CTES} SELECT station_id, year, {format_per_measure(_NSW_DUST, _MAX_AND_P90_TEMPLATE)} FROM nsw GROUP BY 1, 2"

NSW_ANNUAL_MEAN = f"WITH {NSW_CTES} SELECT station_id, year, {format_per_measure(_NSW_DUST, _MEAN_TEMPLATE)} FROM nsw GROUP BY 1, 2"

TRANSPOSE_SUMMARY = f"""WITH {QLD_CTE}
SELECT station_id, measure, statistic,
       {format_per_measure("2019, 2020, 2021, 2022, 2023", "max(figure) FILTER (year = {m}) AS y{m}")}
FROM {yearly_statistics_sql(unpivot_sql("qld", POLLUTANTS))}
     UNPIVOT (figure FOR statistic IN (annual_mean, hourly_max, hourly_p90, daily_max, daily_p90))
WHERE year BETWEEN 2019 AND 2023
GROUP BY ALL"""

YEAR_OVER_YEAR_CHANGE = f"""WITH {QLD_CTE},
means AS (SELECT station_id, measure, year, avg(value) AS mean FROM {unpivot_sql("qld", DUST)} GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY measure, year ORDER BY annual_mean DESC) AS network_rank
FROM (SELECT this.station_id, this.measure, this.year, {round_sql("this.mean")} AS annual_mean,
             {round_sql("this.mean - earlier.mean")} AS change
      FROM means this LEFT JOIN means earlier
        ON (earlier.station_id, earlier.measure, earlier.year + 1) = (this.station_id, this.measure, this.year))"""

SUMMARY_REQUESTS = f"""WITH converted AS (
    SELECT station_id, {QLD_TS_EXPR} AS ts, measure, value * factor AS value
    FROM {unpivot_sql("qld_hourly", QLD_MEASURES)} JOIN measure_headers USING (measure)
    WHERE network = 'qld' AND isfinite(value) AND ts IS NOT NULL)
SELECT request_id, year, measure,
       {round_sql("CASE avg_period WHEN '1hr' THEN hourly_max WHEN '24hr' THEN daily_max ELSE annual_mean END")}
           AS value,
       {round_sql("CASE avg_period WHEN '1hr' THEN hourly_p90 WHEN '24hr' THEN daily_p90 END")} AS value_90
FROM report_requests
JOIN {yearly_statistics_sql("converted")} USING (station_id)
JOIN measure_headers USING (measure)
WHERE network = 'qld' AND list_contains(report_years, year)
  AND coalesce(avg_period, 'year') IN ('year', '24hr', '1hr')
  AND (coalesce(len(quantity_groups), 0) = 0 OR list_contains(quantity_groups, quantity_group))"""

VALIDATE_REQUESTS = """
SELECT request_id, 'unknown_station' AS problem, 1 AS n_items
FROM report_requests ANTI JOIN (FROM stations WHERE network = 'qld') USING (station_id)
UNION ALL
SELECT request_id, 'no_years', 1 FROM report_requests WHERE coalesce(list_count(report_years), 0) = 0
UNION ALL
SELECT request_id, 'unknown_group', count(*)::INT
FROM (SELECT request_id, unnest(quantity_groups) AS item FROM report_requests)
WHERE item IS NULL OR item NOT IN ('dust', 'voc', 'wind') GROUP BY request_id
UNION ALL
SELECT request_id, 'unknown_period', 1 FROM report_requests WHERE avg_period NOT IN ('year', '24hr', '1hr')"""
