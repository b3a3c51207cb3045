"""DuckDB query for the default study."""

from airledger.plans.inputs_sql import (
    NSW_CTES,
    POLLUTANTS,
    QLD_CTE,
    rounded_statistics_sql,
    unpivot_sql,
)


def _study_report_sql(network: str, measures: str) -> str:
    unpivoted_sql = unpivot_sql(network, measures)
    return f"""
SELECT '{network}' AS network, *
FROM ({rounded_statistics_sql(unpivoted_sql)})
JOIN (
    SELECT station_id, year, measure, sum(n_above)::BIGINT AS values_above,
           sum((total / n > daily + 1e-9)::INT)::BIGINT AS days_above,
           sum(total) / sum(n) > max(yearly) + 1e-9 AS year_above
    FROM (
        SELECT station_id, year, date, measure, daily, yearly, sum(value) AS total, count(*) AS n,
               sum((value > hourly + 1e-9)::INT) AS n_above
        FROM {unpivoted_sql} LEFT JOIN (FROM limits WHERE network = '{network}') USING (measure)
        GROUP BY ALL)
    GROUP BY ALL) USING (station_id, year, measure)"""


STATION_STUDY_REPORT = f"""WITH {QLD_CTE}, {NSW_CTES},
limits AS (
    SELECT network, measure, max(criterion) FILTER (avg_period = '1hr') AS hourly,
           max(criterion) FILTER (avg_period = '24hr') AS daily, max(criterion) FILTER (avg_period = 'year') AS yearly
    FROM criteria GROUP BY ALL)
{_study_report_sql("qld", POLLUTANTS)} UNION ALL {_study_report_sql("nsw", "no2, pm10, pm2_5")}"""
