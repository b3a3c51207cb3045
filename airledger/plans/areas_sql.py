"""DuckDB reference SQL for the study area queries."""

from airledger.plans.inputs_sql import (
    AREAS_CTE,
    DUST,
    NSW_CTES,
    QLD_CTE,
    yearly_statistics_sql,
    unpivot_sql,
)
from airledger.plans.weather_sql import wind_rose_sql

AREA_BACKGROUND_LEVELS = f"""WITH {QLD_CTE}, {AREAS_CTE}
SELECT area_id, year, measure, count(*) AS n_stations, max(annual_mean) AS annual_mean,
       max(hourly_p90) AS hourly_p90, max(daily_p90) AS daily_p90
FROM {yearly_statistics_sql(unpivot_sql("qld", DUST))} JOIN areas USING (station_id) GROUP BY ALL"""

AREA_WIDE_EXCEEDANCE_DAYS = f"""WITH {QLD_CTE}, {AREAS_CTE}
SELECT area_id, date, count(level) AS n_reporting, count(*) FILTER (level > 50 + 1e-9) AS n_exceeding,
       max(level) AS peak, n_exceeding >= 2 AND n_exceeding > n_reporting / 2 AS area_wide
FROM (SELECT station_id, date, avg(pm10) AS level FROM qld GROUP BY ALL) JOIN areas USING (station_id)
GROUP BY 1, 2 HAVING n_exceeding > 0"""

_CORRELATION_CTES = f"""{QLD_CTE}, {AREAS_CTE},
levels AS (SELECT area_id, station_id, date, hour, avg(pm10) AS level
           FROM qld JOIN areas USING (station_id) WHERE pm10 IS NOT NULL GROUP BY ALL),
correlations AS (
    SELECT a.station_id, b.station_id AS other_station_id, count(*) AS n_hours,
           avg(a.level) AS mean_level, avg(b.level) AS other_mean_level,
           CASE WHEN least(max(a.level) - min(a.level), max(b.level) - min(b.level)) >= 1e-9
                THEN corr(a.level, b.level) END AS correlation
    FROM levels a JOIN levels b USING (area_id, date, hour)
    WHERE a.station_id < b.station_id GROUP BY 1, 2 HAVING n_hours >= 24)"""

STATION_CORRELATION = f"WITH {_CORRELATION_CTES} FROM correlations"

STATION_AREA_CORRELATION = f"""WITH {_CORRELATION_CTES}
SELECT station_id, area_id, count(*) AS n_hours, avg(level) AS mean_level, avg(rest) AS other_mean_level,
       CASE WHEN least(max(level) - min(level), max(rest) - min(rest)) >= 1e-9 THEN corr(level, rest) END
           AS correlation
FROM (SELECT a.station_id, area_id, a.level, avg(b.level) AS rest
      FROM levels a JOIN levels b USING (area_id, date, hour)
      WHERE a.station_id <> b.station_id GROUP BY 1, 2, 3, date, hour)
GROUP BY 1, 2 HAVING n_hours >= 24"""

SIMILAR_STATION_GROUPS = f"""WITH RECURSIVE {_CORRELATION_CTES},
links AS (SELECT unnest([station_id, other_station_id]) AS one, unnest([other_station_id, station_id]) AS other
          FROM correlations WHERE correlation >= 0.7e0),
reach (station_id, reached) AS (
    SELECT DISTINCT station_id, station_id FROM levels
    UNION SELECT station_id, other FROM reach JOIN links ON one = reached)
SELECT station_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""

_ROSE_CTES = f"""{NSW_CTES}, {AREAS_CTE},
cells AS (FROM {wind_rose_sql("nsw", "station_id, hour")} JOIN areas USING (station_id) WHERE hour IN (9, 15)),
roses AS (SELECT area_id, station_id, hour, sum(n)::BIGINT AS n FROM cells GROUP BY ALL)"""

WIND_ROSE_VALIDATION = f"""WITH {_ROSE_CTES}
SELECT a.station_id, b.station_id AS other_station_id, a.hour, a.n, b.n AS other_n,
       (SELECT coalesce(sum(least(x.n / a.n, y.n / b.n)), 0)
        FROM cells x JOIN cells y USING (hour, sector, speed_bin)
        WHERE x.station_id = a.station_id AND y.station_id = b.station_id AND x.hour = a.hour) AS overlap
FROM roses a JOIN roses b USING (area_id, hour) WHERE a.station_id < b.station_id"""

WIND_ROSE_AREA_AGREEMENT = f"""WITH {_ROSE_CTES},
rest AS (SELECT roses.station_id, area_id, hour, roses.n AS own_total, sector, speed_bin, sum(cells.n) AS rest_n,
                sum(sum(cells.n)) OVER (PARTITION BY roses.station_id, hour) AS rest_total
         FROM roses JOIN cells USING (area_id, hour) WHERE roses.station_id <> cells.station_id
         GROUP BY 1, 2, 3, 4, 5, 6)
SELECT station_id, area_id, hour, own_total AS n, rest_total::BIGINT AS others_n,
       sum(least(coalesce(cells.n, 0) / own_total, rest_n / rest_total)) AS overlap
FROM rest LEFT JOIN cells USING (station_id, area_id, hour, sector, speed_bin) GROUP BY 1, 2, 3, 4, 5"""
