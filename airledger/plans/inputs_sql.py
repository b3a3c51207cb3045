"""DuckDB common table expressions that define each network's readings.

Conversion factors and rules are deliberately duplicated here, so that comparing results with the Spark
queries also validates the network definitions.
"""

# Conversion factors: reported value = raw value * factor.
QLD_FACTORS = {
    "wind_dir": 1,
    "wind_speed": 1,
    "wind_dir_std": 1,
    "wind_speed_std": 1,
    "air_temp": 1,
    "humidity": 1,
    "nitrogen_oxide": 1248,
    "no2": 1880,
    "nox": 1311.2,
    "so2": 2620,
    "pm10": 1,
    "pm2_5": 1,
    "visibility_particles": 1,
    "nitric_oxide": 1248,
    "pressure": 1,
    "o3": 214,
    "benzene": 3.2,
    "toluene": 3.77,
    "xylenes": 4.34,
    "formaldehyde": 1.23,
}
QLD_MEASURES = ", ".join(QLD_FACTORS)
NSW_MEASURES = "wind_dir, wind_speed, air_temp, no2, pm10, pm2_5, humidity, rain"
PARTICLES = "pm10, pm2_5"
DUST = f"no2, so2, {PARTICLES}"
POLLUTANTS = f"{DUST}, benzene, toluene, xylenes"

SEASON_EXPR = """CASE WHEN month(ts) BETWEEN 3 AND 5 THEN 'autumn' WHEN month(ts) BETWEEN 6 AND 8 THEN 'summer'
    WHEN month(ts) BETWEEN 9 AND 11 THEN 'spring' ELSE 'winter' END"""
SECTOR_EXPR = "((floor((wind_dir + 11.25e0) / 22.5e0)::BIGINT % 16 + 16) % 16)::INT"
SPEED_BIN_EXPR = (
    "len(list_filter([10, 20, 30, 40], lambda edge: edge <= wind_speed * 3.6e0))::INT"
)
IS_BINNED = "wind_dir IS NOT NULL AND wind_speed >= 0"

DATE_EXPR = """CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND date_text NOT LIKE '%/0000'
    THEN try_strptime(date_text, '%d/%m/%Y') END"""
_TIME_OF_DAY_EXPR = """CASE WHEN regexp_full_match(time_text, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
    THEN to_minutes(try_cast(split_part(time_text, ':', 1) AS BIGINT) * 60
                    + try_cast(split_part(time_text, ':', 2) AS BIGINT)) END"""
QLD_TS_EXPR = f"({DATE_EXPR} + {_TIME_OF_DAY_EXPR})"
NSW_TS_EXPR = f"({DATE_EXPR} + CASE WHEN time_text IN ('24:00', '00:00') THEN INTERVAL 1 DAY ELSE {_TIME_OF_DAY_EXPR} END)"

CALENDAR_COLUMNS = f"""year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day, hour(ts)::INT AS hour,
    ts::DATE AS date, {SEASON_EXPR} AS season"""


def format_per_measure(measures: str, template: str) -> str:
    """Render ``template`` for each measure in a comma-separated list, substituting the measure for ``{m}``."""
    return ", ".join(template.format(m=name) for name in measures.split(", "))


def round_sql(value_expr: str) -> str:
    """Build an expression that rounds half-even to eight decimal places, then to two."""
    return f"(round_even(round_even(({value_expr}) * 1e8, 0) / 1e6, 0) / 100 + 0)"


def unpivot_sql(table: str, measures: str, keep_nulls: bool = False) -> str:
    """Build a subquery that unpivots ``table`` to one ``(measure, value)`` row per input row and measure."""
    null_handling = "INCLUDE" if keep_nulls else "EXCLUDE"
    return f"(FROM {table} UNPIVOT {null_handling} NULLS (value FOR measure IN ({measures})))"


def yearly_statistics_sql(table: str) -> str:
    """Build a subquery for the five unrounded yearly statistics of a ``(station_id, ts, measure, value)`` table."""
    return f"""(
    FROM (SELECT station_id, year(ts)::INT AS year, measure, avg(value) AS annual_mean,
                 max(value) AS hourly_max, quantile_cont(value, 0.9e0) AS hourly_p90
          FROM {table} GROUP BY ALL)
    JOIN (SELECT station_id, year(date)::INT AS year, measure,
                 max(mean) AS daily_max, quantile_cont(mean, 0.9e0) AS daily_p90
          FROM (SELECT station_id, ts::DATE AS date, measure, avg(value) AS mean FROM {table} GROUP BY ALL)
          GROUP BY ALL) USING (station_id, year, measure))"""


def rounded_statistics_sql(table: str) -> str:
    """Build a query that rounds the results of `yearly_statistics_sql`."""
    stat_exprs = format_per_measure(
        "annual_mean, hourly_max, hourly_p90, daily_max, daily_p90",
        round_sql("{m}") + " AS {m}",
    )
    return f"SELECT station_id, year, measure, {stat_exprs} FROM {yearly_statistics_sql(table)}"


# Template that parses a string column as a finite decimal number, or null if it is invalid.
PARSE_NUMBER_TEMPLATE = r"""CASE WHEN regexp_full_match({m}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(try_cast({m} AS DOUBLE)) THEN try_cast({m} AS DOUBLE) END"""

_FINITE_OR_NULL_TEMPLATE = "CASE WHEN isfinite({m}) THEN {m} END AS {m}"
_QLD_CONVERTED_COLUMNS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} * {factor}e0 END AS {name}"
    for name, factor in QLD_FACTORS.items()
)

# ``qld``: all lines with a valid timestamp, with conversion factors applied.
QLD_CTE = f"""qld AS (
    SELECT *, {CALENDAR_COLUMNS}
    FROM (SELECT station_id, file_id, line_no, loaded_at, {QLD_TS_EXPR} AS ts, {_QLD_CONVERTED_COLUMNS} FROM qld_hourly)
    WHERE ts IS NOT NULL)"""

# ``nsw_lines``: all lines, with non-finite values set to null. ``nsw``: deduplicated lines with a valid timestamp.
NSW_CTES = f"""nsw_lines AS (
    SELECT station_id, file_id, line_no, loaded_at, date_text, time_text, {NSW_TS_EXPR} AS ts,
           {format_per_measure(NSW_MEASURES, _FINITE_OR_NULL_TEMPLATE)}
    FROM nsw_hourly),
nsw AS (
    SELECT *, wind_speed * 3.6e0 AS wind_speed_kmh, {CALENDAR_COLUMNS}
    FROM (SELECT DISTINCT * EXCLUDE (file_id, line_no, loaded_at) FROM nsw_lines)
    WHERE ts IS NOT NULL)"""

AREAS_CTE = (
    "areas AS (SELECT station_id, area_id FROM stations WHERE area_id IS NOT NULL)"
)
