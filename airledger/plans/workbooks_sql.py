"""DuckDB queries for the workbook plans."""

from airledger.plans.inputs_sql import (
    CALENDAR_COLUMNS,
    NSW_MEASURES,
    NSW_TS_EXPR,
    PARSE_NUMBER_TEMPLATE,
    format_per_measure,
    rounded_statistics_sql,
    round_sql,
    unpivot_sql,
)
from airledger.plans.portal_sql import extract_links_sql
from airledger.plans.weather_sql import climate_by_month_sql, rose_with_calms_sql

_MEASURE_CELL_TEMPLATE = (
    PARSE_NUMBER_TEMPLATE.format(m="cells[list_position(measures, '{m}')]") + " AS {m}"
)

_WORKBOOK_CTES = """books AS (
    SELECT file_path, sheets IS NULL AS corrupt,
           list_filter(sheets, lambda sheet: sheet.sheet_name = 'worksheet1')[1] AS sheet
    FROM nsw_workbooks),
manifest AS (
    SELECT station_id, year::INT AS year,
           format('{}{}_{}-{}.xls', source_root, station_name, year, year + 1) AS file_path
    FROM (SELECT *, unnest(range(2018, 2024)) AS year FROM stations WHERE network = 'nsw')),
headers AS (
    SELECT file_path, col_no, header, first(measure ORDER BY match_rank, header_text) AS measure
    FROM (SELECT file_path, generate_subscripts(sheet.grid[3], 1)::INT AS col_no, unnest(sheet.grid[3]) AS header
          FROM books)
    LEFT JOIN measure_headers ON network = 'nsw' AND contains(header, header_text)
    GROUP BY ALL)"""

_READING_CTES = f"""{_WORKBOOK_CTES},
usable AS (
    SELECT file_path, list(measure ORDER BY col_no) AS measures,
           min(col_no) FILTER (header = 'Date') AS date_at, min(col_no) FILTER (header = 'Time') AS time_at
    FROM headers GROUP BY 1 HAVING date_at + time_at IS NOT NULL AND count(measure) = count(DISTINCT measure)),
lines AS (
    SELECT DISTINCT station_id, cells[date_at] AS date_text, cells[time_at] AS time_text,
           {format_per_measure(NSW_MEASURES, _MEASURE_CELL_TEMPLATE)}
    FROM (SELECT file_path, unnest(sheet.grid[4:]) AS cells FROM books)
    JOIN usable USING (file_path) JOIN manifest USING (file_path)),
readings AS (SELECT *, {CALENDAR_COLUMNS} FROM (SELECT *, {NSW_TS_EXPR} AS ts FROM lines) WHERE ts IS NOT NULL)"""

WORKBOOK_MANIFEST = f"""WITH {_WORKBOOK_CTES}
SELECT station_id, year, file_path,
       CASE WHEN corrupt IS NULL THEN 'absent' WHEN corrupt THEN 'corrupt' WHEN sheet IS NULL THEN 'no_sheet'
            WHEN list_has_all(sheet.grid[3], ['Date', 'Time']) THEN 'ok' ELSE 'no_header' END AS state,
       CASE WHEN state = 'ok' THEN len(sheet.grid)::INT - 3 END AS n_rows
FROM manifest LEFT JOIN books USING (file_path)"""

WORKBOOK_HEADER_MAPPING = f"""WITH {_WORKBOOK_CTES}
SELECT *, count(measure) OVER (PARTITION BY file_path, measure) > 1 AS collides
FROM headers WHERE header IS NOT NULL"""

NSW_WORKBOOK_INGEST = f"""WITH {_READING_CTES}
SELECT station_id, ts, year, season, wind_dir, wind_speed * 3.6e0 AS wind_speed_kmh,
       air_temp, no2, pm10, pm2_5, humidity, rain
FROM readings"""

NSW_WORKBOOK_DUST_REPORT = f"WITH {_READING_CTES} {rounded_statistics_sql(unpivot_sql('readings', 'no2, pm10, pm2_5'))}"

NSW_WORKBOOK_CLIMATE_REPORT = f"WITH {_READING_CTES} {climate_by_month_sql('readings')}"

NSW_WORKBOOK_WIND_REPORT = f"""WITH {_READING_CTES},
sliced AS (
    SELECT *, strftime(ts, '%b %H') AS slice FROM readings WHERE hour IN (3, 9, 15) AND month IN (1, 7)
    UNION ALL SELECT *, strftime(ts, 'annual %H') FROM readings WHERE hour IN (3, 9, 15)
    UNION ALL SELECT *, season FROM readings)
SELECT * EXCLUDE (calm_pct), printf('%.2f%%', {round_sql("calm_pct")}) AS calm_text
FROM {rose_with_calms_sql("sliced", "station_id, slice")}"""

NSW_WORKBOOK_ALL_MEASURES = f"""WITH {_READING_CTES},
factors(header, factor) AS (VALUES
    ('NO', 1248e0), ('nitric_oxide', 1248), ('NOx', 1311.2), ('SO2', 2620), ('O_3', 214), ('Benzene', 3.2),
    ('Toluene', 3.77), ('Xylenes', 4.34), ('Fromaldehyde', 1.23)),
meanings AS (
    SELECT file_path, min(col_no) AS col_no, coalesce(replace(measure, 'wind_speed', 'wind_speed_kmh'), header) AS name,
           CASE WHEN measure = 'wind_speed' THEN 3.6e0 ELSE coalesce(factor, 1) END AS scale
    FROM headers LEFT JOIN factors USING (header)
    WHERE header NOT IN
        ('', 'Date', 'Time', 'wind_dir', 'wind_speed_kmh', 'air_temp', 'no2', 'pm10', 'pm2_5', 'humidity', 'rain')
    GROUP BY ALL),
numbers AS (
    SELECT file_path, row_no, cells[date_at] AS date_text, cells[time_at] AS time_text, name, scale,
           {PARSE_NUMBER_TEMPLATE.format(m="cells[col_no]")} + 0 AS raw
    FROM (SELECT file_path, generate_subscripts(sheet.grid, 1) AS row_no, unnest(sheet.grid) AS cells FROM books)
    JOIN usable USING (file_path) JOIN meanings USING (file_path) WHERE row_no > 3),
logged AS (
    SELECT DISTINCT station_id, date_text, time_text, list(struct_pack(name, scale, raw) ORDER BY name) AS found
    FROM numbers JOIN manifest USING (file_path) WHERE raw IS NOT NULL
    GROUP BY station_id, file_path, row_no, date_text, time_text)
SELECT station_id, ts, one.name AS measure, one.raw * one.scale AS value
FROM (SELECT station_id, {NSW_TS_EXPR} AS ts, unnest(found) AS one FROM logged) WHERE ts IS NOT NULL"""

NSW_EXPORT_DOWNLOAD = f"""WITH {_WORKBOOK_CTES},
answers AS (
    SELECT manifest.*, post_id AS url, 'text/html' AS content_type, http_status, body
    FROM manifest LEFT JOIN nsw_export_posts AS posts
        ON posts.station_id = manifest.station_id AND start_text = '01/01/' || year
       AND end_text = '01/01/' || (year + 1)
       AND list_sort(list_distinct(quantities)) = ['Air temperature', 'Nitrogen dioxide', 'PM10', 'PM2.5', 'Rainfall',
                                                   'Relative humidity', 'Wind direction', 'Wind speed']
    QUALIFY row_number() OVER (PARTITION BY manifest.station_id, year
                               ORDER BY http_status IS DISTINCT FROM 200, posted_at DESC, post_id DESC) = 1),
{extract_links_sql("answers")},
picks AS (
    SELECT url, first(href ORDER BY NOT starts_with(link_text, 'https'), position) AS download_url
    FROM links WHERE starts_with(link_text, 'https') OR contains(href, 'tmp_table_') GROUP BY url)
SELECT station_id, year, file_path,
       CASE WHEN answers.http_status IS DISTINCT FROM 200 THEN 'form_failed' WHEN download_url IS NULL THEN 'no_link'
            WHEN files.http_status IS DISTINCT FROM 200 THEN 'download_failed'
            WHEN starts_with(hex(content), 'D0CF11E0A1B11AE1') THEN 'stored' ELSE 'not_a_workbook' END AS state,
       answers.http_status AS result_status, download_url, files.http_status AS download_status,
       CASE WHEN state = 'stored' THEN ltrim(file_path, '/') END AS file_name,
       CASE WHEN state = 'stored' THEN octet_length(content) END AS n_bytes
FROM answers LEFT JOIN picks USING (url) LEFT JOIN nsw_export_files AS files ON files.url = download_url"""
