"""DuckDB queries for the portal results.

These queries parse pages with regular expressions, independently of the library's HTML parser. They
decode only the character entities in `_HTML_ENTITIES` and expect every link to have a closing tag.
"""

from airledger.plans.inputs_sql import (
    PARSE_NUMBER_TEMPLATE,
    QLD_MEASURES,
    QLD_TS_EXPR,
    format_per_measure,
    rounded_statistics_sql,
)

_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#x27;": "''",
    "&#39;": "''",
    "&nbsp;": "\xa0",
    "&amp;": "&",
}
_TAG_BODY_PATTERN = """(?:"[^"]*"|''[^'']*''|[^>"''])*"""
_ATTRIBUTE_PATTERN = r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|''([^'']*)''|(\S*)))?"""
_IS_DOWNLOAD_BUTTON = "css_class = 'btn btn-primary resource-url-analytics resource-type-None resource-btn'"


def _unescape_html_sql(html_expr: str) -> str:
    for entity, character in _HTML_ENTITIES.items():
        html_expr = f"replace({html_expr}, '{entity}', '{character}')"
    return html_expr


def _extract_attribute_sql(name: str) -> str:
    attribute_expr = f"list_filter(attributes, lambda a: lower(regexp_extract(a, '{_ATTRIBUTE_PATTERN}', 1)) = '{name}')[1]"
    return _unescape_html_sql(
        rf"regexp_replace({attribute_expr}, '{_ATTRIBUTE_PATTERN}', '\2\3\4')"
    )


def extract_links_sql(responses_table: str) -> str:
    """Build the CTEs that extract links from a table of HTTP responses, ending with the ``links`` CTE."""
    return rf"""elements AS (
    SELECT url, content_type, unnest(found) AS element, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(body, '(?is)<!--.*?-->|<script\b.*?</script>|<a\s{_TAG_BODY_PATTERN}>.*?</a\s*>')
                    AS found
          FROM {responses_table} WHERE http_status = 200)),
anchors AS (
    SELECT *, regexp_extract_all(regexp_extract(element, '(?is)^<a({_TAG_BODY_PATTERN})>', 1), '{_ATTRIBUTE_PATTERN}') AS attributes,
           regexp_replace(element, '<{_TAG_BODY_PATTERN}>', '', 'g') AS content
    FROM elements WHERE element ILIKE '<a%'),
links AS (
    SELECT url, content_type, (row_number() OVER (PARTITION BY url ORDER BY place))::INT AS position,
           href, {_extract_attribute_sql("class")} AS css_class, {_unescape_html_sql("content")} AS link_text
    FROM (SELECT *, {_extract_attribute_sql("href")} AS href FROM anchors) WHERE href IS NOT NULL)"""


_LINK_CTES = extract_links_sql("web_responses")

_CRAWL_CTES = f"""{_LINK_CTES},
catalogs AS (
    SELECT station_id, station_name, source_root, year::INT AS year,
           source_root || '/dataset/air-quality-monitoring-' || year AS url
    FROM (SELECT *, unnest(range(2019, 2024)) AS year FROM stations WHERE network = 'qld')),
followed AS (
    SELECT station_id, year, position, link_text,
           CASE WHEN href LIKE '/%' THEN source_root || href ELSE href END AS link_url
    FROM catalogs JOIN links USING (url) WHERE contains(link_text, station_name)),
wanted AS (
    SELECT station_id, year, position, link_url AS resource_url, csv_url
    FROM followed
    JOIN (SELECT url AS link_url, arg_min(href, position) AS csv_url FROM links WHERE {_IS_DOWNLOAD_BUTTON} GROUP BY 1)
         USING (link_url)),
routes AS (FROM wanted WHERE csv_url IN (SELECT url FROM web_responses WHERE http_status = 200)),
requests AS (
    SELECT station_id, year, 'catalog' AS stage, url FROM catalogs
    UNION ALL SELECT station_id, year, 'resource', link_url FROM followed
    UNION ALL SELECT station_id, year, 'csv', csv_url FROM wanted)"""

# Parse every HTTP 200 body as CSV. ``csv_columns`` holds the headers, ``csv_lines`` the rows of files with both
# Date and Time columns, and ``csv_values`` the unit-converted numeric cells of those rows with a valid timestamp.
CSV_CTES = rf"""csv_records AS (
    SELECT url, content_type, place::INT - 1 AS line_no,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                          lambda c: CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END) AS cells
    FROM (SELECT url, content_type, unnest(found) AS line, generate_subscripts(found, 1) AS place
          FROM (SELECT *, regexp_extract_all(regexp_replace(body, '^\x{{FEFF}}', ''), '[^\r\n]+') AS found
                FROM web_responses WHERE http_status = 200))),
csv_columns AS (
    SELECT * EXCLUDE (header_text)
    FROM (SELECT url, content_type, generate_subscripts(cells, 1)::INT AS col_no, unnest(cells) AS header
          FROM csv_records WHERE line_no = 0)
    LEFT JOIN (SELECT header_text, measure, factor FROM measure_headers WHERE network = 'qld')
           ON header = header_text),
csv_lines AS (
    SELECT url, content_type, line_no, cells, headers,
           nullif(cells[list_position(headers, 'Date')], '') AS date_text,
           nullif(cells[list_position(headers, 'Time')], '') AS time_text
    FROM csv_records JOIN (SELECT url, cells AS headers FROM csv_records WHERE line_no = 0) USING (url)
    WHERE line_no > 0 AND list_has_all(headers, ['Date', 'Time'])),
csv_values AS (
    SELECT url, content_type, line_no, measure, {QLD_TS_EXPR} AS ts, {PARSE_NUMBER_TEMPLATE.format(m="cells[col_no]")} * factor AS value
    FROM csv_lines JOIN (SELECT * EXCLUDE (content_type) FROM csv_columns) USING (url)
    WHERE col_no = list_position(headers, header) AND ts IS NOT NULL AND value IS NOT NULL)"""

CATALOG_MANIFEST = f"""WITH {_CRAWL_CTES}
SELECT station_id, year, url, http_status, coalesce(http_status = 200, false) AS available
FROM catalogs LEFT JOIN web_responses USING (url)"""

FETCH_MANIFEST = f"""WITH {_CRAWL_CTES}
SELECT DISTINCT url, http_status, content_type, body FROM catalogs LEFT JOIN web_responses USING (url)"""

EXTRACT_LINKS = f"WITH {_LINK_CTES} SELECT * EXCLUDE (content_type) FROM links WHERE content_type = 'text/html'"

FIRST_DOWNLOAD_LINK = f"""
SELECT url, rule, min(position) AS position, arg_min(href, position) AS href
FROM (SELECT *, unnest([CASE WHEN {_IS_DOWNLOAD_BUTTON} THEN 'button' END,
                        CASE WHEN link_text[:5] = 'https' THEN 'https_text' END,
                        CASE WHEN instr(href, 'tmp_table_') > 0 THEN 'tmp_table' END]) AS rule
      FROM ({EXTRACT_LINKS}))
WHERE rule IS NOT NULL GROUP BY ALL"""

STATION_LINKS = f"WITH {_CRAWL_CTES} FROM followed"

FOLLOW_LINKS = f"""WITH {_CRAWL_CTES}
SELECT *, count(*) OVER (PARTITION BY station_id, csv_url) AS n_routes,
       count(DISTINCT station_id) OVER (PARTITION BY csv_url) AS n_stations
FROM routes"""

FETCH_FAILURES = f"""WITH {_CRAWL_CTES}
SELECT station_id, year, stage, url, http_status, count(*) AS n_requests
FROM requests LEFT JOIN web_responses USING (url) WHERE http_status IS DISTINCT FROM 200 GROUP BY ALL"""

RESUMABLE_FETCH = f"""WITH {_CRAWL_CTES}
SELECT url, http_status, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM (SELECT DISTINCT url FROM requests) LEFT JOIN web_responses USING (url)"""

CSV_COLUMN_PROFILE = f"""WITH {CSV_CTES},
cells AS (
    SELECT url, col_no, header, measure, line_no, trim(coalesce(cells[col_no], ''), ' ') AS cell
    FROM csv_columns LEFT JOIN (SELECT url, line_no, cells FROM csv_records WHERE line_no > 0) USING (url)
    WHERE content_type = 'text/csv')
SELECT url, col_no, header, measure, count(line_no) FILTER (cell IN ('', 'n/a', 'NaN')) AS n_missing,
       count({PARSE_NUMBER_TEMPLATE.format(m="cell")}) AS n_numeric, count(line_no) - n_missing - n_numeric AS n_text,
       CASE WHEN n_text > 0 THEN 'text' WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'integer'
            ELSE 'float' END AS kind
FROM cells GROUP BY 1, 2, 3, 4"""

_MEASURE_CELL_TEMPLATE = PARSE_NUMBER_TEMPLATE.format(m="cells[{m}_at]") + " AS {m}"

PARSE_CSV_PAYLOADS = f"""WITH {CSV_CTES}
SELECT url, line_no, date_text, time_text, {format_per_measure(QLD_MEASURES, _MEASURE_CELL_TEMPLATE)}
FROM csv_lines
JOIN (SELECT url, {format_per_measure(QLD_MEASURES, "min(col_no) FILTER (measure = '{m}') AS {m}_at")}
      FROM csv_columns GROUP BY 1) USING (url)
WHERE content_type = 'text/csv'"""

CSV_FOLDER_INGEST = f"SELECT * EXCLUDE (line_no) FROM ({PARSE_CSV_PAYLOADS})"

QLD_PORTAL_INGEST = f"""WITH {_CRAWL_CTES}, {CSV_CTES}
SELECT station_id, csv_url, ts, year(ts)::INT AS year, measure, value FROM routes JOIN csv_values ON url = csv_url"""

QLD_PORTAL_ANNUAL_REPORT = f"""WITH pollutants AS (
    FROM ({QLD_PORTAL_INGEST}) WHERE measure IN ('no2', 'so2', 'pm10', 'pm2_5', 'benzene', 'toluene', 'xylenes'))
{rounded_statistics_sql("pollutants")}"""
