"""Request station exports through a network's download form.

A `FormSubmitter` takes a DataFrame from `build_export_requests` and returns at most one `RESULT_SCHEMA` row per
request, containing the site's response page.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from airledger.functions.literals import text, string_array_literal
from airledger.sources.store import latest_per_key
from airledger.sources.web import SUCCEEDED, HttpSession, Web
from airledger.sources.workbooks import WORKBOOK_YEARS, workbook_manifest

RESULT_SCHEMA = (
    "station_id bigint, year int, result_url string, http_status int, body string"
)

# Form field names: checkboxes for an hourly file export, checkboxes for the quantities, and the date range.
EXPORT_CHECKBOXES = ("Hourly", "Download data as file")
QUANTITY_CHECKBOXES = (
    "Wind direction",
    "Wind speed",
    "Air temperature",
    "Nitrogen dioxide",
    "PM10",
    "PM2.5",
    "Relative humidity",
    "Rainfall",
)
START_FIELD, END_FIELD = "Start date", "End date"

FormSubmitter = Callable[[DataFrame], DataFrame]


def _format_site_name(name_col: str) -> str:
    """Build a SQL expression converting a station name to the site's format, e.g. ``OsierPark`` to ``OSIER PARK``."""
    return rf"upper(regexp_replace({name_col}, r'(?<=\p{{Ll}})(?=\p{{Lu}})', ' '))"


def build_export_requests(
    stations_df: DataFrame,
    years: Sequence[int] = WORKBOOK_YEARS,
    quantities: Sequence[str] = QUANTITY_CHECKBOXES,
) -> DataFrame:
    """Build one request per workbook in the manifest, with its date range, quantities and ``form`` fields."""
    quantities = sorted(set(quantities))
    checkboxes = [
        *map(text, (*EXPORT_CHECKBOXES, *quantities)),
        _format_site_name("station_name"),
    ]
    checkbox_entries = ", ".join(f"{checkbox}, 'true'" for checkbox in checkboxes)
    return workbook_manifest(stations_df, years).selectExpr(
        "station_id",
        "year",
        "file_path",
        "concat('01/01/', year) AS start_text",
        "concat('01/01/', year + 1) AS end_text",
        f"{string_array_literal(quantities)} AS quantities",
        f"map({checkbox_entries}, {text(START_FIELD)}, start_text, {text(END_FIELD)}, end_text) AS form",
    )


def make_live_submitter(client: Web, url: str) -> FormSubmitter:
    """Create a submitter for the form at ``url``. Each submission fetches the page first to get session cookies."""

    def submit(session: HttpSession, request: dict) -> dict:
        session.send(url)
        response = session.send(url, dict(request["form"]))
        return {
            **request,
            "result_url": url,
            "http_status": response.http_status,
            "body": response.text(),
        }

    return lambda requests_df: client.exchange(requests_df, submit, RESULT_SCHEMA)


def make_replay_submitter(posts_df: DataFrame) -> FormSubmitter:
    """Create a submitter that replays recorded responses, matched on station, date range and quantities.

    If several responses match, use the latest with status 200, falling back to the latest overall.
    """
    join_keys = ["station_id", "start_text", "end_text", "quantities"]
    responses_df = posts_df.selectExpr(
        "* EXCEPT (quantities)",
        "sort_array(array_distinct(quantities)) AS quantities",
        f"{SUCCEEDED} AS succeeded",
    )
    deduplicated_df = latest_per_key(
        responses_df, join_keys, ["succeeded", "posted_at", "post_id"]
    )
    # Avoid a broadcast join: both response pages and requests are many times larger than their source tables.
    return (
        lambda requests_df: requests_df.hint("shuffle_hash")
        .join(deduplicated_df, join_keys)
        .selectExpr(
            "station_id", "year", "string(NULL) AS result_url", "http_status", "body"
        )
    )
