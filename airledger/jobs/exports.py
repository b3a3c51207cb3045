"""Download yearly station workbooks through a network's export form."""

from pyspark.sql import DataFrame

from airledger.functions.html import resolve_url
from airledger.operators.joins import join_payloads
from airledger.session import checkpoint
from airledger.sources import links, xls
from airledger.sources.export_form import FormSubmitter
from airledger.sources.files import relative_path_expr, save_named_files
from airledger.sources.store import KeyedTable
from airledger.sources.web import SUCCEEDED, Fetcher

_EXPORT = ["station_id", "year"]

# Workbook URL on the result page: prefer the link whose text is a URL, and fall back to the temporary table link.
_DOWNLOAD_URL = resolve_url(
    f"coalesce({links.first_link('https_text')}, {links.first_link('tmp_table')}).href",
    "regexp_extract(coalesce(result_url, ''), r'^[^/]*//[^/]*', 0)",
)
_STATE = """CASE WHEN NOT result_status <=> 200 THEN 'form_failed' WHEN download_url IS NULL THEN 'no_link'
    WHEN NOT download_status <=> 200 THEN 'download_failed' WHEN file_name IS NULL THEN 'not_a_workbook'
    ELSE 'stored' END"""


def get_download_folder(output: str) -> str:
    """Return the folder where `download_exports` saves workbooks. The workbook jobs take it as ``folder``."""
    return f"{output}/files"


def _download_workbooks(
    form_results: DataFrame, fetch: Fetcher, folder: str
) -> DataFrame:
    """Download each result's link and add the HTTP status, plus the saved file's name and size for workbooks."""
    responses = fetch(
        form_results.filter("download_url IS NOT NULL").selectExpr(
            "download_url AS url"
        )
    )
    responses = responses.withColumnRenamed("url", "download_url")
    workbooks = responses.filter(
        f"{SUCCEEDED} AND startswith(binary(body), X'{xls.SIGNATURE.hex()}')"
    )
    files = join_payloads(form_results, workbooks, "download_url").selectExpr(
        *_EXPORT,
        f"{relative_path_expr(folder, 'file_path')} AS file_name",
        "bigint(octet_length(body)) AS n_bytes",
        "binary(body) AS content",
    )
    statuses = responses.selectExpr("download_url", "http_status AS download_status")
    return form_results.join(statuses, "download_url", "left").join(
        save_named_files(files, folder), _EXPORT, "left"
    )


def download_exports(
    requests: DataFrame, submit_form: FormSubmitter, fetch: Fetcher, output: str
) -> DataFrame:
    """Submit export requests, follow each result's link and save the workbooks under their stations' paths.

    Return the ``exports`` table with the state of each request. A download is ``stored`` if it has status 200 and
    starts with the XLS file signature, regardless of content type. A rerun retries only requests not yet stored.
    """
    exports = KeyedTable(requests.sparkSession, f"{output}/exports", _EXPORT)
    if exports.exists():
        requests = requests.join(
            exports.read().filter("state = 'stored'"), _EXPORT, "left_anti"
        )
    pages = links.parse_pages(submit_form(requests)).selectExpr(
        *_EXPORT, "http_status AS result_status", f"{_DOWNLOAD_URL} AS download_url"
    )
    form_results = checkpoint(
        requests.select(*_EXPORT, "file_path").join(pages, _EXPORT, "left")
    )
    exports.upsert(
        _download_workbooks(
            form_results, fetch, get_download_folder(output)
        ).selectExpr(
            *_EXPORT,
            "file_path",
            f"{_STATE} AS state",
            "result_status",
            "download_url",
            "download_status",
            "file_name",
            "n_bytes",
        )
    )
    return exports.read()
