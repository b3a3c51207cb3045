"""Tests for the export form and XLS decoding. All files, pages and HTTP responses are synthetic."""

from pathlib import Path
from struct import pack

import pytest

from airledger.jobs.exports import get_download_folder
from airledger.networks import NSW
from airledger.plans import workbooks as plans
from airledger.plans import workbooks_sql
from airledger.sources import export_form, web
from airledger.sources.files import relative_path_expr
from airledger.sources.xls import decode_xls
from tests.awkward import NOW, settings_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_dataframe,
    collect_sorted_rows,
    sql_rows,
    stored,
)
from tests.xls_files import record, build_xls_file


@pytest.mark.parametrize(("n_rows", "record_bytes"), [(1, 8224), (1, 16), (200, 37)])
def test_decodes_strings_and_numbers_from_small_and_continued_streams(
    n_rows, record_bytes
):
    rows = [
        [f"hour {n} in µg/m³ — long enough to be cut", n / 3, None, ""]
        for n in range(n_rows)
    ]
    decoded = decode_xls(
        build_xls_file(
            {"notes": [], "worksheet1": [["Title"], [], *rows]}, record_bytes
        )
    )
    expected = [[text, repr(number), None, ""] for text, number, _, _ in rows]
    assert decoded == [("notes", []), ("worksheet1", [["Title"], [], *expected])]


def test_decodes_rk_and_mulrk_records():
    rk_record = record(0x27E, pack("<HHHi", 0, 0, 0, -7 << 2 | 2))
    mulrk_record = record(
        0xBD, pack("<HHHiHIH", 0, 1, 0, 1234 << 2 | 3, 0, 0xBFF80000, 2)
    )
    assert decode_xls(build_xls_file({"s": [[rk_record, mulrk_record]]})) == [
        ("s", [["-7.0", "12.34", "-1.5"]])
    ]


@pytest.mark.parametrize("kept", [0, 7, 600, -512, -1])
def test_rejects_truncated_file(kept):
    with pytest.raises(ValueError):
        decode_xls(build_xls_file({"worksheet1": [[1.0]] * 400})[:kept])


def test_relative_path_prevents_path_traversal(spark):
    expected = {
        "/files/a/b.xls": "a/b.xls",
        "/x/a.xls": "x/a.xls",
        "s3a://b/a.xls": "b/a.xls",
        "/../..a/..": "_/..a/_",
    }
    paths_df = make_dataframe(spark, "path string", [(path,) for path in expected])
    assert (
        dict(
            collect_sorted_rows(
                paths_df.selectExpr("path", relative_path_expr("/files/", "path"))
            )
        )
        == expected
    )


def test_exports_are_requested_in_full_stored_once_and_ingested(
    spark, tmp_path, output, monkeypatch
):
    post_log = tmp_path / "posts.log"
    checkboxes = ["OSIER PARK", *export_form.QUANTITY_CHECKBOXES]
    workbook = build_xls_file(
        {
            "worksheet1": [
                [],
                [],
                ["Date", "Time", "OSIER PARK WSP"],
                ["31/12/2019", "24:00", 2.5],
            ]
        }
    )

    class FakeSite:
        def send(self, url, form=None):
            if form is None:
                content = {
                    "2019.xls": workbook,
                    "2023.xls": b"<html>",
                    "2024.xls": workbook[:-100],
                }.get(url[-8:])
                return (
                    web.HttpResponse(200, None, content)
                    if content
                    else web.HttpResponse(404)
                )
            with post_log.open("a") as file:
                file.write(f"{form['Start date']}\n")
            year = form["Start date"][-4:]
            if (
                any(form.get(checkbox) != "true" for checkbox in checkboxes)
                or year == "2022"
            ):
                return web.HttpResponse(500)
            page = (
                "No rows"
                if year == "2021"
                else f'<a href="/help">?</a><a href="/tmp_table_{year}.xls">Save</a>'
            )
            return web.HttpResponse(200, "text/html", page.encode())

    client = web.Web(2, FakeSite)
    monkeypatch.setattr(web, "Web", lambda connections: client)
    write_tables(tmp_path, {"stations": [(1, "OsierPark", "nsw", None, "/books/")]})
    options = {
        "years": range(2019, 2026),
        "form_url": "https://f.example/form",
        "output": output,
    }
    plans.nsw_export_download(spark, str(tmp_path), **options)
    readings_df = plans.nsw_export_ingest(spark, str(tmp_path), **options)

    assert len(export_form.QUANTITY_CHECKBOXES) == len(NSW.measures)
    assert collect_sorted_rows(readings_df, "ts", "year", "wind_speed_kmh") == [
        (at("2020-01-01"), 2020, 9.0)
    ]
    assert (
        Path(get_download_folder(output), "books/OsierPark_2019-2020.xls").read_bytes()
        == workbook
    )
    assert (
        post_log.read_text().count("2019") == 1
        and post_log.read_text().count("2020") == 2
    )
    assert collect_sorted_rows(
        stored(spark, output, "skipped_workbooks").filter("state = 'corrupt'"), "year"
    ) == [(2024,)]
    assert dict(
        collect_sorted_rows(stored(spark, output, "exports"), "year", "state")
    ) == {
        2019: "stored",
        2020: "download_failed",
        2021: "no_link",
        2022: "form_failed",
        2023: "not_a_workbook",
        2024: "stored",
    }


def test_recorded_response_is_used_only_for_matching_form_data(spark, awkward):
    exports_df = plans.nsw_export_download(spark, awkward).filter("station_id = 11")
    assert_rows_equal(
        exports_df.selectExpr(
            "year", "state", "substring_index(download_url, '/', -1)"
        ),
        [
            (2018, "form_failed", None),
            (2019, "stored", "revised"),
            (2020, "stored", "cut"),
            (2021, "not_a_workbook", "page"),
            (2022, "download_failed", "tmp_table_1"),
            (2023, "no_link", None),
        ],
    )


def test_export_ingest_matches_workbook_ingest_sql(spark, data_dir, tmp_path):
    def try_decode_sheets(content: bytes) -> list[dict] | None:
        try:
            return [
                {"sheet_name": name, "grid": grid} for name, grid in decode_xls(content)
            ]
        except ValueError:
            return None

    downloads_sql = f"({workbooks_sql.NSW_EXPORT_DOWNLOAD}) JOIN nsw_export_files ON url = download_url"
    files = sql_rows(
        data_dir,
        f"SELECT file_path, content FROM {downloads_sql} WHERE state = 'stored'",
    )
    workbooks = [(path, NOW, try_decode_sheets(content)) for path, content in files]
    stations = sql_rows(data_dir, "FROM stations")
    write_tables(
        tmp_path, settings_tables() | {"stations": stations, "nsw_workbooks": workbooks}
    )
    readings_df = plans.nsw_export_ingest(spark, data_dir)
    assert not readings_df.isEmpty()
    assert_matches_sql(
        readings_df,
        str(tmp_path),
        f"SELECT * EXCLUDE (season) FROM ({workbooks_sql.NSW_WORKBOOK_INGEST})",
    )
