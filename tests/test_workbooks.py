"""Tests for ingesting workbooks and workbook folders. All files are synthetic."""

import csv
import datetime
from pathlib import Path

import pandas as pd
import pytest

from airledger.jobs import workbooks as jobs
from airledger.plans import workbooks as plans
from airledger.sources import decoders
from airledger.sources.store import Table
from airledger.sources.tables import SCHEMAS
from airledger.sources.workbooks import read_workbook_folder
from tests.awkward import write_tables
from tests.support import (
    assert_rows_equal,
    at,
    make_dataframe,
    collect_sorted_rows,
    stored,
)


def test_invalid_workbooks_and_rows_are_reported_with_reasons(spark, awkward, output):
    plans.nsw_workbook_ingest(
        spark, awkward, years=[2018, 2019, 2020, 2021], output=output
    )
    assert_rows_equal(
        stored(spark, output, "skipped_workbooks")
        .where("station_id != 13")
        .select("station_id", "year", "state"),
        [
            (11, 2018, "no_sheet"),
            (12, 2018, "absent"),
            (12, 2019, "ambiguous_header"),
            (14, 2018, "corrupt"),
            (14, 2019, "no_sheet"),
            (14, 2020, "no_header"),
        ],
    )
    unreadable_df = stored(spark, output, "unreadable_rows").where("station_id = 11")
    assert dict(collect_sorted_rows(unreadable_df, "row_no", "reason")) == {
        9: "missing_date",
        10: "missing_date",
        11: "missing_time",
    }


def test_climate_tables_are_written_as_csv_with_two_decimals(spark, awkward, output):
    plans.nsw_workbook_climate_report(
        spark, awkward, ["Velmo"], climate_years=[2019], output=output
    )
    (folder,) = Table(spark, f"{output}/climate_text").locations()
    assert {path.name for path in Path(folder).glob("statistic=*")} == {
        "statistic=max_temp",
        "statistic=min_temp",
        "statistic=rain",
    }
    files = Path(folder).glob("statistic=max_temp/*.csv")
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert {
        (row["jan"], row["feb"], row["annual"], row["max_months"]) for row in rows
    } == {("30.00", "", "30.00", "Jan,Jul")}


def test_calms_table_includes_slices_without_wind_rose(spark, awkward, output):
    wind_roses = plans.nsw_workbook_wind_report(
        spark, awkward, months=[3], hours=[3], output=output
    )
    assert wind_roses.where("slice = 'Mar 03'").isEmpty()
    calms = stored(spark, output, "calms").where("station_id = 11 AND slice = 'Mar 03'")
    assert_rows_equal(calms, [(11, "Mar 03", 1, 0, 0.0)])


@pytest.fixture
def export_folder(tmp_path):
    folder = tmp_path / "exports é"
    folder.mkdir()
    header = "Hourly averages\n\nDate,Time,VELMO WSP 1h average [m/s]\n"
    (folder / "Vel mo_2019-2020.xls").write_text(
        f"{header}31/12/2019,23:00,0\n31/12/2019,24:00,2.5\n"
    )
    (folder / "Vel mo_2020-2021.xls").write_text(f"{header}31/12/2019,24:00,2.5\n")
    (folder / "Vel mo_2021-2022.xls").write_bytes(b"\xff\xfe damaged on purpose")
    return folder


def test_ingests_workbook_folder_end_to_end(spark, export_folder, output):
    workbooks_df = read_workbook_folder(
        spark, str(export_folder), decoders.decode_csv_export
    )
    stations = make_dataframe(
        spark, SCHEMAS["stations"], [(1, "Vel mo", "nsw", None, f"{export_folder}/")]
    )
    readings = jobs.ingest_workbooks(
        stations, workbooks_df, [2019, 2020, 2021, 2022], output
    )
    assert_rows_equal(
        readings.select("ts", "wind_speed_kmh"),
        [(at("2019-12-31 23:00"), 0.0), (at("2020-01-01"), 9.0)],
    )
    assert collect_sorted_rows(
        stored(spark, output, "skipped_workbooks"), "year", "state"
    ) == [(2021, "corrupt")]

    assert jobs.tabulate_cells(workbooks_df, output).count() == 9
    ((name, error),) = collect_sorted_rows(
        stored(spark, output, "unreadable_files"), "file_name", "error"
    )
    assert name == "Vel mo_2021-2022.xls" and error.startswith("UnicodeDecodeError")


def test_missing_decoder_library_raises_instead_of_marking_files_corrupt(
    spark, export_folder
):
    def decoder(content):
        raise ImportError("the spreadsheet library is absent")

    with pytest.raises(Exception, match="spreadsheet library is absent"):
        read_workbook_folder(spark, str(export_folder), decoder).collect()


def test_decode_excel_converts_cells_to_export_format_strings(monkeypatch):
    cells = pd.DataFrame(
        [[datetime.datetime(2019, 2, 1), datetime.time(1), "24:00", 2.5, ""]],
        dtype=object,
    )
    monkeypatch.setattr(pd, "read_excel", lambda *args, **kwargs: {"worksheet1": cells})
    assert decoders.decode_excel(b"") == [
        ("worksheet1", [["01/02/2019", "01:00", "24:00", "2.5", ""]])
    ]


def test_ingests_multiple_roots_and_decodes_only_requested_files(
    spark, tmp_path, output, monkeypatch
):
    template = "\n\nDate,Time,PM10\n1/1/2019,1:00,{}\n"
    files = {
        "north/A_2019-2020.xls": template.format(1),
        "south/A_2019-2020.xls": template.format(2),
    }
    files |= {
        "south/A_2020-2021.xls": "",
        "south/A_2019-2020 (1).xls": "unwanted",
        "A_2019-2020.xls": "unwanted",
    }
    for name, content in files.items():
        (tmp_path / "exports" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "exports" / name).write_text(content)
    stations = [
        (n, "A", "nsw", None, f"{tmp_path}/exports/{root}/")
        for n, root in enumerate(["north", "south"], 1)
    ]
    write_tables(tmp_path, {"stations": stations})

    def decoder(content):
        if content == b"unwanted":
            raise MemoryError("a file was decoded that no station asked for")
        return decoders.decode_csv_export(content)

    monkeypatch.setattr(plans, "decoder_named", lambda name: decoder)
    options = {
        "years": [2019, 2020, 2021],
        "folder": f"{tmp_path}/exports",
        "output": output,
    }
    readings = plans.nsw_workbook_ingest(spark, str(tmp_path), **options)
    assert collect_sorted_rows(readings, "station_id", "pm10") == [(1, 1.0), (2, 2.0)]
    assert collect_sorted_rows(
        stored(spark, output, "skipped_workbooks"), "station_id", "state"
    ) == [(1, "absent"), (2, "corrupt")]


def test_empty_file_is_reported_as_corrupt(spark, export_folder, output):
    (export_folder / "no bytes 100%.xls").touch()
    jobs.tabulate_cells(
        read_workbook_folder(spark, str(export_folder), decoders.decode_csv_export),
        output,
    )
    assert ("no bytes 100%.xls", "corrupt") in collect_sorted_rows(
        stored(spark, output, "unreadable_files"), "file_name", "state"
    )


def test_additional_measures_are_mapped_converted_filtered_and_summarised(
    spark, awkward, output
):
    options = {
        "years": [2021, 2022, 2023],
        "groups": ["dust"],
        "tokens": ["OZONE=o3:21.4:dust"],
        "output": output,
    }
    values = plans.nsw_workbook_all_measures(spark, awkward, ["GrainSiding"], **options)
    assert_rows_equal(
        values.select("measure", "value"), [("SO2", 26.2), ("SO2", 26.2), ("o3", 0.0)]
    )
    assert_rows_equal(
        stored(spark, output, "statistics"),
        [(12, 2022, "SO2", *[26.2] * 5), (12, 2022, "o3", *[0.0] * 5)],
    )
