import csv
import re
from pathlib import Path

import pytest

from airledger import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_saves_result_with_given_options(awkward, output, capsys):
    options = [
        "--network",
        "nsw",
        "--period",
        "1hr",
        "--groups",
        "wind",
        "--save",
        output,
        "--format",
        "csv",
    ]
    cli.main(["yearly_summary", awkward, *options])
    files = Path(capsys.readouterr().out.strip()).glob("*.csv")
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert list(rows[0]) == [
        "station_id",
        "year",
        "wind_dir",
        "wind_dir_90",
        "wind_speed_kmh",
        "wind_speed_kmh_90",
    ]


def test_station_and_year_options_filter_report(awkward, capsys):
    cli.main(["annual_mean", awkward, "--station-ids", "77", "--years", "2020"])
    assert re.findall(r"^\|(\d+) *\|(\d+)", capsys.readouterr().out, re.MULTILINE) == [
        ("77", "2020")
    ]


def test_previews_result_by_default(awkward, capsys):
    cli.main(["transpose_summary", awkward, "--years", "2020", "2021"])
    assert "|y2020" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [["--help"], ["nsw_workbook_wind_report", "--help"]]
)
def test_help_describes_the_queries(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "wind roses" in " ".join(capsys.readouterr().out.split())
