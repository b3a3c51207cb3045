"""Small input tables covering edge cases. All stations, pages and malformed values are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from airledger.networks import NETWORKS, NSW, QLD, Network
from airledger.sources.export_form import QUANTITY_CHECKBOXES
from airledger.sources.tables import SCHEMAS
from tests.support import make_arrow_table, at
from tests.xls_files import build_xls_file

PORTAL = "https://portal.example"
BUTTON_CSS_CLASSES = (
    "btn btn-primary resource-url-analytics resource-type-None resource-btn"
)
NOW = at("2024-06-01 12:00")

STATIONS = [
    (1, "Mill Creek", "qld", 1, PORTAL),
    (2, "Mill Creek North", "qld", 1, PORTAL),
    (3, "O'Hara & Café", "qld", 1, PORTAL),
    (4, "Mill Creek", "qld", None, PORTAL),
    (5, "50%_(x)", "qld", 2, "https://other.example"),
    (6, "Silent", "qld", 2, "https://gone.example"),
    (11, "Velmo", "nsw", 3, "/books/"),
    (12, "GrainSiding", "nsw", 3, "/books/"),
    (13, "Velmo", "nsw", 3, "/books/"),
    (14, "Odd", "nsw", None, "/books/"),
]

EDGE_CASE_DATES = [
    None,
    "",
    "31/02/2021",
    "29/02/2021",
    "29/2/2020",
    "2020-09-29",
    " 1/02/2019",
    "1 /02/2019",
    "01/02/19",
]
EDGE_CASE_DATES += [
    "01/02/2019\n",
    "٠١/02/2019",
    "1/1/0000",
    "00/01/2020",
    "01/13/2020",
    "+1/01/2020",
    "1/1/2020 1:00",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "24:00",
    "00:00",
    "0:00",
    "24:01",
    "9:30",
    "09:60",
    "9:5",
    " 9:00",
    "9:00 ",
    "09:00:00",
    "3 PM",
]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, -1.5, 360.0, 999.0]

# Monitoring periods that span New Year, a leap day, and both daylight saving transitions in Sydney.
START_DATES = [
    "2018-12-30",
    "2019-10-05",
    "2020-02-28",
    "2020-04-04",
    "2021-07-03",
    "2022-12-30",
    "2023-12-30",
]


def _generate_typical_value(
    name: str, hour: int, pm_scale: float, rng: random.Random
) -> float:
    if name == "wind_dir":
        return rng.choice([0, 11.25, 348.75, 360, -5, *range(0, 360, 17)])
    if name == "wind_speed":
        return rng.choice(
            [
                0,
                10 / 3.6,
                40 / 3.6,
                round(rng.weibullvariate(3, 2), 1),
                round(rng.uniform(0, 14), 1),
            ]
        )
    if name in ("pm10", "pm2_5"):
        return round(
            pm_scale * (1.2 + math.sin(hour / 5)) * (1 if name == "pm10" else 0.4)
            + rng.uniform(0, 6),
            1,
        )
    if name in ("no2", "so2", "nox", "o3"):
        return round(rng.uniform(0, 0.1), 3)
    return round(rng.uniform(0, 35), 1)


def _hourly_lines(network: Network, station_ids: list[int]) -> list[dict]:
    rng, lines = random.Random(network.name), []

    def add_file(station_id: int, loaded_at: datetime, rows: list[dict]) -> None:
        file_metadata = {
            "station_id": station_id,
            "file_id": len(lines) + 1,
            "loaded_at": loaded_at,
        }
        lines.extend(
            {**row, **file_metadata, "line_no": line_no}
            for line_no, row in enumerate(rows, start=1)
        )

    def format_timestamp(ts: datetime) -> dict:
        if network.hour_ending and ts.hour == 0:
            return {
                "date_text": f"{ts - timedelta(days=1):%d/%m/%Y}",
                "time_text": "24:00",
            }
        return {"date_text": f"{ts:%d/%m/%Y}", "time_text": f"{ts:%H:%M}"}

    for station_id in station_ids:
        measures = [
            name for name in network.names if name == "pm10" or rng.random() < 0.85
        ]
        for period_index, start in enumerate(map(at, START_DATES)):
            rows = []
            for hour in range(rng.choice([0, 20]), 72):
                if rng.random() < 0.05:
                    continue
                row = format_timestamp(start + timedelta(hours=hour))
                for name in measures:
                    typical_value = _generate_typical_value(
                        name, hour, 15 + 11 * ((period_index + hour // 24) % 4), rng
                    )
                    row[name] = rng.choice(
                        EDGE_CASE_VALUES[:7] if name == "pm10" else EDGE_CASE_VALUES
                    )
                    if rng.random() > 0.06:
                        row[name] = (
                            7.5
                            if name == "air_temp" and 30 <= hour < 39
                            else typical_value
                        )
                rows.append(row)
            add_file(station_id, start + timedelta(days=5), rows + rows[:3])
            revised_rows = [
                {**row, "pm10": rng.choice([None, 1.0, row["pm10"]])}
                for row in rows[5:12]
            ]
            add_file(
                station_id, start + timedelta(days=rng.choice([5, 400])), revised_rows
            )
        edge_case_rows = [
            {"date_text": d, "time_text": t}
            for d in EDGE_CASE_DATES
            for t in ("01:00", "24:00", None)
        ]
        edge_case_rows += [
            {"date_text": d, "time_text": t}
            for d in ("1/2/2019", "31/12/2023")
            for t in EDGE_CASE_TIMES
        ]
        add_file(
            station_id,
            NOW,
            [{**row, "pm10": 20.0, "no2": 9.0} for row in edge_case_rows],
        )

    threshold_rows = [
        {**format_timestamp(at(f"2021-03-01 0{hour}:00")), "pm10": 49.7 + hour / 10}
        for hour in range(1, 6)
    ]
    add_file(station_ids[0], NOW, threshold_rows)
    add_file(
        98,
        NOW,
        [
            format_timestamp(at("1969-12-31 22:00")),
            {**format_timestamp(at("2021-05-05 05:00")), "pm10": math.nan},
        ],
    )
    near_epoch_timestamps = [at("1969-12-31 21:30"), at("1970-01-01 02:00")]
    add_file(
        99,
        NOW,
        [
            {**format_timestamp(ts), "pm10": 3.0, "wind_speed": 2.0}
            for ts in near_epoch_timestamps
        ],
    )
    return lines + lines[100:140]


def _responses() -> list[tuple]:
    def make_catalog_url(year: int, base_url: str = PORTAL) -> str:
        return f"{base_url}/dataset/air-quality-monitoring-{year}"

    def make_resource_page(*filenames: str) -> str:
        return "".join(
            f'<a class="{BUTTON_CSS_CLASSES}" href="{PORTAL}/{name}"><i></i> Get</a>'
            for name in filenames
        )

    header = "Date,Time,PM10 (ug/m^3),Nitrogen Dioxide (ppm)"
    cells = [
        "7",
        " -1.5 ",
        "2e-3",
        "+3",
        ".5",
        "5.",
        "1e999",
        "NaN",
        "n/a",
        "<0.1",
        "1d",
        "0x1F",
        "\t4",
        "",
        '"8"',
    ]
    files = {
        "plain.csv": f"{header}\n"
        + "".join(f"1/1/2019,{n}:00,{cell},0.01\n" for n, cell in enumerate(cells)),
        "quoted.csv?v=2&raw=1": (
            '\N{BYTE ORDER MARK}"Remarks, free",Time,"PM10 (ug/m^3)",Date,PM10 (ug/m^3),PM10 (µg/m³)\r\n\r\n'
            '"span ""ok"", 1,2",01:00,5,02/01/2020,99,1\r\n"",02:00,"6",02/01/2020\r\n,24:00,7,02/01/2020,,,,,\r\n'
            ',03:00\r\n \r\nx,Time,PM10,Date\r\n"",02:00,"6",02/01/2020'
        ),
        "whole.csv": "Time,Date,Benzene (ppb),Ozone (ppm)\n0:00,31/12/2021,1,\n1:00,31/12/2021,-2,3\n",
        "no-time.csv": "Date,PM10 (ug/m^3)\n1/1/2019,4\n",
        "header-only.csv": header,
        "page.csv": "<html><body>Sign in, please</body></html>\n",
        "empty.csv": "",
        "null.csv": None,
    }
    pages = {
        make_catalog_url(2019): (
            '<a id="top"></a><a href="/r/0"><b>Mill</b> Creek hourly</a><a href="/r/0">Mill Creek, Mill Creek</a>'
            f"<A TITLE='a > b' HREF='{PORTAL}/r/1'>\n Mill Creek North </A><a href=/r/2>O&#39;Hara &amp; Café</a>"
            '<!-- <a href="/r/3">Mill Creek</a> --><script>x = \'<a href="/r/3">Mill Creek</a>\'</script>'
            '<a data-href="/r/3">Mill Creek</a><a href="/r/3" title="Mill Creek">mill creek</a><a href=""></a>'
            '<abbr href="/r/3">Mill Creek</abbr><a href="r/0">Mill Creek</a><a href="">Mill&nbsp;Creek</a>'
        ),
        make_catalog_url(2020): "".join(
            f'<a href="/r/{n}">Mill Creek North</a>' for n in [*range(3, 13), 10, 0]
        ),
        make_catalog_url(2021): None,
        make_catalog_url(2018): '<a href="/r/0">Mill Creek</a>',
        make_catalog_url(
            2023, "https://other.example"
        ): f'<a href="{PORTAL}/r/2">50%_(x)</a><a href="/r/2">50%a(x)</a>',
        **{
            f"{PORTAL}/r/{n}": make_resource_page(
                name.replace("&", "&amp;"), "plain.csv"
            )
            for n, name in enumerate(files)
        },
        f"{PORTAL}/r/8": f'<a class="{BUTTON_CSS_CLASSES}">Preview</a>'
        + make_resource_page("cut.csv"),
        f"{PORTAL}/r/9": (
            '<a class="btn" href="/tmp_table_1.xls">https://x</a><a class="" href="/tmpXtableX"> https</a>'
        ),
        f"{PORTAL}/r/10": make_resource_page("absent.csv"),
    }
    return [
        *((url, 200, "text/html", NOW, body) for url, body in pages.items()),
        *(
            (
                f"{PORTAL}/{name}",
                200,
                None if name == "whole.csv" else "text/csv",
                NOW,
                files[name],
            )
            for name in files
        ),
        (f"{PORTAL}/unlinked.csv", 200, "text/csv", NOW, files["whole.csv"]),
        (f"{PORTAL}/cut.csv", 206, "text/csv", NOW, f"{header}\n1/1/2019,1:00,4"),
        (f"{PORTAL}/r/11", 404, "text/html", NOW, make_resource_page("plain.csv")),
        (make_catalog_url(2022), None, None, NOW, '<a href="/r/0">Mill Creek</a>'),
    ]


def make_sheet(
    header: list | None, *rows: list | None, name: str | None = "worksheet1"
) -> dict:
    """Build a worksheet with two title rows above the header."""
    return {"sheet_name": name, "grid": [["Hourly averages"], [], header, *rows]}


def _workbooks() -> list[tuple]:
    def make_header(station: str, *measure_codes: str) -> list[str]:
        return [
            "Date",
            "Time",
            *(f"{station} {code} 1h average [unit]" for code in measure_codes),
        ]

    full_header = make_header(
        "VELMO", "WDR", "WSP", "TEMP", "NO2", "PM10", "PM2.5", "RAIN", "OZONE"
    )
    new_year_row = [
        "31/12/2019",
        "24:00",
        "10",
        "2.5",
        "20",
        "2.0",
        "n/a",
        None,
        "1.5",
        "3",
    ]
    workbooks = {
        "Velmo_2018-2019.xls": [
            make_sheet(full_header, name="Worksheet1"),
            make_sheet(full_header, new_year_row, name=None),
        ],
        "Velmo_2019-2020.xls": [
            make_sheet(["Notes"], ["x"], name="notes"),
            make_sheet(
                full_header,
                ["1/1/2019", "9:00", "350", "0.0", "30", "1.0", " 12 ", "4", "0", "1"],
                ["01/01/2019", "09:00", "", "-0.0", "10.125", "1e999", "NaN", "4"],
                [
                    "01/07/2019",
                    "15:00",
                    "-5",
                    "11.2",
                    "30",
                    "1",
                    "2",
                    "3",
                    "-0.2",
                    "1",
                    "surplus",
                ],
                ["01/03/2019", "03:00", "90", "-1"],
                new_year_row,
                [],
                None,
                ["Footer"],
            ),
            make_sheet(full_header, ["02/02/2019", "01:00", "1"]),
        ],
        "Velmo_2020-2021.xls": [
            make_sheet(
                [*reversed(full_header[:-1]), None, "Time"],
                [*reversed(new_year_row[:-1]), "unknown", "05:00"],
                ["1.50", "", "-", "2", "20.0", "2.5", "10", "24:00", "31/12/2019"],
                ["9", "", "-", "2", "20.0", "2.5", "10", "24:00", "31/12/2019"],
            )
        ],
        "Velmo_2020-2021 (1).xls": [
            make_sheet(full_header, ["03/03/2020", "01:00", "1"])
        ],
        "Velmo_2023-2024.xls": [
            make_sheet(make_header("VELMO", "PM10"), ["31/12/2023", "24:00", "5"])
        ],
        "GrainSiding_2019-2020.xls": [
            make_sheet(
                make_header("GRAIN SIDING", "RAIN", "OZONE"),
                ["1/1/2019", "1:00", "1", "2"],
            )
        ],
        "GrainSiding_2020-2021.xls": [
            make_sheet(make_header("GRAIN SIDING", "OZONE"), ["1/1/2020", "1:00", "2"])
        ],
        "GrainSiding_2021-2022.xls": [
            make_sheet(
                ["Date", "Time", "SO2", "Benzene", "SO2", "pm10", "", "Date", "OZONE"],
                ["1/1/2022", "1:00", "0.01", "2", "9", "9", "9", "9"],
                ["1/1/2022", "1:00", "0.01", "2", "8", "8", "8", "8", "0"],
            )
        ],
        "GrainSiding_2022-2023.xls": [
            make_sheet(
                ["Benzene", "SO2", "Time", "Date"], ["2.0", ".01", "1:00", "1/1/2022"]
            )
        ],
        "Odd_2018-2019.xls": None,
        "Odd_2019-2020.xls": [],
        "Odd_2020-2021.xls": [None, {"sheet_name": "worksheet1", "grid": None}],
        "Odd_2021-2022.xls": [
            {
                "sheet_name": "worksheet1",
                "grid": [["Title"], full_header, new_year_row, new_year_row],
            }
        ],
        "Odd_2022-2023.xls": [make_sheet(full_header)],
        "Odd_2023-2024.xls": [make_sheet(None, new_year_row)],
    }
    return [(f"/books/{name}", NOW, sheets) for name, sheets in workbooks.items()]


def _export_posts() -> list[tuple]:
    def make_export_page(name: str) -> str:
        return f'<a href="{PORTAL}/tmp_table_0.zip">Archive</a><a href="{PORTAL}/{name}">{PORTAL}/{name}</a>'

    all_quantities = list(QUANTITY_CHECKBOXES)
    posts = [
        (11, 2018, "01/01/2019", all_quantities[:1], 200, make_export_page("first")),
        (11, 2018, "01/07/2018", all_quantities, 200, make_export_page("first")),
        (11, 2018, "01/01/2019", None, 200, make_export_page("first")),
        (11, 2019, "01/01/2020", all_quantities, 200, make_export_page("first")),
        (
            11,
            2019,
            "01/01/2020",
            [*reversed(all_quantities), "PM10"],
            200,
            make_export_page("revised"),
        ),
        (11, 2019, "01/01/2020", all_quantities, 503, make_export_page("first")),
        (11, 2020, "01/01/2021", all_quantities, 200, make_export_page("cut")),
        (11, 2021, "01/01/2022", all_quantities, 200, make_export_page("page")),
        (
            11,
            2022,
            "01/01/2023",
            all_quantities,
            200,
            '<a href="/tmp_table_1">Save</a>',
        ),
        (11, 2023, "01/01/2024", all_quantities, 200, None),
        (12, 2019, "01/01/2020", all_quantities, None, None),
        (12, 2020, "01/01/2021", all_quantities, 200, make_export_page("first")),
        (None, 2019, "01/01/2020", all_quantities, 200, make_export_page("first")),
    ]
    return [
        (n, NOW, station_id, f"01/01/{year}", *rest)
        for n, (station_id, year, *rest) in enumerate(posts)
    ]


def _export_files() -> list[tuple]:
    def make_workbook(pm10: float) -> bytes:
        rows = [
            ["31/12/2019", "24:00", pm10, "2.5"],
            ["31/12/2019", "24:00", str(pm10), 2.5],
            ["End", None, math.inf],
        ]
        return build_xls_file(
            {"worksheet1": [["Title"], [], ["Date", "Time", "X PM10", "X WSP"], *rows]}
        )

    contents = {
        "first": make_workbook(1.0),
        "revised": make_workbook(-2.5),
        "cut": make_workbook(3.0)[:-9],
        "page": b"<html>",
        "none": None,
    }
    return [
        (f"{PORTAL}/{name}", 200, "text/html", NOW, content)
        for name, content in contents.items()
    ]


def _requests() -> list[tuple]:
    rng = random.Random(1)
    station_ids = [1, 1, 2, 3, 6, 11, 77, 99, None]
    years = [None, [], [None], [2019], [2019, 2019, None, 2020], [2023, 2024, 1999]]
    groups = [
        None,
        [],
        [None],
        ["dust"],
        ["voc", "wind", "voc"],
        ["Dust"],
        ["dust ", None, "wind", "x", "x"],
    ]
    periods = [None, "year", "24hr", "1hr", "1HR", "week", ""]
    return [
        (n, NOW, *map(rng.choice, (station_ids, years, groups, periods)))
        for n in range(300)
    ]


def settings_tables() -> dict[str, list]:
    """Return the ``measure_headers`` and ``criteria`` rows for the built-in networks."""
    return {
        "measure_headers": [
            (m.header, network.name, rank, m.name, "unit", m.factor, m.group)
            for network in NETWORKS
            for rank, m in reversed(list(enumerate(network.measures)))
        ],
        "criteria": [
            (n.name, limit.measure, limit.period, limit.criterion)
            for n in NETWORKS
            for limit in n.limits
        ],
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list]) -> None:
    """Write every input table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )


def write_edge_case_tables(data_dir: Path) -> None:
    """Write the edge-case dataset to ``data_dir``."""
    rows_by_table = settings_tables()
    rows_by_table["criteria"] += [
        ("qld", "pm10", "week", 1),
        ("nsw", "wind_speed", "1hr", 30),
        ("vic", "no2", "1hr", 1),
    ]
    rows_by_table |= {
        "stations": STATIONS,
        "qld_hourly": _hourly_lines(QLD, [1, 2, 3, 4, 5, 77]),
        "nsw_hourly": _hourly_lines(NSW, [11, 12, 13, 14, 78]),
        "web_responses": _responses(),
        "nsw_workbooks": _workbooks(),
        "nsw_export_posts": _export_posts(),
        "nsw_export_files": _export_files(),
        "report_requests": _requests(),
    }
    write_tables(data_dir, rows_by_table)
