"""Decoders that parse a spreadsheet file into named sheets of string cells. Corrupt files raise an exception."""

import csv
import datetime
import io
from collections.abc import Callable, Iterable

from airledger.sources.xls import decode_xls

# The name of the sheet that holds a station's readings.
DATA_SHEET = "worksheet1"

Grid = list[list[str | None]]
Decoder = Callable[[bytes], Iterable[tuple[str, Grid]]]


def _format_cell(cell: object) -> str:
    """Convert a cell to a string, using the export's formats for dates and times."""
    if isinstance(cell, datetime.date):
        return cell.strftime("%d/%m/%Y")
    if isinstance(cell, datetime.time):
        return cell.strftime("%H:%M")
    return str(cell)


def decode_excel(content: bytes) -> list[tuple[str, Grid]]:
    """Decode an Excel file. Executors need ``xlrd`` for ``.xls`` and ``openpyxl`` for ``.xlsx``."""
    import pandas as pd

    sheets = pd.read_excel(
        io.BytesIO(content), sheet_name=None, header=None, dtype=object, na_filter=False
    )
    return [
        (name, sheet.map(_format_cell).to_numpy().tolist())
        for name, sheet in sheets.items()
    ]


def decode_csv_export(content: bytes) -> list[tuple[str, Grid]]:
    """Decode a data sheet saved as UTF-8 CSV, including its title rows."""
    return [
        (
            DATA_SHEET,
            list(csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))),
        )
    ]


def decoder_named(name: str) -> Decoder:
    """Look up a decoder by name: ``xls`` for raw downloaded exports, ``excel`` for any spreadsheet, or ``csv``."""
    decoders = {"xls": decode_xls, "excel": decode_excel, "csv": decode_csv_export}
    if name not in decoders:
        raise ValueError(f"unknown decoder {name!r}; choose from {', '.join(decoders)}")
    return decoders[name]
