"""Build synthetic binary Excel (.xls) workbooks following the public format specification."""

from struct import pack

from airledger.sources.xls import SIGNATURE

_END = 0xFFFFFFFE
_FREE = 0xFFFFFFFF
_TABLE = 0xFFFFFFFD


def record(record_type: int, data: bytes = b"") -> bytes:
    """Pack a single BIFF record for a workbook stream."""
    return pack("<HH", record_type, len(data)) + data


def _build_shared_string_table(strings: list[str], max_record_bytes: int) -> bytes:
    """Build the SST record, overflowing into CONTINUE records. Encode each chunk as ASCII if possible, else UTF-16."""
    payloads = [pack("<II", len(strings), len(strings))]
    for text in strings:
        if len(payloads[-1]) + 5 > max_record_bytes:
            payloads.append(b"")
        payloads[-1] += pack("<H", len(text))
        while True:
            max_chars = (max_record_bytes - len(payloads[-1]) - 1) // 2
            chunk, text = text[:max_chars], text[max_chars:]
            payloads[-1] += (
                b"\0" + chunk.encode()
                if chunk.isascii()
                else b"\1" + chunk.encode("utf-16-le")
            )
            if not text:
                break
            payloads.append(b"")
    return record(0xFC, payloads[0]) + b"".join(
        record(0x3C, payload) for payload in payloads[1:]
    )


def _build_workbook_stream(
    sheets: dict[str, list[list]], max_record_bytes: int
) -> bytes:
    strings = list(
        dict.fromkeys(
            c
            for rows in sheets.values()
            for row in rows
            for c in row
            if isinstance(c, str)
        )
    )

    def pack_cell(row: int, column: int, value: str | float | bytes | None) -> bytes:
        if isinstance(value, str):
            return record(0xFD, pack("<HHHI", row, column, 0, strings.index(value)))
        return (
            record(0x203, pack("<HHHd", row, column, 0, value))
            if isinstance(value, float)
            else value or b""
        )

    def build_substream(records: bytes) -> bytes:
        return record(0x809, bytes(16)) + records + record(0x0A)

    def build_globals(offsets: list[int]) -> bytes:
        sheet_records = (
            record(0x85, pack("<I2xBx", offset, len(name)) + name.encode())
            for name, offset in zip(sheets, offsets)
        )
        return build_substream(
            b"".join(sheet_records)
            + _build_shared_string_table(strings, max_record_bytes)
        )

    substreams = [
        build_substream(
            b"".join(
                pack_cell(r, c, value)
                for r, row in enumerate(rows)
                for c, value in enumerate(row)
            )
        )
        for rows in sheets.values()
    ]
    globals_size = len(build_globals([0] * len(sheets)))
    return build_globals(
        [globals_size + sum(map(len, substreams[:n])) for n in range(len(substreams))]
    ) + b"".join(substreams)


def _build_sector_chain(start_sector: int, n_sectors: int) -> list[int]:
    return [*range(start_sector + 1, start_sector + n_sectors), _END]


def _pack_allocation_table(entries: list[int], size: int = 128) -> bytes:
    return pack(f"<{size}I", *entries, *[_FREE] * (size - len(entries)))


def _pack_directory_entry(name: str, start_sector: int, stream_size: int) -> bytes:
    return pack(
        "<64sH50xII4x",
        name.encode("utf-16-le"),
        2 * len(name) + 2,
        start_sector,
        stream_size,
    )


def build_xls_file(
    sheets: dict[str, list[list]], max_record_bytes: int = 8224
) -> bytes:
    """Build an .xls file of up to 60 kB from string, float or raw record cells. Small workbooks use mini sectors."""
    stream = _build_workbook_stream(sheets, max_record_bytes)
    n_sectors = -(-len(stream) // 512)
    use_mini_stream = len(stream) < 4096
    header = (
        SIGNATURE
        + pack("<16x5H10x2I4x5I", 62, 3, 0xFFFE, 9, 6, 1, 1, 4096, 2, 1, _END, 0)
        + _pack_allocation_table([0], 109)
    )
    directory = _pack_directory_entry(
        "Root Entry", 3, 512 * n_sectors
    ) + _pack_directory_entry("Workbook", 0 if use_mini_stream else 3, len(stream))
    mini_fat = _pack_allocation_table(
        _build_sector_chain(0, -(-len(stream) // 64)) if use_mini_stream else []
    )
    fat = _pack_allocation_table(
        [_TABLE, _END, _END, *_build_sector_chain(3, n_sectors)]
    )
    return (
        header
        + fat
        + directory.ljust(512, b"\0")
        + mini_fat
        + stream.ljust(512 * n_sectors, b"\0")
    )
