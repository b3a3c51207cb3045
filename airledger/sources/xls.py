"""Decode the text and numeric cells of a binary ``.xls`` file, the only cell types in a station export.

Follows the public specifications MS-CFB (the container) and MS-XLS (BIFF8 records). Formulas and
date formats aren't interpreted; use `decoders.decode_excel` for manually edited files.
"""

from collections.abc import Iterator
from struct import iter_unpack, unpack, unpack_from

SIGNATURE = bytes.fromhex("D0CF11E0A1B11AE1")

_MAX_REGULAR_SECTOR = 0xFFFFFFFA
_EOF = 0x0A
_CONTINUE = 0x3C
_SHEET = 0x85
_MULRK = 0xBD
_SST = 0xFC
_LABELSST = 0xFD
_NUMBER = 0x203
_RK = 0x27E


def _read_exact(data: bytes, start: int, size: int) -> bytes:
    if start + size > len(data):
        raise ValueError("the file is cut off")
    return data[start : start + size]


def _numbers(data: bytes) -> list[int]:
    return [number for (number,) in iter_unpack("<I", data)]


def _read_sector_chain(
    sectors: bytes, sector_size: int, fat: list[int], sector: int
) -> bytes:
    chunks = []
    while sector <= _MAX_REGULAR_SECTOR:
        if len(chunks) * sector_size > len(sectors):
            raise ValueError("a chain of sectors runs in a circle")
        chunks.append(_read_exact(sectors, sector * sector_size, sector_size))
        sector = fat[sector]
    return b"".join(chunks)


def _workbook_stream(content: bytes) -> bytes:
    if not content.startswith(SIGNATURE):
        raise ValueError("not an .xls file")
    (
        sector_shift,
        directory_sector,
        mini_stream_cutoff,
        mini_fat_sector,
        difat_sector,
        num_difat_sectors,
    ) = unpack_from("<H16xI4xII4xII", content, 30)
    sector_size = 1 << sector_shift
    sectors, difat = content[sector_size:], _numbers(_read_exact(content, 76, 436))
    for _ in range(min(num_difat_sectors, len(sectors) // sector_size)):
        *difat_entries, difat_sector = _numbers(
            _read_exact(sectors, difat_sector * sector_size, sector_size)
        )
        difat += difat_entries
    fat = _numbers(
        b"".join(
            _read_exact(sectors, sector * sector_size, sector_size)
            for sector in difat
            if sector <= _MAX_REGULAR_SECTOR
        )
    )

    directory_entries = list(
        iter_unpack(
            "<64sH50xII4x",
            _read_sector_chain(sectors, sector_size, fat, directory_sector),
        )
    )
    for name, name_size, start_sector, stream_size in directory_entries:
        if name[:name_size] == "Workbook\0".encode("utf-16-le"):
            if stream_size >= mini_stream_cutoff:
                return _read_exact(
                    _read_sector_chain(sectors, sector_size, fat, start_sector),
                    0,
                    stream_size,
                )
            mini_stream = _read_sector_chain(
                sectors, sector_size, fat, directory_entries[0][2]
            )
            mini_fat = _numbers(
                _read_sector_chain(sectors, sector_size, fat, mini_fat_sector)
            )
            return _read_exact(
                _read_sector_chain(mini_stream, 64, mini_fat, start_sector),
                0,
                stream_size,
            )
    raise ValueError("the file holds no workbook")


def _iter_records(stream: bytes, offset: int) -> Iterator[tuple[int, list[bytes]]]:
    """Yield each record's type and payload chunks, including its CONTINUE records, until the substream's EOF."""
    record_type, chunks = None, []
    while record_type != _EOF:
        next_type, size = unpack("<HH", _read_exact(stream, offset, 4))
        if next_type != _CONTINUE:
            if chunks:
                yield record_type, chunks
            record_type, chunks = next_type, []
        chunks.append(_read_exact(stream, offset + 4, size))
        offset += 4 + size


def _parse_shared_strings(chunks: list[bytes]) -> list[str]:
    """Parse the shared string table. When a string spans records, each continuation restates its character width."""
    strings = []
    data = b"".join(chunks)
    offset = 8
    chunk_end = len(chunks[0])
    remaining_chunks = chunks[:0:-1]
    for _ in range(unpack_from("<I", data, 4)[0]):
        remaining_chars, flags = unpack_from("<HB", data, offset)
        num_runs = unpack_from("<H", data, offset + 3)[0] if flags & 8 else 0
        offset += 5 if flags & 8 else 3
        phonetic_size = unpack_from("<I", data, offset)[0] if flags & 4 else 0
        offset += flags & 4
        utf16_bytes = b""
        while remaining_chars:
            while chunk_end < offset:
                chunk_end += len(remaining_chunks.pop())
            if offset == chunk_end:
                flags = data[offset]
                offset = offset + 1
                chunk_end = chunk_end + len(remaining_chunks.pop())
            char_width = 1 + (flags & 1)
            segment = _read_exact(
                data,
                offset,
                char_width
                * max(min(remaining_chars, (chunk_end - offset) // char_width), 1),
            )
            utf16_bytes += (
                segment
                if char_width == 2
                else segment.decode("latin-1").encode("utf-16-le")
            )
            offset = offset + len(segment)
            remaining_chars = remaining_chars - len(segment) // char_width
        strings.append(utf16_bytes.decode("utf-16-le", "replace"))
        offset += 4 * num_runs + phonetic_size
    return strings


def _decode_rk_number(rk: int) -> str:
    value = (
        rk >> 2
        if rk & 2
        else unpack("<d", ((rk & 0xFFFFFFFC) << 32).to_bytes(8, "little"))[0]
    )
    return repr(value / (100 if rk & 1 else 1))


def _read_sheet_cells(
    stream: bytes, offset: int, shared_strings: list[str]
) -> list[list[str | None]]:
    grid: list[list[str | None]] = []
    for record_type, (data, *_) in _iter_records(stream, offset):
        if record_type == _LABELSST:
            cells = [shared_strings[unpack_from("<I", data, 6)[0]]]
        elif record_type == _NUMBER:
            cells = [repr(unpack_from("<d", data, 6)[0])]
        elif record_type in (_RK, _MULRK):
            cells = [
                _decode_rk_number(rk)
                for (rk,) in iter_unpack(
                    "<2xi", data[4:-2] if record_type == _MULRK else data[4:]
                )
            ]
        else:
            continue
        row, column = unpack_from("<HB", data)
        grid += [[] for _ in range(row + 1 - len(grid))]
        grid[row] += [None] * (column - len(grid[row]))
        grid[row][column : column + len(cells)] = cells
    return grid


def decode_xls(content: bytes) -> list[tuple[str, list[list[str | None]]]]:
    """Return each sheet's name and rows. Numbers become the shortest string that round-trips to the same double."""
    stream, shared_strings, sheets = _workbook_stream(content), [], []
    for record_type, chunks in _iter_records(stream, 0):
        if record_type == _SST:
            shared_strings = _parse_shared_strings(chunks)
        elif record_type == _SHEET:
            offset, encoding_flags = unpack_from("<I3xB", chunks[0])
            sheets.append(
                (
                    chunks[0][8:].decode(
                        "utf-16-le" if encoding_flags & 1 else "latin-1"
                    ),
                    offset,
                )
            )
    return [
        (name, _read_sheet_cells(stream, offset, shared_strings))
        for name, offset in sheets
    ]
