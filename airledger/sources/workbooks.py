"""Read and parse yearly station workbooks.

A *workbooks* DataFrame has a ``file_path`` and the decoded ``sheets``, which are null for a corrupt file. The data
sheet has two title rows, a header row and up to a year of hourly rows.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from airledger.functions.literals import double, integers, text, string_array_literal
from airledger.functions.numbers import parse_numbers, is_finite
from airledger.networks import Measure, Network
from airledger.operators.grouping import with_column_no_pushdown
from airledger.operators.normalize import CLOCK_HEADERS
from airledger.session import checkpoint
from airledger.sources import sheets
from airledger.sources.decoders import DATA_SHEET, Decoder
from airledger.sources.files import relative_path_expr, read_files, read_named_files
from airledger.sources.xls import decode_xls

HEADER_ROW = 3

# Each workbook spans two consecutive year boundaries, so these seven boundaries define six workbooks.
WORKBOOK_YEARS = (2018, 2019, 2020, 2021, 2022, 2023, 2024)

_FILES_PER_TASK = 200

_SHEETS_ARROW_TYPE = pa.list_(
    pa.struct({"sheet_name": pa.string(), "grid": pa.list_(pa.list_(pa.string()))})
)
_DECODED_ARROW_TYPE = pa.struct({"sheets": _SHEETS_ARROW_TYPE, "error": pa.string()})


def _decode_files(files_df: DataFrame, decoder: Decoder) -> DataFrame:
    """Decode each file's content into ``sheets``. Files that fail get null ``sheets`` and an ``error``."""

    def decode_file(content: bytes) -> dict:
        if not content:
            return {"error": "the file is empty"}
        try:
            return {
                "sheets": [
                    {"sheet_name": name, "grid": grid}
                    for name, grid in decoder(content)
                ]
            }
        except (ImportError, MemoryError):
            raise
        except Exception as error:
            return {"error": f"{type(error).__name__}: {error}"}

    def decode(contents: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([decode_file(content.as_py())], _DECODED_ARROW_TYPE)
                for content in contents
            ]
        )

    decoded_df = files_df.withColumn(
        "file", arrow_udf(decode, from_arrow_type(_DECODED_ARROW_TYPE))("content")
    )
    return decoded_df.select("file_path", "file_name", "file.*")


def read_workbook_folder(
    spark: SparkSession, folder: str, decoder: Decoder = decode_xls
) -> DataFrame:
    """Decode every file in a folder on the executors. ``file_path`` is the folder as given plus ``file_name``."""
    files_df = read_files(spark, folder)
    return _decode_files(
        files_df.selectExpr(
            "*", f"concat({text(folder.rstrip('/'))}, '/', file_name) AS file_path"
        ),
        decoder,
    )


def read_workbooks(
    manifest_df: DataFrame, folder: str, decoder: Decoder = decode_xls
) -> DataFrame:
    """Decode only the files listed in a manifest, at any depth under a folder. Missing files are skipped.

    Each ``file_path`` is resolved in full, as described in `relative_path_expr`.
    """
    paths_df = checkpoint(manifest_df.select("file_path").distinct())
    num_partitions = max(
        manifest_df.sparkSession.sparkContext.defaultParallelism,
        paths_df.count() // _FILES_PER_TASK,
    )
    file_names_df = paths_df.repartition(num_partitions).selectExpr(
        "*", f"{relative_path_expr(folder, 'file_path')} AS file_name"
    )
    return checkpoint(_decode_files(read_named_files(file_names_df, folder), decoder))


def workbook_manifest(
    stations_df: DataFrame, years: Sequence[int] = WORKBOOK_YEARS
) -> DataFrame:
    """Return one row per station and ``year`` with its workbook's ``file_path``. The last year is an exclusive bound."""
    station_years_df = stations_df.selectExpr(
        "*", f"explode({integers(sorted(set(years))[:-1])}) AS year"
    )
    return station_years_df.selectExpr(
        "*",
        "concat(source_root, station_name, '_', year, '-', year + 1, '.xls') AS file_path",
    )


def extract_data_sheets(
    workbooks_df: DataFrame, sheet_name: str = DATA_SHEET, header_row: int = HEADER_ROW
) -> DataFrame:
    """Extract ``header`` and ``data_rows`` from each workbook's first matching sheet, with a validation ``state``."""
    sheet_expr = (
        f"get(sheets, int(array_position(sheets.sheet_name, {text(sheet_name)})) - 1)"
    )
    header_expr = f"get({sheet_expr}.grid, {header_row - 1})"
    return workbooks_df.selectExpr(
        "* EXCEPT (sheets)",
        f"{header_expr} AS header",
        f"{header_row} AS header_row",
        f"slice({sheet_expr}.grid, {header_row + 1}, coalesce(array_size({sheet_expr}.grid), 0)) AS data_rows",
        f"CASE WHEN sheets IS NULL THEN 'corrupt' WHEN {sheet_expr} IS NULL THEN 'no_sheet'"
        f" WHEN NOT {sheets.has_clock(header_expr)} THEN 'no_header' ELSE 'ok' END AS state",
    )


def flag_header_collisions(sheets_df: DataFrame, network: Network) -> DataFrame:
    """Add ``measures`` to `extract_data_sheets` output. Set state ``ambiguous_header`` if columns share a measure."""
    matched_expr = "array_compact(measures)"
    has_collision = (
        f"state = 'ok' AND size(array_distinct({matched_expr})) < size({matched_expr})"
    )
    mapped_df = sheets.with_measures(sheets_df, network)
    return mapped_df.selectExpr(
        "* EXCEPT (state)", f"if({has_collision}, 'ambiguous_header', state) AS state"
    )


def get_manifest_states(manifest_df: DataFrame, sheets_df: DataFrame) -> DataFrame:
    """Return each manifest entry's row count and ``state`` from `extract_data_sheets`, or ``absent`` if missing."""
    states_df = sheets_df.selectExpr(
        "file_path", "state", "if(state = 'ok', size(data_rows), NULL) AS n_rows"
    )
    # Force a shuffle join: Spark underestimates decoded file sizes and would broadcast regardless of the file count.
    return manifest_df.join(
        states_df.hint("shuffle_hash"), "file_path", "left"
    ).selectExpr(
        "station_id",
        "year",
        "file_path",
        "coalesce(state, 'absent') AS state",
        "n_rows",
    )


def map_headers_to_measures(sheets_df: DataFrame, network: Network) -> DataFrame:
    """Map each header cell from `extract_data_sheets` to its measure, flagging cells that share a measure."""
    headers_df = sheets.with_measures(sheets_df, network).selectExpr(
        "file_path", "measures", "posexplode(header) AS (index, header)"
    )
    return headers_df.where("header IS NOT NULL").selectExpr(
        "file_path",
        "index + 1 AS col_no",
        "header",
        "measures[index] AS measure",
        "size(filter(measures, other -> other = measures[index])) > 1 AS collides",
    )


def _explode_data_rows(sheets_df: DataFrame) -> DataFrame:
    exploded_df = sheets_df.selectExpr(
        "* EXCEPT (data_rows)", "posexplode_outer(data_rows) AS (index, cells)"
    )
    return exploded_df.where("index IS NOT NULL").selectExpr(
        "* EXCEPT (index)", "header_row + index + 1 AS row_no"
    )


def parse_workbook_rows(
    sheets_df: DataFrame, network: Network, keep_cols: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Parse the data rows of valid workbooks from `flag_header_collisions` into a raw table with ``row_no``."""
    valid_df = sheets.with_positions(sheets_df.where("state = 'ok'"), network)
    return sheets.raw_columns(
        _explode_data_rows(valid_df), network, [*keep_cols, "row_no"]
    )


def _header_measure_expr(
    header_expr: str,
    network: Network,
    token_measures: Sequence[Measure],
    exact_measures: Sequence[Measure],
) -> str:
    """Build SQL for a header cell's ``measure`` and ``factor``. An unrecognised header is used as the measure name."""

    def build_measure_struct(name_expr: str, factor: float) -> str:
        return f"named_struct('measure', {name_expr}, 'factor', {double(factor)})"

    known_measures = [*network.measures, *token_measures]
    reserved_names = string_array_literal(
        ["", *CLOCK_HEADERS, *(m.column for m in known_measures)]
    )
    when_clauses = [
        f"WHEN {header_expr} IS NULL OR array_contains({string_array_literal(CLOCK_HEADERS)}, {header_expr}) THEN NULL",
        *(
            f"WHEN contains({header_expr}, {text(m.header)}) THEN {build_measure_struct(text(m.column), m.factor)}"
            for m in known_measures
        ),
        f"WHEN array_contains({reserved_names}, {header_expr}) THEN NULL",
        *(
            f"WHEN {header_expr} = {text(m.header)} THEN {build_measure_struct(text(m.column), m.factor)}"
            for m in exact_measures
        ),
    ]
    return (
        f"CASE {' '.join(when_clauses)} ELSE {build_measure_struct(header_expr, 1)} END"
    )


def parse_dynamic_measure_rows(
    sheets_df: DataFrame,
    network: Network,
    token_measures: Sequence[Measure],
    exact_measures: Sequence[Measure],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Like `parse_workbook_rows`, but infer measures from the headers, reading each from its first matching column.

    ``values`` holds the ``measure``, ``factor`` and raw ``value`` of a row's numeric cells, sorted so that column
    order doesn't matter. Headers are matched by substring against the network's measures, then ``token_measures``,
    and finally by equality against ``exact_measures``.
    """
    mappings_expr = f"transform(header, cell -> {_header_measure_expr('cell', network, token_measures, exact_measures)})"
    names_expr = "meanings.measure"
    first_positions_expr = f"transform(array_distinct(array_compact({names_expr})), name -> int(array_position({names_expr}, name)) - 1)"
    valid_df = with_column_no_pushdown(
        with_column_no_pushdown(
            sheets_df.where("state = 'ok'"), "meanings", mappings_expr
        ),
        "places",
        first_positions_expr,
    )
    values_expr = (
        f"zip_with(places, {parse_numbers('cells', 'places')},"
        " (place, value) -> struct(meanings[place].measure AS measure, meanings[place].factor AS factor, value))"
    )
    return _explode_data_rows(valid_df).selectExpr(
        *keep_cols,
        *(
            f"get(cells, int(array_position(header, {text(h)})) - 1) AS {name}"
            for h, name in CLOCK_HEADERS.items()
        ),
        f"sort_array(filter({values_expr}, found -> {is_finite('found.value')})) AS values",
    )


def extract_workbook_cells(sheets_df: DataFrame) -> DataFrame:
    """Return each non-empty data cell from `extract_data_sheets` with its row number, column number and header."""
    cells_df = _explode_data_rows(sheets_df).selectExpr(
        "file_path", "row_no", "header", "posexplode(cells) AS (index, cell)"
    )
    return cells_df.where("cell != ''").selectExpr(
        "file_path",
        "row_no",
        "index + 1 AS col_no",
        "get(header, index) AS header",
        "cell",
    )
