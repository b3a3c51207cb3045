import csv
import io
import itertools
import math
import re
from datetime import datetime

import pytest

from airledger.functions import clock, compass, numbers
from airledger.functions.literals import text
from tests.support import at, make_dataframe


def evaluate(spark, expression: str, schema: str, rows) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return (
        make_dataframe(spark, schema, rows)
        .selectExpr(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def parse_timestamp_strict(date: str, time: str) -> datetime | None:
    parts = re.fullmatch(
        r"(\d\d?)/(\d\d?)/(\d{4})\|(\d\d?):(\d\d)", f"{date}|{time}", re.ASCII
    )
    if not parts:
        return None
    day, month, year, hour, minute = map(int, parts.groups())
    try:
        return datetime(year, month, day, hour, minute)
    except ValueError:
        return None


def generate_corrupted_variants(original: str) -> list[str]:
    """Return variants of a string with one or two characters replaced, deleted or expanded to two characters."""
    replacements = ["", *"0139 +-/:.TZ\n\t", "٣", "0 ", "00"]
    variants = set()
    for i, j in itertools.combinations_with_replacement(range(len(original)), 2):
        for first, second in itertools.product(replacements, repeat=2):
            characters = list(original)
            characters[i], characters[j] = first, second
            variants.add("".join(characters))
    return sorted(variants)


def test_parse_timestamp_matches_strict_parser_on_malformed_input(spark):
    inputs = [(date, "09:30") for date in generate_corrupted_variants("29/02/2020")] + [
        ("01/10/2000", time) for time in generate_corrupted_variants("23:00")
    ]
    parsed = evaluate(
        spark, clock.parse_timestamp("d", "t"), "d string, t string", inputs
    )
    assert [
        pair for pair, ts in zip(inputs, parsed) if ts != parse_timestamp_strict(*pair)
    ] == []


def test_only_exact_midnight_strings_roll_over_to_next_day(spark):
    times = [
        ("31/12/2019", time) for time in ("24:00", "00:00", "0:00", "23:00", "24:01")
    ] + [("31/02/2019", "24:00")]
    assert evaluate(
        spark, clock.parse_hour_ending("d", "t"), "d string, t string", times
    ) == [
        at("2020-01-01"),
        at("2020-01-01"),
        at("2019-12-31"),
        at("2019-12-31 23:00"),
        None,
        None,
    ]


def test_epoch_hour_round_trips_across_dst_and_before_epoch(spark):
    times = [at("2019-10-06 02:30"), at("2020-04-05 02:59"), at("1969-12-31 23:30")]
    hour_starts = evaluate(
        spark,
        clock.epoch_hour_to_timestamp(clock.epoch_hour("ts")),
        "ts timestamp_ntz",
        times,
    )
    assert hour_starts == [ts.replace(minute=0) for ts in times]


def test_season_schemes(spark):
    legacy = (
        ["winter"] * 2 + ["autumn"] * 3 + ["summer"] * 3 + ["spring"] * 3 + ["winter"]
    )
    assert evaluate(spark, clock.season("m"), "m int", range(1, 13)) == legacy
    assert evaluate(spark, clock.season("m", "southern"), "m int", [1, 4, 7]) == [
        "summer",
        "autumn",
        "winter",
    ]
    with pytest.raises(ValueError, match="season scheme"):
        clock.season("m", "monsoon")


def test_report_values_round_half_to_even_ignoring_float_error(spark):
    values = [0.125, 0.135, 1.015, 8.345, 2.675 + 4e-10, 0.1251, -0.001, None]
    rounded = evaluate(spark, numbers.round_report("x"), "x double", values)
    assert rounded == [0.12, 0.14, 1.02, 8.34, 2.68, 0.13, 0.0, None]
    assert math.copysign(1, rounded[6]) == 1
    formatted = evaluate(
        spark, numbers.format_report("x", "%"), "x double", [25.0, 0.125, None]
    )
    assert formatted == ["25.00%", "0.12%", None]


def test_parse_number_accepts_only_decimal_numbers(spark):
    cells = [
        "7",
        " -1.5 ",
        "2e-3",
        ".5",
        "5.",
        "NaN",
        "Infinity",
        "1d",
        "0x1F",
        "<0.1",
        "1 2",
        "7\n",
        "",
        None,
    ]
    assert (
        evaluate(spark, numbers.parse_number("c"), "c string", cells)
        == [7, -1.5, 0.002, 0.5, 5] + [None] * 9
    )


def test_array_parsing_matches_scalar_parsing_with_or_without_text_cells(spark):
    cells = [
        "".join(characters)
        for size in range(5)
        for characters in itertools.product("07./:-", repeat=size)
    ]
    scalar_results = evaluate(spark, numbers.parse_number("c"), "c string", cells)
    for array_expr in ("array(c, NULL)", "array(c, 'remark')"):
        array_results = evaluate(
            spark,
            numbers.parse_numbers(array_expr, "array(0, 1, 2, -1)"),
            "c string",
            cells,
        )
        assert array_results == [
            [number, None, None, None] for number in scalar_results
        ]


def test_wind_rose_sector_and_speed_bin_boundaries(spark):
    directions = [0, 348.75, 360, 11.25, 348.7, -5, -12, 999, None]
    assert evaluate(spark, compass.sector("x"), "x double", directions) == [
        0,
        0,
        0,
        1,
        15,
        0,
        15,
        12,
        None,
    ]
    speeds = [0, 9.99, 10, 40, 99, -1, None]
    assert evaluate(spark, compass.speed_bin("x"), "x double", speeds) == [
        0,
        0,
        1,
        4,
        4,
        None,
        None,
    ]
    with pytest.raises(ValueError, match="rise strictly"):
        compass.speed_bin("x", [0, 10, 10])


def test_string_literals_escape_quotes_and_backslashes(spark):
    value = "O'Hara \\' \\n \" é %"
    assert evaluate(spark, text(value), "x int", [1]) == [value]
