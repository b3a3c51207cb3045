"""Timestamp parsing and calendar expressions.

Stations log local time without a time zone. These expressions use only ``timestamp_ntz`` and ``date``,
so results don't depend on the session time zone or its daylight-saving gaps.
"""

from airledger.functions.literals import string_array_literal

# Report labels by month number; month 0 stands for the whole year.
MONTH_LABELS = (
    "annual",
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Names of the seasons that start in December, March, June and September. Published reports use the
# legacy names, whose summer and winter are those of the northern hemisphere.
SEASON_SCHEMES = {
    "legacy": ("winter", "autumn", "summer", "spring"),
    "southern": ("summer", "autumn", "winter", "spring"),
}

_DAY_FIRST_PATTERN = (
    r"([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) ([0-9]{1,2}:[0-9]{2})"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp(date: str, time: str) -> str:
    """Parse a day/month/year date and a time from ``0:00`` to ``23:59`` into a timestamp, or null if invalid.

    The strings are rearranged into ISO format and the cast validates the date. Nearly all rows are
    zero-padded and are sliced by position; the rest fall back to a slower regular expression.
    """
    is_padded = (
        f"octet_length({date}) = 10 AND instr({date}, '/') = 3 AND locate('/', {date}, 4) = 6"
        f" AND NOT endswith({date}, '0000') AND octet_length({time}) = 5 AND instr({time}, ':') = 3"
    )
    # The leading sign and trailing seconds stop the cast from ignoring whitespace at either end.
    iso_from_substr = (
        f"concat('+', substr({date}, 7), '-', substr({date}, 4, 2), '-', substr({date}, 1, 2),"
        f" 'T', {time}, ':00')"
    )
    iso_from_regex = rf"regexp_replace(concat({date}, ' ', {time}), r'(?s)^(?:{_DAY_FIRST_PATTERN}\z|.*)', '$3-$2-$1 $4')"
    return f"try_cast(if({is_padded}, {iso_from_substr}, {iso_from_regex}) AS timestamp_ntz)"


def parse_hour_ending(date: str, time: str) -> str:
    """Parse an hour-ending time like `parse_timestamp`, treating ``24:00`` and ``00:00`` as the end of the date."""
    midnight = parse_timestamp(date, "'00:00'")
    return f"if({time} IN ('24:00', '00:00'), {midnight} + INTERVAL 1 DAY, {parse_timestamp(date, time)})"


def parse_failure_reason(date: str, time: str) -> str:
    """Return the reason code for a date and time that are already known to be unparseable."""
    noon = parse_timestamp(date, "'12:00'")
    return (
        f"CASE WHEN coalesce({date}, '') = '' THEN 'missing_date'"
        f" WHEN coalesce({time}, '') = '' THEN 'missing_time'"
        f" WHEN {noon} IS NULL THEN 'bad_date' ELSE 'bad_time' END"
    )


def season(month: str, scheme: str = "legacy") -> str:
    """Map a month to its season name under one of the `SEASON_SCHEMES`."""
    if scheme not in SEASON_SCHEMES:
        raise ValueError(
            f"unknown season scheme {scheme!r}; choose from {', '.join(SEASON_SCHEMES)}"
        )
    return (
        f"get({string_array_literal(SEASON_SCHEMES[scheme])}, int({month} % 12 DIV 3))"
    )


def month_label(month: str) -> str:
    """Return ``Jan`` to ``Dec`` for months 1 to 12, and ``annual`` for 0."""
    return f"get({string_array_literal(MONTH_LABELS)}, {month})"


def date_from_parts(year: str, month: str, day: str) -> str:
    """Build a date from a year, month and day."""
    return f"make_date({year}, {month}, {day})"


def hours_in_year(year: str) -> str:
    """Return the number of hours in a year: 8,760, or 8,784 in a leap year."""
    return f"(24 * dayofyear({date_from_parts(year, '12', '31')}))"


def week_start(ts: str) -> str:
    """Return the Monday of a timestamp's week."""
    return f"date_sub(date({ts}), weekday({ts}))"


def epoch_seconds(ts: str) -> str:
    """Return the seconds since 1970-01-01 in station local time, for duration arithmetic."""
    return f"bigint({ts} - {_EPOCH})"


def epoch_hour(ts: str) -> str:
    """Return the hours since 1970-01-01 in station local time, rounded down."""
    return f"floor({epoch_seconds(ts)} / 3600)"


def epoch_hour_to_timestamp(hour: str) -> str:
    """Return the timestamp at which an `epoch_hour` starts."""
    return f"({_EPOCH} + ({hour}) * INTERVAL 1 HOUR)"
