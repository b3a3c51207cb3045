"""Expressions for cleaning, comparing, rounding and formatting measured values."""

from airledger.functions.literals import double, text

# Floating-point means vary slightly with summation order, so differences within this tolerance are ignored.
TOLERANCE = 1e-9

_INFINITY = "double('Infinity')"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null, so they don't propagate into maxima and means."""
    return f"if(abs({value}) < {_INFINITY}, {value}, NULL)"


def is_finite(column: str) -> str:
    """Return a predicate for finite values that can be pushed down to Parquet scans."""
    return f"({column} > -{_INFINITY} AND {column} < {_INFINITY})"


def parse_number(cell: str) -> str:
    """Parse a numeric string such as ``7``, `` -1.5 `` or ``2e-3`` as a double; return null for anything else."""
    return f"if({cell} RLIKE r'{_DECIMAL_PATTERN}', CAST({cell} AS double), NULL)"


def parse_numbers(cells: str, indices: str) -> str:
    """Apply `parse_number` to a row's cells at the given zero-based indices.

    A plain cast is too lenient only about letters and whitespace. Most rows contain neither, so a single
    regex check on the row avoids one per cell.
    """
    cell = f"get({cells}, at)"
    return (
        rf"if(concat_ws('', {cells}) RLIKE r'^[0-9./:-]*+\z',"
        f" transform({indices}, at -> if({cell} != '', try_cast({cell} AS double), NULL)),"
        f" transform({indices}, at -> {parse_number(cell)}))"
    )


def exceeds_limit(value: str, limit: str) -> str:
    """Check whether a value exceeds a limit by more than `TOLERANCE`. Nulls evaluate to false."""
    return f"coalesce({value} > {limit} + {double(TOLERANCE)}, false)"


def percentage(count: str, total: str) -> str:
    """Return ``count`` as an unrounded percentage of ``total``."""
    return f"(100D * {count} / {total})"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return f"if({value} IS NULL, NULL, greatest({double(low)}, least({double(high)}, {value})))"


def signed_log(value: str) -> str:
    """Apply a signed ``log1p``, which dampens spikes and accepts the zero and negative values instruments report."""
    return f"(signum({value}) * log1p(abs({value})))"


def signed_exp(value: str) -> str:
    """Invert `signed_log`, capping the exponent to keep the result finite."""
    return f"(signum({value}) * expm1(least(abs({value}), 700D)))"


def round_float_noise(value: str) -> str:
    """Round to eight decimal places so the result doesn't depend on summation order."""
    return f"(rint(({value}) * 1e8) / 1e8 + 0D)"


def round_report(value: str) -> str:
    """Round for reporting: first to eight decimal places to remove floating-point noise, then half-even to two.

    Adding zero normalizes the negative zero produced by rounding small negative values.
    """
    return f"(rint(rint(({value}) * 1e8) / 1e6) / 100 + 0D)"


def format_report(value: str, suffix: str = "") -> str:
    """Format the `round_report` value with two decimals and an optional suffix, e.g. ``25.00%``, preserving nulls."""
    return f"if({value} IS NULL, NULL, format_string('%.2f%s', {round_report(value)}, {text(suffix)}))"
