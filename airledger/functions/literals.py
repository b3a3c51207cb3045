"""Format Python values as Spark SQL literals."""

import math
from collections.abc import Iterable


def text(value: str) -> str:
    """Return a quoted and escaped string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def string_array_literal(values: Iterable[str]) -> str:
    """Return an ``array<string>`` literal."""
    return f"CAST(array({', '.join(map(text, values))}) AS array<string>)"


def integers(values: Iterable[int]) -> str:
    """Return an ``array<int>`` literal."""
    return (
        f"CAST(array({', '.join(str(int(value)) for value in values)}) AS array<int>)"
    )


def double(value: float | None) -> str:
    """Return a double literal. Without the ``D`` suffix, Spark would parse ``3.6`` as a decimal."""
    if value is None:
        return "CAST(NULL AS double)"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS double)"
    )
