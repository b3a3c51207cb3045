"""Direction and speed binning for wind roses."""

from collections.abc import Sequence

from airledger.functions.literals import double

N_SECTORS = 16

# Lower edges of the speed bins in km/h; the last bin has no upper edge.
SPEED_BIN_EDGES = (0, 10, 20, 30, 40)


def sector(direction: str, n_sectors: int = N_SECTORS) -> str:
    """Map a direction in degrees to its compass sector. Sector 0 is centred on north; angles wrap modulo 360."""
    width = 360 / n_sectors
    return f"int(pmod(floor(({direction} + {double(width / 2)}) / {double(width)}), {n_sectors}))"


def speed_bin(speed: str, edges: Sequence[float] = SPEED_BIN_EDGES) -> str:
    """Return a speed's zero-based bin index, or null below the first edge. Lower edges are inclusive."""
    if not edges or list(edges) != sorted(set(edges)):
        raise ValueError(f"speed edges must rise strictly, got {list(edges)}")
    when_clauses = [
        f"WHEN {speed} >= {double(edge)} THEN {index}"
        for index, edge in enumerate(edges)
    ]
    return f"CASE {' '.join(reversed(when_clauses))} END"
