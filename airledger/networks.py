"""Declarative monitoring network configuration: measures, source formats and air-quality limits.

All networks share the same normalisation logic, so adding a network only requires defining it here.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

QUANTITY_GROUPS = ("dust", "voc", "wind")
PERIODS = ("year", "24hr", "1hr")
REPORT_YEARS = (2019, 2020, 2021, 2022, 2023)
KMH_PER_MS = 3.6

# Two conversion factors in the published reports look incorrect: they leave NSW nitrogen dioxide in pphm
# and understate QLD ozone tenfold. These are the physically correct factors to µg/m³.
CORRECTED_FACTORS = {"qld": {"o3": 2140}, "nsw": {"no2": 18.8}}


@dataclass(frozen=True)
class Measure:
    """An instrument column: its raw name, source header and conversion factor to the reported unit."""

    name: str
    header: str
    unit: str = ""
    factor: float = 1.0
    group: str | None = None
    converted_name: str | None = None

    @property
    def column(self) -> str:
        """The column name after unit conversion."""
        return self.converted_name or self.name

    @classmethod
    def parse(cls, spec: str) -> "Measure":
        """Parse a measure from ``HEADER=name``, ``HEADER=name:factor`` or ``HEADER=name:factor:group``."""
        match = re.fullmatch(r"(.+)=(\w+)(?::([^:]+)(?::(\w+))?)?", spec)
        if not match:
            raise ValueError(f"write a measure like OZONE=o3:21.4:dust, got {spec!r}")
        return cls(match[2], match[1], factor=float(match[3] or 1), group=match[4])


@dataclass(frozen=True)
class Limit:
    """The maximum allowed mean of a measure over one of the `PERIODS`, in reported units."""

    measure: str
    period: str
    criterion: float


@dataclass(frozen=True)
class Network:
    """A monitoring network's source format and limits.

    ``token_headers``: match headers by substring, using the first measure that matches.
    ``hour_ending``: timestamps mark the end of each hour, so midnight belongs to the following date.
    ``drop_copies``: source files overlap, so deduplicate rows that are identical in every logged field.
    """

    name: str
    measures: tuple[Measure, ...]
    limits: tuple[Limit, ...] = ()
    token_headers: bool = False
    hour_ending: bool = False
    drop_copies: bool = False

    @property
    def names(self) -> list[str]:
        """The raw names of all measures."""
        return list(dict.fromkeys(measure.name for measure in self.measures))

    @property
    def groups(self) -> list[str]:
        """The valid quantity groups: all standard groups, even if empty for this network, plus any custom ones."""
        return list(
            dict.fromkeys(
                [*QUANTITY_GROUPS, *(m.group for m in self.measures if m.group)]
            )
        )

    def measure(self, name: str) -> Measure:
        """Look up a measure by its raw name."""
        for measure in self.measures:
            if measure.name == name:
                return measure
        raise ValueError(f"network {self.name} does not measure {name!r}")

    def measure_for(self, header: str) -> Measure | None:
        """Return the first measure that matches a source header, or None."""
        for measure in self.measures:
            if (
                measure.header in header
                if self.token_headers
                else measure.header == header
            ):
                return measure
        return None

    def in_groups(self, groups: Iterable[str] | None) -> list[str]:
        """Return the raw measure names in the given groups, in group order, or all names if no groups are given."""
        requested = list(dict.fromkeys(groups or ()))
        unknown = [group for group in requested if group not in self.groups]
        if unknown:
            raise ValueError(
                f"unknown quantity groups {unknown}; choose from {', '.join(self.groups)}"
            )
        if not requested:
            return self.names
        return [
            name
            for group in requested
            for name in self.names
            if self.measure(name).group == group
        ]

    def criteria(
        self, period: str, measures: Iterable[str] | None = None
    ) -> dict[str, float]:
        """Return a period's limits keyed by measure, filtered to ``measures`` (by default, the network's own)."""
        requested = set(self.names if measures is None else measures)
        return {
            limit.measure: limit.criterion
            for limit in self.limits
            if limit.period == period and limit.measure in requested
        }

    def with_measure(self, name: str, **changes) -> "Network":
        """Return a copy with the given fields of one measure replaced."""
        updated = replace(self.measure(name), **changes)
        return replace(
            self,
            measures=tuple(
                updated if m == self.measure(name) else m for m in self.measures
            ),
        )

    def with_limits(
        self, specs: Iterable[str], default_period: str | None = None
    ) -> "Network":
        """Return a copy with limit overrides such as ``pm10/24hr=40``, or ``pm10=40`` to use ``default_period``."""
        limits = {(limit.measure, limit.period): limit for limit in self.limits}
        known_measures = {
            *self.names,
            *(name for network in NETWORKS for name in network.names),
        }
        for spec in specs:
            match = re.fullmatch(r"(\w+)(?:/(\w+))?=(.+)", spec)
            if (
                not match
                or match[1] not in known_measures
                or (match[2] or default_period) not in PERIODS
            ):
                raise ValueError(
                    f"write a limit of a known measure like pm10/24hr=40, got {spec!r}"
                )
            limits[match[1], match[2] or default_period] = Limit(
                match[1], match[2] or default_period, float(match[3])
            )
        return replace(self, limits=tuple(limits.values()))

    def corrected(self) -> "Network":
        """Return a copy with `CORRECTED_FACTORS` applied."""
        network = self
        for name, factor in CORRECTED_FACTORS.get(self.name, {}).items():
            network = network.with_measure(name, factor=factor, unit="ug/m3")
        return network

    def with_wind_in_kmh(self) -> "Network":
        """Return a copy that converts wind speed from m/s to km/h and reports it as ``wind_speed_kmh``."""
        return self.with_measure(
            "wind_speed",
            unit="km/h",
            factor=KMH_PER_MS,
            converted_name="wind_speed_kmh",
        )


def _build_limits(daily_pm2_5: float) -> tuple[Limit, ...]:
    """Build the air-quality limits in µg/m³. Only the daily PM2.5 limit differs between networks."""
    return (
        Limit("pm10", "24hr", 50),
        Limit("pm10", "year", 25),
        Limit("pm2_5", "24hr", daily_pm2_5),
        Limit("pm2_5", "year", 7),
        Limit("no2", "1hr", 164),
        Limit("no2", "year", 31),
        Limit("so2", "1hr", 214),
        Limit("so2", "24hr", 57),
        Limit("so2", "year", 57),
        Limit("benzene", "year", 5.4),
    )


# Queensland CSV headers, with factors to convert gases from ppm or ppb to µg/m³.
QLD = Network(
    name="qld",
    measures=(
        Measure("wind_dir", "Wind Direction (degTN)", "deg", group="wind"),
        Measure("wind_speed", "Wind Speed (m/s)", "m/s", group="wind"),
        Measure("wind_dir_std", "Wind Sigma Theta (deg)", "deg"),
        Measure("wind_speed_std", "Wind Speed Std Dev (m/s)", "m/s"),
        Measure("air_temp", "Air Temperature (degC)", "degC"),
        Measure("humidity", "Relative Humidity (%)", "%"),
        Measure("nitrogen_oxide", "Nitrogen Oxide (ppm)", "ug/m3", 1248),
        Measure("no2", "Nitrogen Dioxide (ppm)", "ug/m3", 1880, "dust"),
        Measure("nox", "Nitrogen Oxides (ppm)", "ug/m3", 1311.2),
        Measure("so2", "Sulfur Dioxide (ppm)", "ug/m3", 2620, "dust"),
        Measure("pm10", "PM10 (ug/m^3)", "ug/m3", group="dust"),
        Measure("pm2_5", "PM2.5 (ug/m^3)", "ug/m3", group="dust"),
        Measure(
            "visibility_particles", "Visibility-reducing Particles (Mm^-1)", "1/Mm"
        ),
        Measure("nitric_oxide", "Nitric Oxide (ppm)", "ug/m3", 1248),
        Measure("pressure", "Barometric Pressure (hPa)", "hPa"),
        Measure("o3", "Ozone (ppm)", "ug/m3", 214),
        Measure("benzene", "Benzene (ppb)", "ug/m3", 3.2, "voc"),
        Measure("toluene", "Toluene (ppb)", "ug/m3", 3.77, "voc"),
        Measure("xylenes", "Xylenes (total) (ppb)", "ug/m3", 4.34, "voc"),
        Measure("formaldehyde", "Formaldehyde (ppb)", "ug/m3", 1.23),
    ),
    limits=_build_limits(daily_pm2_5=20),
)

# New South Wales workbook header tokens, in match priority order.
NSW = Network(
    name="nsw",
    measures=(
        Measure("wind_dir", "WDR", "deg", group="wind"),
        Measure(
            "wind_speed",
            "WSP",
            "km/h",
            KMH_PER_MS,
            "wind",
            converted_name="wind_speed_kmh",
        ),
        Measure("air_temp", "TEMP", "degC"),
        Measure("no2", "NO2", "pphm", group="dust"),
        Measure("pm10", "PM10", "ug/m3", group="dust"),
        Measure("pm2_5", "PM2.5", "ug/m3", group="dust"),
        Measure("humidity", "HUMID", "%"),
        Measure("rain", "RAIN", "mm"),
    ),
    limits=_build_limits(daily_pm2_5=25),
    token_headers=True,
    hour_ending=True,
    drop_copies=True,
)

# Full headers (one misspelled in the source) for additional gases in manually created New South Wales workbooks,
# with their conversion factors to µg/m³. Each header is also used as the measure name.
NSW_EXTRA_MEASURES = tuple(
    Measure(header, header, "ug/m3", factor, group)
    for header, factor, group in (
        ("NO", 1248, None),
        ("NOx", 1311.2, None),
        ("SO2", 2620, "dust"),
        ("nitric_oxide", 1248, None),
        ("O_3", 214, None),
        ("Benzene", 3.2, "voc"),
        ("Toluene", 3.77, "voc"),
        ("Xylenes", 4.34, "voc"),
        ("Fromaldehyde", 1.23, None),
    )
)

NETWORKS = (QLD, NSW)


def get_network(name: str) -> Network:
    """Look up one of the built-in `NETWORKS` by name."""
    for network in NETWORKS:
        if network.name == name:
            return network
    raise ValueError(
        f"unknown network {name!r}; choose from {', '.join(n.name for n in NETWORKS)}"
    )
