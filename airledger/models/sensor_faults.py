"""Sensor fault detection using an anomaly score per station-day.

Real events, such as smoke, affect related instruments and neighbouring stations together; faults don't.
*Signals* measure that disagreement for each station-day. Each signal's baseline is fitted with robust
statistics so that faults in the data do not skew it, and a day's score is its largest deviation from baseline.
"""

from pyspark.sql import DataFrame

from airledger.functions.literals import double, text, string_array_literal
from airledger.functions.numbers import TOLERANCE, signed_log
from airledger.operators.grouping import (
    STATION_DAY_KEYS,
    aggregate,
    aggregate_per_measure,
    struct_array_expr,
)
from airledger.operators.joins import lookup_join, with_area_id
from airledger.session import checkpoint
from airledger.sources.store import save_table

# (measure, reference) pairs that are correlated at the same station.
CORRELATED_MEASURE_PAIRS = (
    ("pm2_5", "pm10"),
    ("no2", "nox"),
    ("visibility_particles", "pm10"),
)
# Measures expected to be similar across the stations in an area.
REGIONAL_MEASURES = ("pm10", "pm2_5", "air_temp", "humidity")
# Measures that should never be constant for hours. Humidity is excluded because it can flatline in fog.
FLATLINE_MEASURES = ("pm10", "pm2_5", "air_temp")
MEASURES = tuple(
    dict.fromkeys(
        [
            *REGIONAL_MEASURES,
            *(name for pair in CORRELATED_MEASURE_PAIRS for name in pair),
        ]
    )
)

# Scores are in standard deviations from the baseline. Days at or above this threshold are flagged for inspection.
SUSPECT_THRESHOLD = 6.0

_FLATLINE_WINDOW_HOURS = 4
_FULL_DAY_READINGS = 24
# A station's own baseline outweighs the network prior once it has more days than this.
_PRIOR_DAYS = 10
# Signals are log differences, so spreads below 1% only reflect instrument resolution.
_MIN_SPREAD = 0.01
_STANDARD_NORMAL_IQR = 1.349

_SIGNAL_KEYS = ["instrument", "evidence"]


def _compute_station_signals(readings: DataFrame) -> DataFrame:
    """Compute within-station signals per station-day, plus the ``level`` used for comparison with neighbours."""
    series = {m: m for m in REGIONAL_MEASURES} | {
        f"{m}/{reference}": f"{m} - {reference}"
        for m, reference in CORRELATED_MEASURE_PAIRS
    }
    window_stats = aggregate_per_measure(
        readings.selectExpr(
            "station_id", "ts", *(f"{signed_log(m)} AS {m}" for m in MEASURES)
        ),
        [*STATION_DAY_KEYS, f"hour(ts) DIV {_FLATLINE_WINDOW_HOURS} AS spell"],
        series,
        lambda name: [
            f"count({series[name]}) AS n",
            f"avg({series[name]}) AS mean",
            f"var_pop({series[name]}) AS variance",
        ],
    )
    daily_stats = aggregate(
        window_stats.filter("n > 0"),
        ["station_id", "date", "measure AS instrument"],
        "sum(n) AS n",
        "sum(n * mean) / sum(n) AS mean",
        "sum(n * (variance + mean * mean)) / sum(n) AS mean_square",
        f"avg(int(sqrt(variance) < {double(TOLERANCE)})) FILTER (WHERE n >= {_FLATLINE_WINDOW_HOURS}) AS still_share",
    )
    is_pair = "contains(instrument, '/')"
    signal_exprs = {
        "level": f"if({is_pair}, NULL, mean)",
        "flatline": f"if(array_contains({string_array_literal(FLATLINE_MEASURES)}, instrument), still_share, NULL)",
        "ratio": f"if({is_pair}, mean, NULL)",
        "scatter": f"if({is_pair} AND n > 1, sqrt(greatest(mean_square - mean * mean, 0D)), NULL)",
    }
    signal_structs = struct_array_expr(
        [f"{text(name)} AS evidence", f"{expr} AS value"]
        for name, expr in signal_exprs.items()
    )
    return daily_stats.selectExpr(
        "station_id", "date", "instrument", "n", f"inline({signal_structs})"
    ).filter("value IS NOT NULL")


def compute_daily_signals(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute one ``value`` per station, date, ``instrument`` and ``evidence`` type, with its reading count ``n``.

    ``flatline`` is the fraction of the day's time windows with constant readings. ``ratio`` and ``scatter`` compare
    an instrument with its reference instrument. ``neighbours`` compares it with the area median, which is robust
    to a single faulty station. If only two stations report, each is compared with the other.
    """
    station_signals = checkpoint(_compute_station_signals(readings))
    levels = with_area_id(station_signals.filter("evidence = 'level'"), stations)
    join_keys = ["area_id", "date", "instrument"]
    area_stats = aggregate(
        levels,
        join_keys,
        "count(*) AS n_stations",
        "sum(value) AS total",
        "percentile_approx(value, 0.5D, 1000) AS median",
        "percentile_approx(n, 0.5D, 1000) AS usual_n",
    )
    # Exclude the median station: its deviation is zero by definition and says nothing about normal variation.
    joined = levels.join(area_stats, join_keys).filter(
        "n_stations = 2 OR value != median"
    )
    neighbour_signals = joined.selectExpr(
        "station_id",
        "date",
        "instrument",
        "least(n, usual_n) AS n",
        "'neighbours' AS evidence",
        "value - if(n_stations = 2, total - value, median) AS value",
    )
    return station_signals.filter("evidence != 'level'").unionByName(neighbour_signals)


def fit_baselines(signals: DataFrame) -> DataFrame:
    """Estimate ``centre`` and ``spread`` per station and signal, shrinking small samples towards the network values."""
    quartiles = "percentile_approx(value, array(0.25D, 0.5D, 0.75D), 1000)"
    station_stats = aggregate(
        signals,
        ["station_id", *_SIGNAL_KEYS],
        "count(*) AS n_days",
        f"{quartiles} AS own",
    )
    network_stats = aggregate(signals, _SIGNAL_KEYS, f"{quartiles} AS network")
    centre = (
        f"(n_days * own[1] + {_PRIOR_DAYS} * network[1]) / (n_days + {_PRIOR_DAYS})"
    )
    iqr = f"(n_days * (own[2] - own[0]) + {_PRIOR_DAYS} * (network[2] - network[0])) / (n_days + {_PRIOR_DAYS})"
    return lookup_join(
        station_stats, checkpoint(network_stats), _SIGNAL_KEYS
    ).selectExpr(
        "station_id",
        *_SIGNAL_KEYS,
        "n_days",
        f"{centre} AS centre",
        f"greatest({iqr} / {double(_STANDARD_NORMAL_IQR)}, {double(_MIN_SPREAD)}) AS spread",
    )


def score_days(
    station_days: DataFrame, signals: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Add the anomaly ``score``, the highest-scoring signal and a ``suspect`` flag to each station-day.

    The spread is widened for signals based on less than a full day of readings. Days with no signals score 0.
    """
    z_score = (
        f"(value - centre) / (spread * sqrt(greatest({_FULL_DAY_READINGS} / n, 1D)))"
    )
    # Flatline and scatter scores are one-sided, since varying readings and close agreement do not indicate a fault.
    score = f"if(evidence IN ('flatline', 'scatter'), greatest({z_score}, 0D), abs({z_score}))"
    max_scores = aggregate(
        signals.join(baselines, ["station_id", *_SIGNAL_KEYS]),
        ["station_id", "date"],
        "count(*) AS n_signals",
        f"max(struct({score} AS score, instrument, evidence)) AS worst",
    )
    scored = station_days.join(max_scores, ["station_id", "date"], "left").selectExpr(
        "* EXCEPT (worst)", "worst.*"
    )
    return scored.fillna(0, ["n_signals", "score"]).selectExpr(
        "*", f"score >= {double(SUSPECT_THRESHOLD)} AS suspect"
    )


def fault_scores(
    readings: DataFrame, stations: DataFrame, output_path: str
) -> DataFrame:
    """Fit the baselines, save them as ``norms``, and score every station-day regardless of ``n_readings``."""
    signals = checkpoint(compute_daily_signals(readings, stations))
    station_days = aggregate(readings, STATION_DAY_KEYS, "count(*) AS n_readings")
    return score_days(
        station_days,
        signals,
        save_table(fit_baselines(signals), f"{output_path}/norms"),
    )
