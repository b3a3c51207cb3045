"""Iterative model fitting over a station's values, for stations of any size.

Values are first aggregated into value counts, which leaves few rows even for a very large station if its instruments
have a fixed resolution. A station with few distinct values runs all its iterations in a single task. Larger
stations are split into chunks whose partial sums Spark aggregates, with one job per iteration.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import Any, ClassVar, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from airledger.operators.grouping import aggregate
from airledger.operators.joins import MAX_STATION_ROWS, lookup_join, split_skewed_keys
from airledger.session import checkpoint


class Fit(Protocol):
    """The state of an iterative fit. Implementations must be dataclasses whose fields match ``SCHEMA``."""

    SCHEMA: ClassVar[str]
    N_SUMS: ClassVar[int]
    done: bool

    def __init__(self, low: float, high: float, **state: Any):
        """Initialise the state. Only the minimum and maximum values are needed before the first iteration."""

    def sums(self, values: np.ndarray, counts: np.ndarray) -> list[float]:
        """Return one iteration's partial sums for a chunk of values. They must be additive across chunks."""

    def step(self, sums: Sequence[float]) -> "Fit":
        """Return the state after one iteration."""


def _apply_row_udf(
    function: Callable[..., Any], result_type: str, *columns: str
) -> Column:
    """Apply a function of Arrow scalars to each row, where a row holds a whole group or chunk."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array([function(*row) for row in zip(*arrays)], arrow_type)

    return arrow_udf(apply, spark_type)(*columns)


def _collect_value_counts(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return aggregate(value_counts, keys, "collect_list(struct(value, n)) AS tallies")


def _value_counts_to_numpy(
    value_counts: pa.ListScalar,
) -> tuple[np.ndarray, np.ndarray]:
    values, counts = value_counts.values.flatten()
    return values.to_numpy(), counts.to_numpy()


def _fit_per_group(
    value_counts: DataFrame, keys: Sequence[str], model: type[Fit]
) -> DataFrame:
    def fit_group(group: pa.ListScalar) -> dict:
        values, counts = _value_counts_to_numpy(group)
        fit = model(low=float(values.min()), high=float(values.max()))
        while not fit.done:
            fit = fit.step(fit.sums(values, counts))
        return asdict(fit)

    return _collect_value_counts(value_counts, keys).select(
        *keys, _apply_row_udf(fit_group, model.SCHEMA, "tallies").alias("fit")
    )


def _fit_distributed(
    value_counts: DataFrame, keys: Sequence[str], model: type[Fit], chunk_size: int
) -> DataFrame:
    def init_fit(low: pa.Scalar, high: pa.Scalar) -> dict:
        return asdict(model(low=low.as_py(), high=high.as_py()))

    def compute_chunk_sums(fit: pa.StructScalar, chunk: pa.ListScalar) -> list[float]:
        return model(**fit.as_py()).sums(*_value_counts_to_numpy(chunk))

    def update_fit(fit: pa.StructScalar, sums: pa.ListScalar) -> dict:
        return asdict(model(**fit.as_py()).step(sums.as_py()))

    with_chunk_ids = value_counts.selectExpr(
        "*", f"monotonically_increasing_id() DIV {chunk_size} AS chunk"
    )
    chunks = checkpoint(_collect_value_counts(with_chunk_ids, [*keys, "chunk"]))
    bounds = aggregate(value_counts, keys, "min(value) AS low", "max(value) AS high")
    fits = checkpoint(
        bounds.select(
            *keys, _apply_row_udf(init_fit, model.SCHEMA, "low", "high").alias("fit")
        )
    )
    total_sums_expr = f"array({', '.join(f'sum(sums[{index}])' for index in range(model.N_SUMS))}) AS sums"
    sums = _apply_row_udf(compute_chunk_sums, "array<double>", "fit", "tallies")
    next_fit = _apply_row_udf(update_fit, model.SCHEMA, "fit", "sums").alias("fit")
    while not (unconverged := fits.where("NOT fit.done")).isEmpty():
        partial_sums = lookup_join(chunks, unconverged, keys).withColumn("sums", sums)
        updated_fits = aggregate(
            partial_sums, keys, "first(fit) AS fit", total_sums_expr
        ).select(*keys, next_fit)
        fits = checkpoint(
            updated_fits.unionByName(fits.where("fit.done")).repartition(*keys)
        )
    return fits


def fit_iteratively(
    df: DataFrame,
    keys: Sequence[str],
    model: type[Fit],
    max_station_rows: int = MAX_STATION_ROWS,
) -> DataFrame:
    """Fit each group's non-null ``value`` and return its keys and final state. ``keys`` must include ``station_id``."""
    value_counts = checkpoint(
        aggregate(df.where("value IS NOT NULL"), [*keys, "value"], "count(*) AS n")
    )
    non_skewed, skewed = split_skewed_keys(value_counts, "station_id", max_station_rows)
    fits = _fit_per_group(non_skewed, keys, model)
    if skewed is not None:
        fits = fits.unionByName(_fit_distributed(skewed, keys, model, max_station_rows))
    return fits.selectExpr(*keys, "fit.*")
