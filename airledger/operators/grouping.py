"""Grouping and reshaping of wide tables that hold one column per measure."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airledger.functions.literals import text

STATION_KEYS = ("station_id",)
STATION_DAY_KEYS = ("station_id", "date(ts) AS date")
STATION_YEAR_KEYS = ("station_id", "year(ts) AS year")

# Maps a measure's column name to the aliased expressions for its output row.
FieldExprBuilder = Callable[[str], Sequence[str]]


def aggregate(df: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with keys and aggregates given as SQL expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def struct_array_expr(entries: Iterable[Iterable[str]]) -> str:
    """Build an array expression with one struct per list of aliased expressions, for use with ``inline``."""
    return (
        "array(" + ", ".join(f"struct({', '.join(fields)})" for fields in entries) + ")"
    )


def _measure_array_expr(measures: Iterable[str], build_fields: FieldExprBuilder) -> str:
    return struct_array_expr(
        [f"{text(measure)} AS measure", *build_fields(measure)] for measure in measures
    )


def stack_measures(
    df: DataFrame,
    keys: Iterable[str],
    measures: Iterable[str],
    build_fields: FieldExprBuilder = lambda measure: [f"{measure} AS value"],
) -> DataFrame:
    """Unpivot to one row per input row and measure, with the keys, ``measure`` and the measure's fields."""
    return df.selectExpr(
        *keys, f"inline({_measure_array_expr(measures, build_fields)})"
    )


def aggregate_per_measure(
    df: DataFrame,
    keys: Iterable[str],
    measures: Iterable[str],
    build_fields: FieldExprBuilder,
) -> DataFrame:
    """Return one row per group and measure, using the aggregate expressions from ``build_fields``.

    All measures are aggregated in wide format and then unpivoted, so the shuffle carries one partial
    aggregate row per group regardless of the number of measures.
    """
    aggregated_df = aggregate(
        df, keys, f"{_measure_array_expr(measures, build_fields)} AS _measures"
    )
    return aggregated_df.selectExpr("* EXCEPT (_measures)", "inline(_measures)")


def with_column_no_pushdown(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column and block predicate pushdown on it, so that filters don't recompute it.

    Spark inlines a projected expression into every filter that it pushes below the projection, but does not
    do so for generator output. Filters on other columns are still pushed down to the scan.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, deduplicating before the shuffle so that heavily repeated rows don't cause skew.

    Spark does this automatically for batch queries, but sends every streaming row to the state store.
    """
    return (
        df.mapInArrow(_deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates()


def union_extracts(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
