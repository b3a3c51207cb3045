"""Helpers for building small tables and comparing results."""

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.sources.store import Table
from airledger.sources.tables import SCHEMAS


def at(text: str) -> datetime:
    """Parse a wall-clock time from an ISO 8601 string."""
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts using `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def line(ts: str, **fields) -> dict:
    """Build an ingested line record for an ISO timestamp, defaulting to station 1."""
    defaults = {
        "station_id": 1,
        "file_id": 1,
        "line_no": 1,
        "loaded_at": at("2024-01-01"),
    }
    return {
        **defaults,
        "date_text": f"{at(ts):%d/%m/%Y}",
        "time_text": f"{at(ts):%H:%M}",
        **fields,
    }


def fail_on_evaluation(df: DataFrame, column: str | None = None) -> DataFrame:
    """Return a DataFrame that fails any task evaluating its rows, or only `column` if given."""
    failing_expr = "assert_true(spark_partition_id() < 0, 'interrupted') IS NULL"
    if column is None:
        return df.repartition(2).where(failing_expr)
    failing_column = f"if({failing_expr}, {column}, NULL) AS {column}"
    return df.repartition(2).selectExpr(
        *(failing_column if name == column else name for name in df.columns)
    )


def stored(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a table from a job's output directory."""
    return Table(spark, f"{output_dir}/{name}").read()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. On exit they reset to their defaults, not their previous values."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Order by non-float columns first, so floating-point error can't change which rows are compared."""
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        (index, round(value, 6))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    return sorted(
        _to_tuples((df.select(*columns) if columns else df).toArrow()), key=_sort_key
    )


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, including duplicates, with floats compared within `tolerance`."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_sort_key)
    )
    expected_rows = sorted(expected, key=_sort_key)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    for left, right in zip(actual_rows, expected_rows):
        assert (
            left == right
            or len(left) == len(right)
            and all(map(values_match, left, right))
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the result of `run_sql` as a list of tuples."""
    return _to_tuples(run_sql(data_dir, query))


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert [(f.name, str(f.type)) for f in actual.schema] == [
        (f.name, str(f.type)) for f in expected.schema
    ]
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))
