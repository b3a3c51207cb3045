"""Synthetic test corpora and brute-force reference implementations."""

import os
import random
from collections.abc import Iterable
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for output and intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "score",
    "Kept",
    "length",
    "digest",
    "page",
    "_page",
    "_id",
    "_fields",
    "node",
    "row",
    "a.b c",
)


def vocabulary_file(name: str) -> Path:
    """Return the path to a public tokenizer file."""
    return Path(os.environ["TOKENIZER_DIR"]) / name


def generate_text(n_words: int, seed: int = 0) -> str:
    """Generate a text of random words, nearly all distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdeghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]], **fields
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs."""
    return make_dataframe(
        spark,
        DOCUMENTS_SCHEMA,
        [{"doc_id": doc_id, "text": text, **fields} for doc_id, text in rows],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CONFLICTING_COLUMNS`."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def preserves_conflicting_columns(result: DataFrame, but: Iterable[str] = ()) -> bool:
    """Return whether the columns added by `with_conflicting_columns` are unchanged, ignoring those in ``but``."""
    quoted_cols = [f"`{name}`" for name in CONFLICTING_COLUMNS if name not in but]
    return {
        value for row in result.select(*quoted_cols).collect() for value in row
    } == {"mine"}


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of a Parquet table in ``data_dir``."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def spy_on_tile_row_counts(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType
) -> list[int]:
    """Patch the module's `map_tiles` and return a list that records the input row count of each call."""
    row_counts = []
    original_map_tiles = module.map_tiles

    def map_tiles_spy(tile_rows: DataFrame, *args) -> DataFrame:
        row_counts.append(tile_rows.count())
        return original_map_tiles(tile_rows, *args)

    monkeypatch.setattr(module, "map_tiles", map_tiles_spy)
    return row_counts


def assert_matches_corpus_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as a DuckDB query over the corpus tables."""
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert [(f.name, str(f.type)) for f in actual.schema] == [
        (f.name, str(f.type)) for f in expected.schema
    ]
    assert_rows_equal(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )
