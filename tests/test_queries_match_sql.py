"""Check that each query with DuckDB reference SQL returns the same columns, types and rows as its reference."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from airledger.cli import get_commands
from tests.support import assert_matches_sql

QUERIES = get_commands()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, tables, awkward):
    """Yield futures for the selected comparisons, run concurrently because one small query leaves most cores idle."""
    folders = {"tables": tables, "awkward": awkward}

    def compare(name: str, folder: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, folders[folder]),
            folders[folder],
            get_reference_sql(name),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(3)
    yield {
        (case["name"], case["folder"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["tables", "awkward"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


def test_only_estimates_models_and_binary_exports_lack_reference_sql():
    queries_without_sql = {name for name in QUERIES if not get_reference_sql(name)}
    approximate_queries = {
        name
        for name, query in QUERIES.items()
        if query.__module__.endswith((".estimates", ".models"))
    }
    assert queries_without_sql == approximate_queries | {"nsw_export_ingest"}
