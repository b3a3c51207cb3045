import re

import pytest

from airledger.llm import queries, queries_sql
from airledger.llm.line_dedup import remove_boilerplate
from tests.llm.support import (
    assert_matches_corpus_sql,
    with_conflicting_columns,
    documents,
    preserves_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    get_physical_plan,
    collect_sorted_rows,
    session_settings,
)

PAGES_SCHEMA = "doc_id bigint, source string, text string"


def test_query_matches_reference_sql_without_python_udfs_or_hash_shuffles(
    spark, tables
):
    result = queries.line_dedup(spark, tables)
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_physical_plan(result)
    )
    assert not result.where("n_dropped_lines > 0").isEmpty()
    assert_matches_corpus_sql(result, tables, queries_sql.LINE_DEDUP)


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_removes_line_only_from_hosts_where_it_exceeds_max_ratio(
    spark, broadcast_bytes
):
    pages = [
        (
            1,
            "https://A.example/1",
            "Menu\nhalf\n\nbody\nbody\n Menu\r",
            "half\n\nbody\nbody",
            2,
        ),
        (2, "http://a.example/2", "half\n\nMenu\n", "half\n\n", 1),
        (3, "a.example", "Menu", "", 1),
        (4, "a.example", None, None, 0),
        (5, "b.example", "Menu\nMenu\nMenu", "Menu\nMenu\nMenu", 0),
        (None, None, "x\nFooter", "x", 1),
        (None, None, "Footer\ny", "y", 1),
        (6, None, "", "", 0),
        (7, "c.example", "again", "", 1),
        (7, "c.example", "again", "", 1),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, PAGES_SCHEMA, [page[:3] for page in pages])
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        result = remove_boilerplate(docs, max_ratio=0.5, min_pages=2)
        assert_rows_equal(
            result.select("doc_id", "text", "n_dropped_lines"),
            [(page[0], *page[3:]) for page in pages],
        )
    assert result.columns == [
        *docs.columns,
        "n_dropped_lines",
    ] and preserves_conflicting_columns(result)


def test_pages_with_many_lines_are_processed_in_linear_time(spark):
    def make_page_lines(doc_id: int) -> list[str]:
        return [f"{doc_id} {n}" if n % 2 else f"shared {n}" for n in range(120_000)]

    docs = make_dataframe(
        spark,
        PAGES_SCHEMA,
        [(doc_id, "site", "\n".join(make_page_lines(doc_id))) for doc_id in range(3)],
    )
    assert collect_sorted_rows(remove_boilerplate(docs), "doc_id", "text") == [
        (n, "\n".join(make_page_lines(n)[1::2])) for n in range(3)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).isEmpty()
