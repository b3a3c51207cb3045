import re

from airledger.llm import queries, queries_sql
from airledger.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.support import (
    assert_matches_corpus_sql,
    with_conflicting_columns,
    documents,
    preserves_conflicting_columns,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan


def test_query_matches_reference_sql_without_python_udfs(spark, tables):
    result = queries.exact_dedup(spark, tables)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))
    assert_matches_corpus_sql(result, tables, queries_sql.EXACT_DEDUP)


def test_each_refinement_step_separates_distinct_texts(spark):
    long_text = generate_text(300_000)
    texts = [
        "unique length",
        "ab",
        "aB",
        f"{long_text}x",
        f"{long_text}y",
        f"{long_text}x",
        None,
        "",
        "ab ",
        "é",
    ]
    result = exact_duplicates(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    )
    singletons = [(n, n, 1, True) for n in (0, 1, 2, 4, 8, 9)]
    assert_rows_equal(
        result,
        [
            *singletons,
            (3, 5, 2, False),
            (5, 5, 2, True),
            (6, 7, 2, False),
            (7, 7, 2, True),
        ],
    )


def test_duplicate_rows_and_null_ids_each_get_a_result_row(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a"), (2, "a"), (2, "a"), (None, "a"), (None, "b")])
    )
    assert_rows_equal(
        exact_duplicates(docs),
        [
            (1, 2, 4, False),
            (2, 2, 4, True),
            (2, 2, 4, True),
            (None, 2, 4, False),
            (None, None, 1, True),
        ],
    )
    deduplicated = drop_exact_duplicates(docs)
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), [(2, "a"), (None, "a"), (None, "b")]
    )
    assert deduplicated.columns == docs.columns and preserves_conflicting_columns(
        deduplicated
    )


def test_heavily_duplicated_text_forms_one_group(spark):
    docs = spark.range(9000).selectExpr(
        "id AS number", "if(id % 3 = 0, 'same', string(id)) AS body"
    )
    result = exact_duplicates(docs, id_col="number", text_col="body")
    assert_rows_equal(
        result.where("group_size > 1").groupBy("keep_id", "group_size").count(),
        [(8997, 3000, 3000)],
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).isEmpty()
