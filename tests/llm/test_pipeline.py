import pytest

import corpus_pipeline
from tests.llm.support import (
    with_conflicting_columns,
    documents,
    preserves_conflicting_columns,
    read_table_rows,
)
from tests.support import collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, tables, output):
    packed = corpus_pipeline.run(spark, tables, output)
    original = {row["doc_id"]: row for row in read_table_rows(tables, "documents")}
    language_filtered, quality_filtered, cleaned, deduplicated = (
        {
            row["doc_id"]: row
            for row in spark.read.parquet(f"{output}/{name}").toArrow().to_pylist()
        }
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert len(language_filtered) > 0.98 * len(original) and all(
        row == original[n] for n, row in language_filtered.items()
    )

    labels = read_table_rows(tables, "labels")
    assert all(row == language_filtered[n] for n, row in quality_filtered.items())
    assert sum(
        (row["doc_id"] in quality_filtered) == row["quality"] for row in labels
    ) > 0.97 * len(labels)

    changed = [row for n, row in cleaned.items() if row != quality_filtered[n]]
    assert cleaned.keys() == quality_filtered.keys() and changed
    assert all(
        row["n_chars"] == len(row["text"]) < quality_filtered[row["doc_id"]]["n_chars"]
        for row in changed
    )

    texts = [row["text"] for row in deduplicated.values() if row["text"].strip()]
    assert len(set(texts)) == len(texts) and 0.85 * len(cleaned) < len(
        deduplicated
    ) < len(cleaned)
    assert all(row == cleaned[n] for n, row in deduplicated.items())
    assert {doc_id for (doc_id,) in collect_sorted_rows(packed, "doc_id")} == set(
        deduplicated
    )


@pytest.mark.parametrize("empty", [False, True])
def test_all_stages_handle_edge_case_rows_and_extra_columns(spark, tables, empty):
    high_quality_ids = {
        row["doc_id"]
        for row in read_table_rows(tables, "labels")
        if row["quality"] == 1
    }
    text = max(
        (
            row["text"]
            for row in read_table_rows(tables, "documents")
            if row["doc_id"] in high_quality_ids
        ),
        key=len,
    )
    rows = [] if empty else [(1, text), (1, text), (2, None), (3, ""), (None, "12 34")]
    docs = input_df = with_conflicting_columns(documents(spark, rows))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.dtypes == input_df.dtypes
    assert collect_sorted_rows(docs, "doc_id", "text") == rows[:1] and (
        empty or preserves_conflicting_columns(docs)
    )
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).isEmpty() == empty
