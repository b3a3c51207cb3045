import pickle
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airledger.llm import quality, queries
from airledger.llm.batches import Words
from airledger.llm.quality import (
    fit_temperature,
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
    train_network,
)
from airledger.llm.training import sample_labelled_documents, sigmoid
from tests.llm.support import (
    with_conflicting_columns,
    documents,
    preserves_conflicting_columns,
    generate_text,
    read_table_rows,
)
from tests.support import make_dataframe, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def model(spark, tables):
    return queries.fit_corpus_quality_model(spark, tables)


def test_predicts_held_out_labels_without_leakage(spark, tables, tmp_path, model):
    labels = read_table_rows(tables, "labels")
    docs = read_table_rows(tables, "documents")
    held_out_labels = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    flipped = [
        (
            row | {"quality": 1 - row["quality"]}
            if row["doc_id"] in held_out_labels
            else row
        )
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped[::-1]), tmp_path / "labels.parquet")
    pq.write_table(pa.Table.from_pylist(docs[::-1]), tmp_path / "documents.parquet")

    result = {
        row[0]: row[1:]
        for row in collect_sorted_rows(queries.quality_classifier(spark, str(tmp_path)))
    }
    assert (
        np.mean(
            [
                result[doc_id][0] and result[doc_id][2] == label
                for doc_id, label in held_out_labels.items()
            ]
        )
        > 0.95
    )
    scores = model.score(pa.array([row["text"] for row in docs])).to_pylist()
    assert [result[row["doc_id"]][1] for row in docs] == pytest.approx(scores, abs=1e-8)


def test_handles_edge_cases_and_scores_long_text_without_truncation(
    spark, tables, model
):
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
    # The appended noise is synthetic test data.
    noisy_text = text + " junk$$$ and### more&&&" * 100_000
    docs = with_conflicting_columns(
        documents(
            spark,
            [(1, None), (2, ""), (3, text), (3, text), (4, noisy_text), (None, "\0")],
        )
    )
    scored_df = score_quality(docs, model)
    scores = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[2] == scores[3]
    )
    assert preserves_conflicting_columns(scored_df, but=["score"])
    filtered_df = filter_by_quality_score(docs.filter("doc_id > 2"), model)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (3,),
        (3,),
    ] and preserves_conflicting_columns(filtered_df)


def test_score_defaults_to_one_half_without_valid_labels(spark):
    labels = make_dataframe(
        spark, LABELS_SCHEMA, [(1, None), (1, 7), (None, 1), (99, 0)]
    )
    docs = documents(spark, [(1, "some words")])
    untrained_model = fit_quality_model(docs, labels)
    assert collect_sorted_rows(score_quality(docs, untrained_model), "score") == [
        (0.5,)
    ]
    assert score_quality(documents(spark, []), untrained_model).isEmpty()


def test_context_vectors_include_all_neighbours_of_every_word(spark):
    texts = [
        f"{generate_text(1500, n % 3)} {generate_text(50, 100 + n)}" for n in range(9)
    ] + ["alone", "", "to and fro " * 1000]
    labels = make_dataframe(
        spark, LABELS_SCHEMA, [(n, n % 2) for n in range(len(texts))]
    )
    embedding_space = pickle.loads(
        pickle.dumps(fit_quality_model(documents(spark, enumerate(texts)), labels))
    ).space

    words = Words.of(pa.array(texts))
    hashes = words.hashes()
    doc_indices = words.owners()
    unique_hashes, word_ids = np.unique(hashes, return_inverse=True)
    assert len(embedding_space.vocabulary) == len(unique_hashes) > 4000

    index_vectors, shape_vectors = (
        quality._sum_index_vectors(feature_hashes, np.arange(len(hashes)), len(hashes))
        for feature_hashes in (hashes, quality._hash_word_shapes(words, hashes))
    )
    context_vectors = np.zeros((len(unique_hashes), quality.DIMENSIONS))
    for i in np.flatnonzero(doc_indices[:-1] == doc_indices[1:]):
        context_vectors[word_ids[i]] += index_vectors[i + 1]
        context_vectors[word_ids[i + 1]] += index_vectors[i]
    context_vectors /= np.maximum(
        np.linalg.norm(context_vectors, axis=1, keepdims=True), 1e-9
    )
    embeddings = index_vectors + shape_vectors + context_vectors[word_ids]
    expected = [
        embeddings[doc_indices == n].sum(axis=0) / max(len(text.split()), 1)
        for n, text in enumerate(texts)
    ]
    assert embedding_space.pool(pa.array(texts))[
        :, : quality.DIMENSIONS
    ] == pytest.approx(np.array(expected), abs=1e-12)


def test_hidden_layer_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(1).normal(size=(2000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    assert (
        np.mean(
            (train_network(points[:1000], labels[:1000]).logits(points[1000:]) > 0)
            == labels[1000:]
        )
        > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


@pytest.mark.parametrize(("per_label", "size"), [(False, 50), (True, 55)])
def test_sample_is_bounded_and_independent_of_partitioning(spark, per_label, size):
    def collect_sample(n_partitions: int) -> list[tuple]:
        docs = spark.range(0, 5000, 1, n_partitions).selectExpr(
            "id", "string(id) AS text", "int(id < 5) AS label"
        )
        return collect_sorted_rows(
            sample_labelled_documents(
                docs.select("id", "text"), docs.select("id", "label"), 50, per_label
            )
        )

    baseline = collect_sample(1)
    assert len(baseline) == size and baseline == collect_sample(7)
