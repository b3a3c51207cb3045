import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import language_id, queries
from airledger.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_language,
    filter_by_language_score,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    with_conflicting_columns,
    documents,
    preserves_conflicting_columns,
    generate_text,
    read_table_rows,
)
from tests.support import make_dataframe, collect_sorted_rows

# Ten synthetic languages with disjoint eight-character alphabets.
LANGUAGE_ALPHABETS = {
    f"l{n}": "".join(chr(0x4E00 + 8 * n + letter) for letter in range(8))
    for n in range(10)
}


def generate_language_text(language: str, n_words: int, seed: int = 0) -> str:
    return generate_text(n_words, seed).translate(
        {ord("a") + n: LANGUAGE_ALPHABETS[language][n % 4] for n in range(26)}
    )


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (n, generate_language_text(language, 3000), language, None, None)
        for n, language in enumerate(LANGUAGE_ALPHABETS)
    ]
    rows += [
        (20, None, "l0", None, None),
        (21, "words", None, None, None),
        (22, "123", "digits", None, None),
    ]
    return fit_language_filters(
        with_conflicting_columns(
            make_dataframe(spark, DOCUMENTS_SCHEMA, [*rows, rows[0]])
        )
    )


def test_identifies_language_of_held_out_documents(spark, tables):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(tables, "documents")
    }
    result = collect_sorted_rows(queries.language_id(spark, tables))
    assert len(result) == len(true_labels) and all(0 <= row[3] <= 1 for row in result)
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in result
    )
    assert (
        np.mean(
            [
                true_labels[doc_id] == language
                for doc_id, held_out, language, _ in result
                if held_out
            ]
        )
        > 0.98
    )


def test_distinguishes_languages_when_bitmask_exceeds_one_byte(filters):
    predictions = filters.identify(
        pa.array(
            [
                generate_language_text(language, 20, seed=1)
                for language in LANGUAGE_ALPHABETS
            ]
        )
    ).to_pylist()
    assert (
        [prediction["lang_pred"] for prediction in predictions]
        == list(LANGUAGE_ALPHABETS)
        == sorted(filters.languages)
    )
    assert all(prediction["score"] > 0.9 for prediction in predictions)


def test_bloom_filter_false_positives_do_not_inflate_score():
    random_hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 300_000)
    overloaded_filters = LanguageFilters.holding({"noise": random_hashes})
    assert overloaded_filters.false_positive_rates[0] > 0.5
    assert overloaded_filters.shares(pa.array([generate_text(5000)]))[1].item() < 0.03


def test_handles_edge_cases_and_scores_long_text_without_truncation(spark, filters):
    long_text = (
        f"{generate_language_text('l1', 20_000)} {generate_language_text('l2', 60_000)}"
    )
    texts = [
        None,
        "",
        "12 - \N{COMBINING ACUTE ACCENT}!",
        "x",
        long_text,
        generate_language_text("l3", 9),
        generate_language_text("l3", 9),
    ]
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    result = identify_language(docs, filters)
    predictions = collect_sorted_rows(result, "doc_id", "lang_pred", "score")
    assert [row[1] for row in predictions] == [
        "und",
        "und",
        "und",
        "l0",
        "l2",
        "l3",
        "l3",
    ]
    assert [row[2] for row in predictions[:4]] == [0.0] * 4 and predictions[4][
        2
    ] == pytest.approx(0.75, abs=0.02)
    assert preserves_conflicting_columns(result, but=["score"])
    filtered_df = filter_by_language_score(docs, filters)
    assert (
        collect_sorted_rows(filtered_df, "doc_id") == [(4,), (5,), (6,)]
        and filtered_df.columns == docs.columns
    )


def test_language_with_mostly_rare_ngrams_uses_its_own_score_threshold(spark):
    # Synthetic language with 3,000 characters and no spaces: a few common words mixed with random ones.
    def generate_rare_ngram_text(seed: int) -> str:
        rng = np.random.default_rng(seed)
        common_words = 4 * rng.integers(50, size=(200, 1)) + np.arange(4)
        return "".join(
            map(
                chr,
                0x5000
                + np.hstack([common_words, rng.integers(3000, size=(200, 3))]).ravel(),
            )
        )

    rows = [
        (n, generate_rare_ngram_text(n), "wide", None, None) for n in range(100)
    ] + [(100, generate_language_text("l0", 3000), "l0", None, None)]
    fitted_filters = fit_language_filters(make_dataframe(spark, DOCUMENTS_SCHEMA, rows))
    clean = [
        generate_rare_ngram_text(1000),
        generate_rare_ngram_text(1001),
        generate_language_text("l0", 50, seed=1),
    ]
    foreign = [
        generate_text(300),
        f"{generate_rare_ngram_text(1002)[:200]} {generate_text(300)}",
        f"{generate_language_text('l0', 100)} {generate_text(200)}",
        None,
    ]
    docs = documents(spark, enumerate(clean + foreign))
    predictions = collect_sorted_rows(
        identify_language(docs, fitted_filters), "doc_id", "lang_pred", "score"
    )
    assert all(
        language == "wide" and score < 0.3 for _, language, score in predictions[:2]
    )
    assert collect_sorted_rows(
        filter_by_language_score(docs, fitted_filters), "doc_id"
    ) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("window_chars", [1, 2, 7, 100])
def test_windowing_does_not_drop_or_duplicate_ngrams(
    filters, monkeypatch, window_chars
):
    texts = pa.array(
        [
            generate_language_text("l1", 30),
            None,
            "",
            "x",
            f"{generate_language_text('l2', 9)}, {generate_language_text('l9', 20).replace(' ', '')}",
        ]
    )
    expected = filters.shares(texts)
    monkeypatch.setattr(language_id, "WINDOW_CHARS", window_chars)
    assert all(map(np.array_equal, filters.shares(texts), expected))


@pytest.mark.parametrize("unit", ["some words ", "unbroken"])
def test_peak_memory_is_a_small_multiple_of_text_size(filters, unit):
    texts = pa.array([unit * 1_000_000])
    tracemalloc.start()
    try:
        filters.identify(texts)
        assert tracemalloc.get_traced_memory()[1] < 8 * texts.nbytes
    finally:
        tracemalloc.stop()


def test_empty_training_set_predicts_undetermined_and_filters_nothing(spark):
    empty_filters = fit_language_filters(documents(spark, []))
    docs = documents(spark, [(1, "some words")])
    assert collect_sorted_rows(
        identify_language(docs, empty_filters), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert (
        filter_by_language_score(docs, empty_filters).count() == 1
        and identify_language(documents(spark, []), empty_filters).isEmpty()
    )
