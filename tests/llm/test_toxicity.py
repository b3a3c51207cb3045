"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import queries, toxicity
from airledger.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from airledger.llm.toxicity_grammar import Grammar, TokenRole
from tests.llm.support import (
    with_conflicting_columns,
    documents,
    preserves_conflicting_columns,
    generate_text,
    read_table_rows,
)
from tests.support import make_dataframe, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def score_texts(
    texts: list[str], model: ToxicityModel = ToxicityModel()
) -> list[float]:
    return model.score(pa.array(texts)).field("score").to_pylist()


@pytest.mark.parametrize(
    ("toxic", "harmless"),
    [
        ("You are an idiot.", "The village idiot is a stock figure."),
        ("You're such a MORON!", "You aren't a moron."),
        ("I will kill you", "I will kill the old process for you"),
        ("I am going to hurt you.", "I would never try to hurt you."),
        ("You are worthless.", "The letter said that you are worthless."),
        (
            'Post "hello" again, you stupid clown',
            'Posts like "you stupid clown" get removed',
        ),
        ("I'm not joking, you loser", "I don’t think you’re a loser"),
        ("So it was reported. You are scum.", "Is it you? Scum floats on the pond."),
    ],
)
def test_score_depends_on_clause_context(toxic, harmless):
    toxic_score, harmless_score = score_texts([toxic, harmless])
    assert toxic_score > 0.5 and harmless_score < queries.MIN_SCORE


def test_composed_transducer_matches_five_transducers_applied_sequentially():
    grammar, rng = Grammar(), np.random.default_rng(1)
    composed_transducer = grammar.compiled()
    for clause in rng.integers(TokenRole.STOP, size=(500, 12)).tolist():
        roles = list(clause)
        weights = np.ones(len(clause))
        for transducer in (
            grammar.reported_speech,
            grammar.negation,
            grammar.target,
            grammar.insult,
            grammar.threat,
        ):
            state = 0
            for index, role in enumerate(roles):
                state, roles[index], weight = transducer(state, role)
                weights[index] *= weight
        expected = weights[np.array(roles) == TokenRole.MATCH]
        assert [
            weight for _, weight in composed_transducer.matches(clause)
        ] == pytest.approx(expected.tolist())


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark, tables):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(tables, "labels")
    }
    result = collect_sorted_rows(
        queries.toxicity(spark, tables), "doc_id", "held_out", "score", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _, _ in result
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in result
    )
    positive_rates = [
        np.mean(
            [row[3] for row in result if row[1] and true_labels.get(row[0]) == label]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.75


def test_learns_new_insults_without_overfitting_to_duplicated_text(spark):
    duplicated_text = generate_text(60, seed=1000)
    texts = [
        f"{generate_text(30, n)} zorblat {generate_text(5, -n)} zorblatting{'xyz'[n % 3] * n}"
        for n in range(1, 41)
    ]
    texts += [f"{duplicated_text} zorblat zorblat"] * 60 + [
        generate_text(40, n) for n in range(100, 400)
    ]
    labels = make_dataframe(
        spark, LABELS_SCHEMA, [(n, int(n < 100)) for n in range(len(texts))]
    )
    model = fit_toxicity_model(
        with_conflicting_columns(documents(spark, enumerate(texts))),
        with_conflicting_columns(labels),
    )
    scores = score_texts(
        [
            "a zorblat and a zorblat",
            "you zorblatter",
            " ".join(duplicated_text.split()[:6]),
            "you idiot",
        ],
        model,
    )
    assert [score >= queries.MIN_SCORE for score in scores] == [True, True, False, True]


def fit_model(spark, toxic: list[str], clean: list[str], **options) -> ToxicityModel:
    labels = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [(n, int(n < len(toxic))) for n in range(len(toxic) + len(clean))],
    )
    return fit_toxicity_model(
        documents(spark, enumerate(toxic + clean)), labels, **options
    )


def test_training_texts_are_deduplicated_before_sampling(spark):
    toxic = [f"{generate_text(30, n)} zorblat" for n in range(20)] + [
        f"{generate_text(2000, seed=1000)} you idiot"
    ]
    clean = [generate_text(40, n) for n in range(100, 300)]
    model_with_duplicates = fit_model(
        spark, toxic + toxic[-1:] * 300, clean, max_examples=len(toxic + clean)
    )
    assert score_texts(["you zorblat"], model_with_duplicates)[0] > 0.5
    baseline = fit_model(spark, toxic, clean)
    assert model_with_duplicates.weights == pytest.approx(
        baseline.weights
    ) and model_with_duplicates.bias == pytest.approx(baseline.bias)


def test_learns_all_predictive_terms_in_large_vocabulary(spark):
    insults = sorted(
        set(generate_text(3000, seed=1000).split()) - set(generate_text(400).split())
    )
    toxic = [f"{' '.join(insults[n % 100 :: 100])} {n}" for n in range(600)]
    model = fit_model(spark, toxic, [f"{generate_text(400)} {n}" for n in range(300)])
    assert len(insults) > 2500 and all(
        model.weights.get(word, 0) > 0 for word in insults
    )


def test_zero_weight_terms_are_pruned_unless_they_override_a_stem():
    weights = {
        "zorbl*": 6.0,
        "zorblume": 0.0,
        "zorblen*": 0.0,
        "table": 0.0,
        "table*": 0.0,
    }
    model = ToxicityModel(dict.fromkeys(weights, TokenRole.INSULT), weights=weights)
    pruned = toxicity._prune_zero_weight_terms(model, list(weights))
    assert list(pruned.lexicon) == ["zorbl*", "zorblume", "zorblen*"]
    texts = ["zorblat", "zorblume", "zorblender", "table", "tables"]
    assert score_texts(texts, pruned) == score_texts(texts, model)


def test_handles_edge_cases_and_detects_abuse_at_end_of_long_text(spark):
    long_text = f"{generate_text(200_000)}. A fool, they say. You pathetic loser! You stupid idiot!"
    result = score_toxicity(
        with_conflicting_columns(
            documents(
                spark,
                [(1, None), (2, ""), (3, long_text), (3, long_text), (None, "?!")],
            )
        )
    )
    baseline = score_texts([""])[0]
    assert collect_sorted_rows(result, "doc_id", "n_clauses", "worst_clause") == [
        (1, 0, None),
        (2, 0, None),
        *[(3, 3, "You pathetic loser!")] * 2,
        (None, 0, None),
    ]
    assert [
        score for _, score in collect_sorted_rows(result, "doc_id", "score")
    ] == pytest.approx([baseline, baseline, 1, 1, baseline])
    assert preserves_conflicting_columns(result, but=["score"])


def test_empty_input_returns_default_model_and_no_rows(spark):
    model = fit_toxicity_model(
        documents(spark, []),
        make_dataframe(spark, LABELS_SCHEMA, [(1, None), (None, 1)]),
    )
    assert (
        model == ToxicityModel()
        and score_toxicity(documents(spark, []), model).isEmpty()
    )
