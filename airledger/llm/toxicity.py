"""Toxicity scoring based on clause-level matches of a weighted pattern grammar.

A lexicon assigns each word a role and each abusive term a weight. The grammar scales that weight by clause context.
A text's log-odds are a bias plus the sum over its matched clauses, minus a length penalty. Training on labelled texts
adds terms in any language to the lexicon and tunes the weights; the English seed lexicon also works without training.
"""

import math
import struct
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    xxhash64,
)

from airledger.llm.batches import (
    CachingChunkEncoder,
    EncodedTexts,
    make_sliced_udf,
    to_struct_array,
)
from airledger.llm.frames import with_struct_fields
from airledger.llm.toxicity_grammar import TransitionTable, Grammar, TokenRole
from airledger.llm.training import (
    Adam,
    select_binary_labels,
    sample_labelled_documents,
    deduplicate_examples,
    sigmoid,
)
from airledger.operators.grouping import aggregate
from airledger.session import checkpoint

# English words and common punctuation, grouped by role. "'t" is the suffix of "don't" and "isn't".
_SEED_WORDS_BY_ROLE = {
    TokenRole.INSULT: """asshole assholes bastard bastards bitch clown cretin disgusting dumb dumbass fool fools idiot
        idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash ugly
        vermin worthless""".split(),
    TokenRole.THREAT: "beat burn choke destroy hurt kill murder punch shoot slap stab strangle".split(),
    TokenRole.TARGET: "you your yourself yourselves u him her them".split(),
    TokenRole.NEGATION: "not never neither nor nobody hardly cannot 't ’t".split(),
    TokenRole.REPORT: "said says wrote writes called claimed claims quoted reported shouted yelled alleged".split(),
    TokenRole.QUOTE: '"“”„«»',
    TokenRole.PAUSE: ",",
    TokenRole.STOP: ".!?;\n。！？",
}
SEED_LEXICON = {
    word: role for role, words in _SEED_WORDS_BY_ROLE.items() for word in words
}

_LETTERS_PATTERN = r"[\p{L}\p{M}]+"
_TOKEN_PATTERN = regex.compile(rf"""['’]t\b|{_LETTERS_PATTERN}|["“”„«»,.!?;\n。！？]""")

# A stem such as "idiot*" matches any word with that prefix, unless the word has a more specific entry.
_STEM_LENGTHS = range(8, 4, -1)
_ROLE_BITS = 4

# With these priors, a single insult scores just under 0.3, and a targeted insult or a threat scores well above it.
_PRIOR_BIAS = -4.0
_PRIOR_WEIGHT = 3.0
_PRIOR_STRENGTH = 0.05
_TRAINING_STEPS = 600

# Thresholds for candidate terms: precision (adjusted for the base rate) and log-likelihood ratio.
_MIN_PRECISION = 0.4
_MIN_LOG_LIKELIHOOD = 7.0


class _Clause(NamedTuple):
    text_no: int
    start: int
    stop: int
    matches: list[tuple[int, float]]  # (term index, grammar weight)


def _length_allowance(n_words: np.ndarray) -> np.ndarray:
    """Return the length feature that offsets incidental, non-toxic matches in longer texts."""
    return np.log1p(n_words / 200)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a grammar and term weights. Terms missing from ``weights`` use the prior weight."""

    lexicon: Mapping[str, TokenRole] = field(default_factory=lambda: SEED_LEXICON)
    grammar: Grammar = Grammar()
    weights: Mapping[str, float] = field(default_factory=dict)
    bias: float = _PRIOR_BIAS
    length_penalty: float = 0.0

    @cached_property
    def term_weights(self) -> np.ndarray:
        """The weight of each term, in lexicon order."""
        return np.array(
            [self.weights.get(term, _PRIOR_WEIGHT) for term in self.lexicon]
        )

    @cached_property
    def _machine(self) -> TransitionTable:
        return self.grammar.compiled()

    @cached_property
    def _read(self) -> Callable[[pa.Array], EncodedTexts]:
        """An encoder that emits one code per token: the role in the low bits and the term index in the high bits."""
        codes = {
            term: index << _ROLE_BITS | role
            for index, (term, role) in enumerate(self.lexicon.items())
        }
        stem_prefixes = {
            term[: _STEM_LENGTHS[-1]] for term in codes if term.endswith("*")
        }

        def encode_token(token: str) -> int:
            if token in codes or token[: _STEM_LENGTHS[-1]] not in stem_prefixes:
                return codes.get(token, 0)
            return next(
                (
                    codes[stem]
                    for n in _STEM_LENGTHS
                    if (stem := f"{token[:n]}*") in codes
                ),
                0,
            )

        def encode_chunks(chunks: list[str]) -> Iterator[bytes]:
            for chunk in chunks:
                tokens = _TOKEN_PATTERN.findall(chunk.lower())
                yield struct.pack(f"<{len(tokens)}I", *map(encode_token, tokens))

        return CachingChunkEncoder(encode_chunks)

    def _matched_clauses(
        self, encoded: EncodedTexts
    ) -> tuple[list[_Clause], np.ndarray]:
        """Return the matched clauses and each text's word count. Only clauses with an abusive term can match."""
        roles = encoded.codes & (2**_ROLE_BITS - 1)
        terms = encoded.codes >> _ROLE_BITS
        clause_bounds = np.union1d(
            encoded.bounds, np.flatnonzero(roles == TokenRole.STOP) + 1
        )
        abusive_positions = np.flatnonzero(
            (roles == TokenRole.INSULT) | (roles == TokenRole.THREAT)
        )
        clauses = []
        for index in np.unique(
            np.searchsorted(clause_bounds, abusive_positions, "right")
        ):
            start, stop = clause_bounds[index - 1], clause_bounds[index]
            raw_matches = self._machine.matches(roles[start:stop].tolist())
            if matches := [
                (int(terms[start + position]), weight)
                for position, weight in raw_matches
            ]:
                clauses.append(
                    _Clause(
                        np.searchsorted(encoded.bounds, start, "right") - 1,
                        start,
                        stop,
                        matches,
                    )
                )
        return clauses, np.diff(
            np.searchsorted(np.flatnonzero(roles < TokenRole.QUOTE), encoded.bounds)
        )

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Extract each text's features: its word count and the total grammar weight of each matched term."""
        clauses, n_words = self._matched_clauses(self._read(texts))
        totals: list[dict[int, float]] = [{} for _ in range(len(texts))]
        for clause in clauses:
            for term, weight in clause.matches:
                totals[clause.text_no][term] = (
                    totals[clause.text_no].get(term, 0.0) + weight
                )
        return to_struct_array(
            n_words=n_words,
            terms=pa.array([list(total) for total in totals], pa.list_(pa.int32())),
            amounts=pa.array(
                [list(total.values()) for total in totals], pa.list_(pa.float64())
            ),
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``score``, matched clause count (``n_clauses``) and ``worst_clause`` text."""
        encoded = self._read(texts)
        clauses, n_words = self._matched_clauses(encoded)
        scored: list[list[tuple[float, _Clause]]] = [[] for _ in range(len(texts))]
        for clause in clauses:
            scored[clause.text_no].append(
                (
                    sum(
                        self.term_weights[term] * factor
                        for term, factor in clause.matches
                    ),
                    clause,
                )
            )
        totals = np.array([sum(weight for weight, _ in entries) for entries in scored])
        worst = [
            max(entries, key=lambda entry: entry[0])[1] if entries else None
            for entries in scored
        ]
        return to_struct_array(
            score=sigmoid(
                self.bias + totals - self.length_penalty * _length_allowance(n_words)
            ),
            n_clauses=[len(entries) for entries in scored],
            worst_clause=pa.array(
                [
                    clause and encoded.source(clause.start, clause.stop).strip()
                    for clause in worst
                ],
                "string",
            ),
        )


def _find_candidate_terms(sample: DataFrame) -> list[str]:
    """Return the words and stems that are significantly overrepresented in toxic texts."""
    words = explode(
        array_distinct(regexp_extract_all(lower("text"), lit(_LETTERS_PATTERN), 0))
    )
    count_exprs = ("sum(n_toxic) AS n_toxic", "sum(n) AS n")
    occurrences = sample.select(
        words.alias("term"), col("label").alias("n_toxic"), lit(1).alias("n")
    )
    word_counts = checkpoint(aggregate(occurrences, ["term"], *count_exprs))
    n_toxic, n = word_counts.selectExpr(*count_exprs).first()
    if not n_toxic or n_toxic == n:
        return []

    exploded = word_counts.selectExpr(
        "*", f"explode(sequence({_STEM_LENGTHS[-1]}, {_STEM_LENGTHS[0]})) AS cut"
    )
    stem_counts = aggregate(
        exploded.filter("cut <= length(term)"),
        ["left(term, cut) || '*' AS term"],
        *count_exprs,
    )
    base_rate = n_toxic / n
    log_likelihood_ratio = (
        f"n_toxic * (ln(n_toxic / n) - {math.log(base_rate)})"
        f" + (n - n_toxic) * nvl(ln(1 - n_toxic / n) - {math.log1p(-base_rate)}, 0)"
    )
    precise_terms = word_counts.union(stem_counts).filter(
        f"n_toxic / n >= {base_rate + _MIN_PRECISION * (1 - base_rate)}"
    )
    significant_terms = precise_terms.filter(
        f"{log_likelihood_ratio} >= {_MIN_LOG_LIKELIHOOD}"
    )
    return sorted(row.term for row in significant_terms.select("term").collect())


def _fit_term_weights(model: ToxicityModel, examples: pa.Table) -> ToxicityModel:
    """Fit a logistic regression on the grammar's matches, L2-regularised towards the model's current weights."""
    terms, amounts = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "amounts")
    )
    row_indices = pc.list_parent_indices(examples["terms"]).to_numpy()
    labels = examples["label"].to_numpy()
    length_feature = _length_allowance(examples["n_words"].to_numpy())

    priors = [
        model.term_weights,
        np.array([model.bias]),
        np.array([model.length_penalty]),
    ]
    weights, bias, penalty = parameters = [prior.copy() for prior in priors]
    optimiser = Adam(parameters, rate=0.1)
    for _ in range(_TRAINING_STEPS):
        logits = (
            bias
            + np.bincount(row_indices, weights[terms] * amounts, len(labels))
            - penalty * length_feature
        )
        error = sigmoid(logits) - labels
        grads = [
            np.bincount(terms, error[row_indices] * amounts, len(weights)),
            error.sum(),
            -error @ length_feature,
        ]
        optimiser.step(
            [
                g + _PRIOR_STRENGTH * (param - prior)
                for g, param, prior in zip(grads, parameters, priors)
            ]
        )
        # Clip at zero so that no term lowers the score and length alone never raises it.
        np.maximum(weights, 0, out=weights)
        np.maximum(penalty, 0, out=penalty)
    learned_weights = dict(zip(model.lexicon, weights.tolist()))
    return replace(
        model, weights=learned_weights, bias=bias.item(), length_penalty=penalty.item()
    )


def _prune_zero_weight_terms(
    model: ToxicityModel, candidates: list[str]
) -> ToxicityModel:
    """Drop zero-weight candidates from the model, except those that override a weighted stem."""
    zero_weight_terms = {term for term in candidates if not model.weights[term]}
    active = model.lexicon.keys() - zero_weight_terms
    retained = [
        term
        for term in model.lexicon
        if term in active or any(f"{term[:n]}*" in active for n in _STEM_LENGTHS)
    ]
    lexicon, weights = (
        {term: entries[term] for term in retained}
        for entries in (model.lexicon, model.weights)
    )
    return replace(model, lexicon=lexicon, weights=weights)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    start: ToxicityModel = ToxicityModel(),
    max_examples: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Extend and tune a model on the full text of at most ``max_examples`` documents labelled 1 (toxic) or 0.

    Exact duplicates with the same label count as one example. Every word and stem that is overrepresented in toxic
    texts is fitted, and is added to the lexicon as an insult if its weight is positive. Weights are fitted jointly,
    so a word that is overrepresented only through near-duplicates of one toxic text gets a negligible weight. Other
    label values and labels without a document are ignored. With no examples, ``start`` is returned unchanged.
    """
    texts = docs.select(id_col, text_col)
    sample = sample_labelled_documents(
        texts,
        deduplicate_examples(texts, select_binary_labels(labels, id_col, label_col)),
        max_examples,
    )
    new_terms = [
        term for term in _find_candidate_terms(sample) if term not in start.lexicon
    ]
    extended = replace(
        start,
        lexicon={**start.lexicon, **dict.fromkeys(new_terms, TokenRole.INSULT)},
        weights={**start.weights, **dict.fromkeys(new_terms, 0.0)},
    )
    evidence_udf = make_sliced_udf(
        extended.evidence,
        "struct<n_words: bigint, terms: array<int>, amounts: array<double>>",
    )
    examples = sample.select(
        "label",
        xxhash64("label", "text").alias("draw"),
        evidence_udf("text").alias("evidence"),
    )
    examples = examples.select("label", "draw", "evidence.*").toArrow().sort_by("draw")
    return (
        _prune_zero_weight_terms(_fit_term_weights(extended, examples), new_terms)
        if examples.num_rows
        else start
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), text_col: str = "text"
) -> DataFrame:
    """Add the full text's ``score`` (0 to 1), its matched clause count (``n_clauses``) and its ``worst_clause``.

    Null and empty texts get the model's base rate and a null clause. Ties for the worst clause go to the first.
    Rows are scored independently, so duplicate rows and other columns are preserved; existing columns with the
    three output names are overwritten. No shuffle is required.
    """
    score_udf = make_sliced_udf(
        model.score, "struct<score: double, n_clauses: bigint, worst_clause: string>"
    )
    return with_struct_fields(docs, score_udf(text_col))
