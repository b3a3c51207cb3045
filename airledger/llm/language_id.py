"""Language identification with bit-sliced Bloom filters of letter n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash functions and are
stored side by side, one bit per language in each slot, so one lookup returns a bitmask of all languages that
contain an n-gram. A text is assigned the language with the most matches, after correcting for false positives.
"""

import math
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from airledger.llm.batches import (
    make_sliced_udf,
    splitmix64,
    iter_slice_bounds,
    to_struct_array,
)
from airledger.llm.frames import with_struct_fields
from airledger.llm.training import sample_labelled_documents
from airledger.operators.grouping import aggregate
from airledger.operators.joins import broadcast_if_small
from airledger.session import checkpoint

UNDETERMINED = "und"

_ORDERS = (3, 4, 5)
_N_PROBES = 3
_SLOT_BITS = 19

# Hashing needs about 70 bytes per character, so texts are processed in windows to bound memory use.
WINDOW_CHARS = 2**18

# An n-gram is characteristic of a language if its relative frequency is at least _MIN_SHARE (which caps each
# language at 100,000 n-grams) and it is at most _MAX_RIVALRY times as frequent in any other language.
_MIN_SHARE = 1e-5
_MAX_RIVALRY = 4

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def _iter_window_ngrams(
    text: str, start: int, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per order, the hashes and offsets of the n-grams that start in a window, even if they end past it."""
    span = size + max(_ORDERS)
    codepoints = np.frombuffer(
        text[start : start + span].ljust(span).encode("utf-32-le"), np.uint32
    )
    lowercase = np.zeros(codepoints.max() + 1, np.uint64)
    is_letter = np.zeros(codepoints.max() + 1, bool)
    for cp in np.flatnonzero(np.bincount(codepoints)):
        category = unicodedata.category(chr(cp))[0]
        lowercase[cp], is_letter[cp] = (
            ord(chr(cp).lower()[0]) if category in "LM" else 0
        ), category == "L"
    chars = lowercase[codepoints]
    in_word = chars > 0
    # The second character of an n-gram must be a letter, and only its first and last may lie outside the word.
    hashes, valid = chars, is_letter[codepoints][1:]
    for order in range(2, max(_ORDERS) + 1):
        hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + chars[order - 1 :]
        valid = valid[: len(hashes)] & in_word[max(order - 2, 1) :][: len(hashes)]
        if order in _ORDERS:
            offsets = np.flatnonzero(valid[:size])
            yield splitmix64(hashes[offsets]).view(np.int64), offsets


def _iter_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes and their text indices in bounded chunks. N-grams stay within a word and its boundaries."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    joined = "".join(padded)
    end_offsets = np.cumsum([len(text) for text in padded])
    for start in range(0, len(joined), WINDOW_CHARS):
        lengths_in_window = np.diff(
            end_offsets.clip(start, start + WINDOW_CHARS), prepend=start
        )
        text_indices = np.repeat(
            np.arange(len(padded), dtype=np.int32), lengths_in_window
        )
        for hashes, offsets in _iter_window_ngrams(joined, start, len(text_indices)):
            yield hashes, text_indices[offsets]


def _bloom_positions(hashes: np.ndarray) -> list[np.ndarray]:
    return [
        (hashes >> probe * _SLOT_BITS) & (2**_SLOT_BITS - 1)
        for probe in range(_N_PROBES)
    ]


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, where bit ``i % 8`` of ``masks[i // 8, slot]`` belongs to language i.

    ``usual_scores`` holds each language's baseline: the expected score of a text in that language. It is far below 1
    if most of the language's n-grams are rare.
    """

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    usual_scores: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def holding(cls, ngrams: Mapping[str, np.ndarray]) -> "LanguageFilters":
        """Build filters from each language's n-gram hashes. Earlier languages take precedence on tied scores."""
        masks = np.zeros((len(ngrams) // 8 + 1, 2**_SLOT_BITS), np.uint8)
        fp_rates = []
        for lang_index, hashes in enumerate(ngrams.values()):
            slots = np.unique(np.concatenate(_bloom_positions(hashes)))
            masks[lang_index // 8, slots] |= 1 << lang_index % 8
            fp_rates.append((len(slots) / 2**_SLOT_BITS) ** _N_PROBES)
        return cls(tuple(ngrams), masks, np.array(fp_rates))

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram count and its match rate per language, corrected for false positives."""
        totals = np.zeros(len(texts))
        hits = np.zeros((len(texts), len(self.masks), 8))
        for hashes, text_indices in _iter_ngrams(texts):
            slots = _bloom_positions(hashes)
            for plane, masks in enumerate(self.masks):
                match_masks = np.bitwise_and.reduce(
                    [masks[probe_slots] for probe_slots in slots]
                )
                mask_counts = np.bincount(
                    text_indices << 8 | match_masks, minlength=len(texts) << 8
                ).reshape(-1, 256)
                hits[:, plane] += mask_counts @ _BITS_OF_BYTE
            totals += mask_counts.sum(axis=1)
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(totals, 1)[:, None]
        )
        return totals, np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language (``lang_pred``) and its ``score`` for each text."""
        totals, scores = self.shares(texts)
        scores = np.pad(scores, [(0, 0), (0, 1)])
        best = np.where(totals > 0, scores.argmax(axis=1), len(self.languages))
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best),
            score=scores.max(axis=1),
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for start, stop in iter_slice_bounds(texts):
                for hashes, _ in _iter_ngrams(texts[start:stop]):
                    ngrams, counts = np.unique(hashes, return_counts=True)
                    yield pa.record_batch(
                        {
                            "label": pa.repeat(label, len(ngrams)),
                            "ngram": ngrams,
                            "n": counts,
                        }
                    )


def fit_language_filters(
    docs: DataFrame,
    max_examples: int = 2000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageFilters:
    """Fit language filters on the full texts of at most ``max_examples`` documents per language.

    Documents with a null id or language are ignored, as are texts without letters. If there is no usable training
    data, the result contains no languages.
    """
    labels = docs.select(id_col, col(lang_col).cast("string"))
    sample = sample_labelled_documents(
        docs.select(id_col, text_col), labels, max_examples, per_label=True
    )
    partial_counts = sample.mapInArrow(
        _count_ngrams, "label string, ngram bigint, n bigint"
    )
    counts = checkpoint(aggregate(partial_counts, ["label", "ngram"], "sum(n) AS n"))
    totals = broadcast_if_small(aggregate(counts, ["label"], "sum(n) AS total"))
    frequent = (
        counts.join(totals, "label")
        .selectExpr("*", "n / total AS share")
        .filter(f"share >= {_MIN_SHARE}")
    )
    with_max_share = frequent.selectExpr(
        "*", "max(share) OVER (PARTITION BY ngram) AS highest"
    )
    # Leave-one-out estimate: an occurrence counts towards the baseline score only if its n-gram is frequent even
    # without it, as it would have to be for an unseen text.
    baseline_expr = f"if(greatest(n - 1, 1) / total >= {_MIN_SHARE}, share, 0) AS usual"
    characteristic = (
        with_max_share.filter(f"share * {_MAX_RIVALRY} >= highest")
        .selectExpr("label", "ngram", baseline_expr)
        .toArrow()
    )
    languages = [
        row.label
        for row in sorted(totals.collect(), key=lambda row: (-row.total, row.label))
    ]
    profiles = {
        label: characteristic.filter(pc.equal(characteristic["label"], label))
        for label in languages
    }
    filters = LanguageFilters.holding(
        {label: profile["ngram"].to_numpy() for label, profile in profiles.items()}
    )
    return replace(
        filters,
        usual_scores={
            label: math.fsum(profile["usual"].to_numpy())
            for label, profile in profiles.items()
        },
    )


def _predict_language(filters: LanguageFilters, text_col: str) -> Column:
    return make_sliced_udf(
        filters.identify, "struct<lang_pred: string, score: double>"
    )(text_col)


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams characteristic of that language.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the filters contain no
    languages. Ties go to the language with more training text. Very long texts are processed in windows, which
    doesn't affect the result. Rows are scored independently and without a shuffle, so duplicates and other columns
    pass through. Existing ``lang_pred`` and ``score`` columns are replaced.
    """
    return with_struct_fields(docs, _predict_language(filters, text_col))


def filter_by_language_score(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that are mostly in one known language, unchanged.

    ``min_score`` is relative to the language's baseline score, so n-grams that are too rare for its filter don't
    penalise a text. For a language without a baseline, it is a fraction of all the text's n-grams. If the filters
    contain no languages, all documents are returned.
    """
    if not filters.languages:
        return docs
    prediction = _predict_language(filters, text_col)
    thresholds = [
        min_score * (filters.usual_scores.get(language) or 1.0)
        for language in filters.languages
    ]
    threshold = map_from_arrays(lit(list(filters.languages)), lit(thresholds))[
        prediction["lang_pred"]
    ]
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= threshold)
    )
