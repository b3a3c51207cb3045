"""Queries that run the corpus operators on a directory of tables, with production parameters.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding, label), each as ``<table>.parquet``. Each classifier excludes one fold of the
documents from training and flags it as ``held_out`` in its output, so that every run can report unbiased accuracy.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2

from airledger.llm import bpe, packing
from airledger.llm.embedding_dedup import embedding_duplicates
from airledger.llm.exact_dedup import exact_duplicates
from airledger.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_language,
)
from airledger.llm.line_dedup import remove_boilerplate
from airledger.llm.minhash import MinHashConfig, near_duplicates
from airledger.llm.quality import QualityModel, fit_quality_model, score_quality
from airledger.llm.toxicity import fit_toxicity_model, score_toxicity
from airledger.llm.training import in_fold
from airledger.sources.tables import read_table

SEQUENCE_LENGTH = 2048
EOD_TOKEN_ID = 0
MIN_SCORE = 0.3

# (number of folds, index of the held-out fold)
_LANGUAGE_HOLDOUT_FOLD = (5, 0)
_QUALITY_HOLDOUT_FOLD = (5, 0)
_TOXICITY_HOLDOUT_FOLD = (4, 2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from ``data_dir`` with all its columns."""
    return read_table(spark, data_dir, name, as_stored=True)


def _resolve_vocabulary_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def _select_predictions(
    scored: DataFrame, holdout_fold: tuple[int, int], *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        in_fold("doc_id", *holdout_fold).alias("held_out"),
        "score",
        predicted,
        *extra_cols
    )


def fit_corpus_language_filters(spark: SparkSession, data_dir: str) -> LanguageFilters:
    """Fit language filters on the corpus documents, excluding the held-out fold."""
    return fit_language_filters(
        read_corpus_table(spark, data_dir).filter(
            ~in_fold("doc_id", *_LANGUAGE_HOLDOUT_FOLD)
        )
    )


def fit_corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on the corpus labels, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold("doc_id", *_QUALITY_HOLDOUT_FOLD)
    )
    return fit_quality_model(read_corpus_table(spark, data_dir), labels)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents and split their token ids into pieces that fit in a training sequence."""
    tokenized = packing.tokenize(
        docs, _resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir), EOD_TOKEN_ID
    )
    return packing.split_into_pieces(tokenized, SEQUENCE_LENGTH)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, marking the largest id in each group as kept."""
    digest = sha2(coalesce("text", lit("")), 256)
    return exact_duplicates(
        read_corpus_table(spark, data_dir).withColumn("text_sha256", digest),
        carry=["text_sha256"],
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text."""
    predictions = identify_language(
        read_corpus_table(spark, data_dir), fit_corpus_language_filters(spark, data_dir)
    )
    return predictions.select(
        "doc_id",
        in_fold("doc_id", *_LANGUAGE_HOLDOUT_FOLD).alias("held_out"),
        "lang_pred",
        "score",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its most toxic clause."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold("doc_id", *_TOXICITY_HOLDOUT_FOLD)
    )
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    return _select_predictions(
        scored, _TOXICITY_HOLDOUT_FOLD, "n_clauses", "worst_clause"
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(read_corpus_table(spark, data_dir), tokenizer_dir)
    with_checksums = pieces.selectExpr(
        "* EXCEPT (token_ids)", "crc32(token_ids) AS ids_crc32"
    )
    return packing.pack_pieces(with_checksums, SEQUENCE_LENGTH)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    ranks = bpe.read_ranks(
        _resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return bpe.decode(
        bpe.encode(read_corpus_table(spark, data_dir), ranks), ranks
    ).selectExpr(
        "doc_id",
        "octet_length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.98 and return each one's degree and connected component."""
    return embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), label_col="label"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document's text."""
    return remove_boilerplate(read_corpus_table(spark, data_dir)).select(
        "doc_id", "source", "text", "n_dropped_lines"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high-quality prose."""
    return _select_predictions(
        score_quality(
            read_corpus_table(spark, data_dir),
            fit_corpus_quality_model(spark, data_dir),
        ),
        _QUALITY_HOLDOUT_FOLD,
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate component (Jaccard similarity >= 0.8 on four-word shingles)."""
    return near_duplicates(
        read_corpus_table(spark, data_dir), MinHashConfig(shingle_words=4)
    )
