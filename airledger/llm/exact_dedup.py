"""Exact deduplication in stages: compare text length, then a prefix hash, then a hash of the full text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from airledger.llm.frames import (
    aggregate_groups,
    filter_kept_documents,
    flag_bloom_matches,
    salted_join,
)
from airledger.session import checkpoint


def _find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).count().filter("count > 1")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = 256,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns for each input row.

    Identical texts form a group, and the largest id in each group is kept. Only texts with a duplicate length are
    grouped by prefix, and only those that match on both are hashed in full with SHA-256. Candidates pass from one
    stage to the next through a fixed-size Bloom filter, so the text itself is never shuffled.

    Null text is treated as an empty string. Duplicate rows each count toward ``group_size`` and get the same
    result. Null ids rank lowest. Other columns are ignored.
    """
    passthrough_cols = [struct(*carry).alias("carried")] if carry else []
    texts = docs.select(
        col(id_col).alias("doc_id"),
        coalesce(text_col, lit("")).alias("text"),
        *passthrough_cols,
    )
    texts = texts.selectExpr(
        "*",
        "octet_length(text) AS length",
        f"xxhash64(left(text, {prefix_chars})) AS opening",
    )

    fingerprints = checkpoint(texts.select("length", "opening"))
    same_length = flag_bloom_matches(
        fingerprints, _find_duplicate_keys(fingerprints, ["length"]), ["length"]
    ).filter("possible")
    flagged = flag_bloom_matches(
        texts,
        _find_duplicate_keys(same_length, ["length", "opening"]),
        ["length", "opening"],
    )
    hashed = checkpoint(
        flagged.selectExpr(
            "* EXCEPT (text, length, opening, possible)",
            "if(possible, unhex(sha2(text, 256)), NULL) AS digest",
        )
    )

    candidates = hashed.filter("digest IS NOT NULL")
    groups = aggregate_groups(candidates, ["digest"], "max(doc_id) AS keep_id")
    unique_docs = hashed.filter("digest IS NULL").selectExpr(
        "*", "1L AS group_size", "doc_id AS keep_id"
    )
    results = salted_join(candidates, groups, "digest", "doc_id").unionByName(
        unique_docs
    )
    return results.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        *(["carried.*"] if carry else []),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row, with all columns, per document that `exact_duplicates` keeps. Rows with a null id are retained."""
    return filter_kept_documents(
        docs, exact_duplicates(docs, id_col, text_col), id_col, text_col
    )
