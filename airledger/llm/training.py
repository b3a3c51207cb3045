"""Shared classifier training utilities: fold assignment, bounded sampling of labelled texts, and an optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, desc, lit, when

from airledger.llm.frames import with_join_hint
from airledger.operators.grouping import aggregate
from airledger.operators.ordering import top_n_per_group
from airledger.session import checkpoint

# Samples are bounded in size, so a fixed number of partitions is enough.
SAMPLE_TASKS = 12

_MAX_DOWNSAMPLED_STRATA = 1000


def in_fold(id_col: str, n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col(id_col).cast("string")) % n_folds).eqNullSafe(fold)


def _downsample_strata(df: DataFrame, stratum: Column, target_size: int) -> DataFrame:
    """Keep about ``target_size`` rows with the lowest ``draw`` per large stratum, so no task ranks a full stratum."""
    large_strata = (
        df.groupBy(stratum.alias("stratum")).count().filter(f"count > {target_size}")
    )
    fraction = when(lit(False), 1.0)
    for name, count in large_strata.orderBy(desc("count")).take(
        _MAX_DOWNSAMPLED_STRATA
    ):
        fraction = fraction.when(stratum == name, target_size / count)
    return df.filter(col("draw") <= fraction.otherwise(1.0))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int, per_label: bool = False
) -> DataFrame:
    """Sample at most ``max_examples`` labels, in total or per label, and return ``doc_id``, ``label`` and ``text``.

    ``docs`` must have the columns (id, text) and ``labels`` (id, label), in that order. Ids are sampled by hash,
    so the result doesn't depend on partitioning, and only the sampled texts are shuffled. Rows with a null id or
    label are dropped, null texts become empty strings, and duplicate rows are removed.
    """
    hashed = (
        labels.toDF("doc_id", "label")
        .dropna()
        .selectExpr("*", f"xxhash64(doc_id) / {2**64}D + 0.5 AS draw")
    )
    candidates = _downsample_strata(
        hashed, col("label") if per_label else lit(True), 2 * max_examples + 100
    ).distinct()
    sort_cols = ["draw", "doc_id", "label"]
    if per_label:
        sampled = top_n_per_group(candidates, ["label"], sort_cols, max_examples)
    else:
        sampled = candidates.orderBy(*sort_cols).limit(max_examples)
    texts = docs.toDF("doc_id", "text").join(
        with_join_hint(checkpoint(sampled.select("doc_id", "label"))), "doc_id"
    )
    texts = texts.selectExpr("doc_id", "label", "coalesce(text, '') AS text")
    return checkpoint(
        texts.repartition(SAMPLE_TASKS, "doc_id").distinct().coalesce(SAMPLE_TASKS)
    )


def deduplicate_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate examples by text and label, returning each group's smallest id and its label.

    Inputs are the same as for `sample_labelled_documents`. Text hashes are shuffled instead of the texts. Null texts
    are treated as empty, and labels without a document are dropped.
    """
    digests = docs.toDF("doc_id", "text").selectExpr(
        "doc_id", "xxhash64(coalesce(text, '')) AS digest"
    )
    labelled = digests.join(
        labels.toDF("doc_id", "label").hint("shuffle_hash"), "doc_id"
    )
    return checkpoint(
        aggregate(labelled, ["digest", "label"], "min(doc_id) AS doc_id").select(
            "doc_id", "label"
        )
    )


def select_binary_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Select the id and integer label of the rows labelled 0 or 1."""
    label = col(label_col).try_cast("int")
    return labels.filter(label.isin(0, 1)).select(id_col, label)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Gradient descent with per-parameter adaptive learning rates (Kingma and Ba, 2015)."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Update the parameters in place."""
        self._steps += 1
        step_size = (
            self._rate * np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        )
        for param, mean, mean_sq, gradient in zip(
            self._parameters, self._means, self._squares, gradients, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.001 * (gradient**2 - mean_sq)
            param -= step_size * mean / (np.sqrt(mean_sq) + 1e-8)
