"""A quality classifier: random-indexing word vectors, pooled per document, and a calibrated two-layer network.

Random indexing maps any hashable value to a sparse index vector with a few random +1 and -1 entries. A word's vector
is the sum of its own index vector, the index vector of its word shape, and its context vector (the sum of the index
vectors of adjacent words). Word shapes let the model generalise to out-of-vocabulary words.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from airledger.llm.batches import (
    ARROW_BATCH_DEFAULTS,
    Words,
    to_binary_array,
    make_sliced_udf,
    flatten_bytes,
    splitmix64,
    iter_slice_bounds,
)
from airledger.llm.training import (
    SAMPLE_TASKS,
    Adam,
    select_binary_labels,
    sample_labelled_documents,
    sigmoid,
)
from airledger.operators.grouping import aggregate
from airledger.session import apply_defaults

DIMENSIONS = 256

# Number of context vectors unpacked at a time, to bound memory usage per task.
BLOCK_WORDS = 1024

_INDEX_VECTOR_NNZ = 4
_SPARSE_ENTRY_DTYPE = np.dtype([("axis", "u1"), ("amount", "i1")])
_MAX_ENTRY_VALUE = 127
_HIDDEN_UNITS = 32
_TRAINING_STEPS = 1500
_BATCH_SIZE = 128
_WEIGHT_DECAY = 1e-4
_CALIBRATION_DIVISOR = 5
_TEMPERATURES = np.geomspace(1 / 4, 8, 101)

# Byte classes used for word shapes, one bit each. Any other byte is classed as a symbol.
_BYTE_CLASSES = (
    bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)),
    bytes(range(0x41, 0x5B)),
    b"0123456789",
    b".,",
    b"!?",
)
_BYTE_CLASS_MASKS = np.array(
    [
        1
        << next(
            (bit for bit, byte_class in enumerate(_BYTE_CLASSES) if byte in byte_class),
            len(_BYTE_CLASSES),
        )
        for byte in range(256)
    ],
    np.uint8,
)


def _iter_signed_indices(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each non-zero entry of the hashes' index vectors. Nine hash bits encode one dimension and its sign."""
    return (
        hashes.view(np.int64) >> 16 * i & 2 * DIMENSIONS - 1
        for i in range(_INDEX_VECTOR_NNZ)
    )


def _sum_index_vectors(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Add the unit index vector of each hash to its row."""
    sums = np.zeros((n_rows, DIMENSIONS))
    width = 2 * DIMENSIONS
    for signed_indices in _iter_signed_indices(hashes):
        flat_indices = rows * width + signed_indices
        counts = np.bincount(flat_indices, minlength=n_rows * width).reshape(
            n_rows, 2, DIMENSIONS
        )
        sums += counts[:, 0] - counts[:, 1]
    return sums / np.sqrt(_INDEX_VECTOR_NNZ)


def _hash_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's byte classes, its length bucket, and whether it repeats the previous word."""
    class_masks = np.bitwise_or.reduceat(_BYTE_CLASS_MASKS[words.data], words.starts)
    is_repeat = (hashes == np.roll(hashes, 1)) & (
        np.diff(words.owners(), prepend=-1) == 0
    )
    return splitmix64(
        np.digitize(words.lengths(), [4, 24]) << 9 | is_repeat << 8 | class_masks
    )


def _places(
    vocabulary: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up hashes in a sorted vocabulary and return a membership mask and their indices."""
    indices = np.searchsorted(vocabulary, hashes)
    in_vocab = indices < len(vocabulary)
    in_vocab[in_vocab] = vocabulary[indices[in_vocab]] == hashes[in_vocab]
    return in_vocab, indices


@dataclass(frozen=True)
class WordVectors:
    """The training vocabulary as sorted word hashes, with a sparse integer context vector per word."""

    vocabulary: np.ndarray
    norms: np.ndarray  # L2 norm of each context vector
    bounds: (
        np.ndarray
    )  # offsets into axes and amounts: word i spans bounds[i] to bounds[i + 1]
    axes: np.ndarray
    amounts: np.ndarray

    def __getstate__(self) -> dict:
        """Delta-encode the axes and compress all arrays for pickling, since every executor stores a copy."""
        arrays = vars(self) | {"axes": np.diff(self.axes, prepend=np.uint8(0))}
        return {
            name: (zlib.compress(array.tobytes(), 1), array.dtype)
            for name, array in arrays.items()
        }

    def __setstate__(self, state: dict) -> None:
        arrays = {
            name: np.frombuffer(zlib.decompress(compressed), dtype)
            for name, (compressed, dtype) in state.items()
        }
        vars(self).update(arrays, axes=np.cumsum(arrays["axes"], dtype=np.uint8))

    def _sum_contexts(
        self, hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
    ) -> np.ndarray:
        in_vocab, vocab_indices = _places(self.vocabulary, hashes)
        pairs, counts = np.unique(
            text_indices[in_vocab] << 32 | vocab_indices[in_vocab], return_counts=True
        )
        sums = np.zeros((n_texts, DIMENSIONS))
        for start in range(0, len(pairs), BLOCK_WORDS):
            text_ids, word_ids = np.divmod(pairs[start : start + BLOCK_WORDS], 2**32)
            sizes = self.bounds[word_ids + 1] - self.bounds[word_ids]
            entry_indices = np.repeat(
                self.bounds[word_ids + 1] - np.cumsum(sizes), sizes
            ) + np.arange(sizes.sum())
            flat_indices = np.repeat(
                (text_ids - text_ids[0]) * DIMENSIONS, sizes
            ) + self.axes.take(entry_indices)
            scales = counts[start : start + BLOCK_WORDS] / np.maximum(
                self.norms[word_ids], 1
            )
            scaled_values = np.repeat(scales, sizes) * self.amounts.take(entry_indices)
            block_sums = sums[text_ids[0] : text_ids[-1] + 1]
            block_sums += np.bincount(
                flat_indices, scaled_values, block_sums.size
            ).reshape(block_sums.shape)
        return sums

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's features: mean word vector, mean pairwise word similarity and scaled log word count."""
        words, n_texts = Words.of(texts), len(texts)
        hashes = words.hashes()
        text_indices = words.owners()
        n_words = np.diff(words.bounds)[:, None]
        index_sums = _sum_index_vectors(hashes, text_indices, n_texts)
        sums = index_sums + _sum_index_vectors(
            _hash_word_shapes(words, hashes), text_indices, n_texts
        )
        sums += self._sum_contexts(hashes, text_indices, n_texts)
        similarity = (
            (index_sums**2).sum(axis=1, keepdims=True) - n_words
        ) / np.maximum(n_words**2, 1)
        return np.hstack(
            [sums / np.maximum(n_words, 1), similarity, np.log1p(n_words) / 20]
        )


def _iter_word_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        yield from (
            Words.of(batch["text"][start:stop])
            for start, stop in iter_slice_bounds(batch["text"])
        )


def _encode_sparse_rows(
    rows: np.ndarray, axes: np.ndarray, sums: np.ndarray, n_rows: int
) -> pa.Array:
    """Encode non-zero integer sums, sorted by row, as sparse entries per row. Large sums span multiple entries."""
    entry_counts = (np.abs(sums) - 1) // _MAX_ENTRY_VALUE + 1
    saturated_values = np.sign(sums) * _MAX_ENTRY_VALUE
    entries = np.empty(entry_counts.sum(), _SPARSE_ENTRY_DTYPE)
    entries["axis"], entries["amount"] = np.repeat(axes, entry_counts), np.repeat(
        saturated_values, entry_counts
    )
    entries["amount"][np.cumsum(entry_counts) - 1] = sums - saturated_values * (
        entry_counts - 1
    )
    return to_binary_array(
        entries, np.searchsorted(np.repeat(rows, entry_counts), np.arange(n_rows + 1))
    )


def _compute_partial_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate adjacent words' index vectors into one row per slice and word, regardless of word frequency."""
    width = 2 * DIMENSIONS
    for words in _iter_word_slices(batches):
        hashes = words.hashes()
        text_indices = words.owners()
        unique_hashes, word_ids = np.unique(hashes, return_inverse=True)
        bigram_starts = np.flatnonzero(text_indices[:-1] == text_indices[1:])
        rows, neighbour_hashes = (
            word_ids[np.r_[bigram_starts, bigram_starts + 1]],
            hashes[np.r_[bigram_starts + 1, bigram_starts]],
        )
        flat_indices, counts = np.unique(
            [
                rows * width + indices
                for indices in _iter_signed_indices(neighbour_hashes)
            ],
            return_counts=True,
        )
        contexts = _encode_sparse_rows(
            flat_indices // width,
            flat_indices % DIMENSIONS,
            np.where(flat_indices & DIMENSIONS, -counts, counts),
            len(unique_hashes),
        )
        yield pa.record_batch({"word": unique_hashes.view(np.int64), "part": contexts})


def _merge_partial_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each word's partial context vectors and compute the norm of the result."""
    for block in (
        batch.slice(start, BLOCK_WORDS)
        for batch in batches
        for start in range(0, len(batch), BLOCK_WORDS)
    ):
        data, offsets = flatten_bytes(block["parts"].flatten())
        word_ids = np.repeat(
            np.arange(len(block)), block["parts"].value_lengths().to_numpy()
        )
        entries = data.view(_SPARSE_ENTRY_DTYPE)
        rows = np.repeat(word_ids, np.diff(offsets) // _SPARSE_ENTRY_DTYPE.itemsize)
        sums = np.bincount(
            rows * DIMENSIONS + entries["axis"],
            entries["amount"],
            len(block) * DIMENSIONS,
        )
        sums = sums.astype(np.int64).reshape(len(block), DIMENSIONS)
        contexts = _encode_sparse_rows(*np.nonzero(sums), sums[sums != 0], len(block))
        yield pa.record_batch(
            {
                "word": block["word"],
                "norm": np.linalg.norm(sums, axis=1),
                "context": contexts,
            }
        )


def _fit_word_vectors(texts: DataFrame) -> WordVectors:
    apply_defaults(texts.sparkSession, ARROW_BATCH_DEFAULTS)
    partial_contexts = texts.mapInArrow(
        _compute_partial_contexts, "word bigint, part binary"
    ).repartition(SAMPLE_TASKS, "word")
    grouped_contexts = aggregate(
        partial_contexts, ["word"], "collect_list(part) AS parts"
    )
    contexts = grouped_contexts.mapInArrow(
        _merge_partial_contexts, "word bigint, norm double, context binary"
    ).toArrow()
    hashes = contexts["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    data, offsets = flatten_bytes(contexts["context"].combine_chunks().take(order))
    axes, values = (
        data.view(_SPARSE_ENTRY_DTYPE)[name].copy()
        for name in _SPARSE_ENTRY_DTYPE.names
    )
    return WordVectors(
        hashes[order],
        contexts["norm"].to_numpy()[order],
        offsets // _SPARSE_ENTRY_DTYPE.itemsize,
        axes,
        values,
    )


@dataclass(frozen=True)
class Network:
    """A feed-forward network with one ReLU hidden layer and a linear output layer that produces logits."""

    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: np.ndarray

    def hidden(self, features: np.ndarray) -> np.ndarray:
        """Return the hidden layer's activations."""
        return np.maximum(features @ self.inner + self.inner_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds of label 1."""
        return self.hidden(features) @ self.outer + self.outer_bias


def train_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Minimise cross-entropy over random mini-batches. With no training examples, all logits stay 0."""
    rng = np.random.default_rng(seed)
    hidden_weights = rng.standard_normal((features.shape[1], _HIDDEN_UNITS)) * 0.1
    network = Network(
        hidden_weights, np.zeros(_HIDDEN_UNITS), np.zeros(_HIDDEN_UNITS), np.zeros(1)
    )
    optimiser = Adam(
        [network.inner, network.inner_bias, network.outer, network.outer_bias],
        rate=0.005,
    )
    for _ in range(_TRAINING_STEPS if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden = network.hidden(features[batch_indices])
        output_error = (
            sigmoid(hidden @ network.outer + network.outer_bias) - labels[batch_indices]
        ) / _BATCH_SIZE
        hidden_error = np.outer(output_error, network.outer) * (hidden > 0)
        hidden_grad = (
            features[batch_indices].T @ hidden_error + _WEIGHT_DECAY * network.inner
        )
        output_grad = hidden.T @ output_error + _WEIGHT_DECAY * network.outer
        optimiser.step(
            [
                hidden_grad,
                hidden_error.sum(axis=0),
                output_grad,
                output_error.sum(keepdims=True),
            ]
        )
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature (logit divisor) that minimises cross-entropy on held-out examples.

    Labels are smoothed with Laplace's rule of succession to avoid overconfidence on a small, error-free sample.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Uses about 40 bytes per word seen once, and 500 or more per frequent word."""

    space: WordVectors
    network: Network
    temperature: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's probability of being high quality, rounded so that batch position doesn't affect it."""
        return pa.array(
            sigmoid(
                self.network.logits(self.space.pool(texts)) / self.temperature
            ).round(9)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the full text of at most ``max_examples`` documents labelled 1 (high quality) or 0.

    Word vectors are fitted and pooled on the executors. The network is trained on the pooled features (1 kB per row),
    with every fifth row of each class held out for temperature calibration. Other label values and labels with no
    matching document are ignored. With no training examples, every text scores 0.5.
    """
    sample = sample_labelled_documents(
        docs.select(id_col, text_col),
        select_binary_labels(labels, id_col, label_col),
        max_examples,
    )
    word_vectors = _fit_word_vectors(sample.select("text"))
    pool_udf = make_sliced_udf(
        lambda texts: pa.array(
            [row.tobytes() for row in word_vectors.pool(texts).astype("<f4")]
        ),
        "binary",
    )
    examples = sample.select(
        "label",
        xxhash64("doc_id", "text").alias("draw"),
        pool_udf("text").alias("features"),
    )
    examples = examples.toArrow().sort_by(
        [("label", "ascending"), ("draw", "ascending")]
    )

    features = (
        flatten_bytes(examples["features"].combine_chunks())[0]
        .view("<f4")
        .reshape(-1, DIMENSIONS + 2)
    )
    targets = examples["label"].to_numpy()
    index_in_class = np.arange(len(targets)) - np.searchsorted(targets, targets)
    is_calibration = index_in_class % _CALIBRATION_DIVISOR == _CALIBRATION_DIVISOR - 1
    network = train_network(features[~is_calibration], targets[~is_calibration], seed)
    return QualityModel(
        word_vectors,
        network,
        fit_temperature(
            network.logits(features[is_calibration]), targets[is_calibration]
        ),
    )


def _predict_quality(model: QualityModel, text_col: str) -> Column:
    return make_sliced_udf(model.score, "double")(text_col)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the calibrated probability that the full text is high quality.

    Null and empty texts are scored as texts with no words. Rows are scored independently, so duplicates and other
    columns are preserved; an existing ``score`` column is replaced. No shuffle is required.
    """
    return docs.withColumn("score", _predict_quality(model, text_col))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """Return the documents that score at least ``min_score``, unchanged."""
    return docs.filter(_predict_quality(model, text_col) >= min_score)
