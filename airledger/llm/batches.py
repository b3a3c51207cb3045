"""Executor-side text utilities: size-bounded slicing of Arrow batches, word hashing and cached encoding."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from airledger.session import apply_defaults

# Processing a slice uses tens of bytes per byte of text, so these limits bound task memory.
SLICE_BYTES = 2**20
SLICE_ROWS = 1024

# The JVM and the Python worker each hold several off-heap copies of a batch, so lower Spark's 64 MB default.
ARROW_BATCH_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)
}

MAX_CACHE_ENTRIES = 500_000
MAX_CACHED_CHUNK_CHARS = 40


def iter_slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, stop) bounds of consecutive slices of a string or binary array, never splitting a value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    sizes = np.maximum(sizes, SLICE_BYTES // SLICE_ROWS)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(values)])


def make_sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to its input one slice at a time.

    Also applies `ARROW_BATCH_DEFAULTS` to the active session, without overriding explicit settings.
    """
    apply_defaults(SparkSession.active(), ARROW_BATCH_DEFAULTS)

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in iter_slice_bounds(batch):
                yield func(batch[start:stop])
        pa.default_memory_pool().release_unused()

    return arrow_udf(map_slices, return_type)


def to_struct_array(**fields: Iterable) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


class Words(NamedTuple):
    """The words in a batch of texts, split on ASCII whitespace."""

    data: np.ndarray  # concatenated bytes of all words
    starts: np.ndarray  # start offset of each word in data
    bounds: np.ndarray  # the words of text i are bounds[i] to bounds[i + 1]

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split a slice of texts into words."""
        data, text_offsets = flatten_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_start = np.concatenate([[True], ~is_word_byte])
        is_start[text_offsets] = True
        is_start = is_start[:-1] & is_word_byte
        return cls(
            data[is_word_byte],
            np.flatnonzero(is_start[is_word_byte]),
            np.searchsorted(np.flatnonzero(is_start), text_offsets),
        )

    def lengths(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return np.diff(self.starts, append=len(self.data))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit multilinear hash of each word, ignoring ASCII case."""
        lengths = self.lengths()
        positions = np.arange(len(self.data)) - np.repeat(self.starts, lengths)
        terms = splitmix64(np.arange(lengths.max(initial=0)) + 1)[positions]
        terms *= np.frombuffer(self.data.tobytes().lower(), np.uint8) + np.uint8(1)
        return splitmix64(np.add.reduceat(terms, self.starts))


class EncodedTexts(NamedTuple):
    """A batch of texts encoded as unsigned 32-bit codes."""

    codes: np.ndarray
    bounds: np.ndarray  # the codes of text i are bounds[i] to bounds[i + 1]
    chunks: pa.Array  # flattened chunks of all texts
    chunk_bounds: (
        np.ndarray
    )  # the codes of chunk i are chunk_bounds[i] to chunk_bounds[i + 1]

    def source(self, start: int, stop: int) -> str:
        """Return the source text of the chunks that cover a range of codes."""
        first, last = np.searchsorted(self.chunk_bounds, [start, stop - 1], "right") - 1
        return "".join(self.chunks[first : last + 1].to_pylist())


class CachingChunkEncoder:
    """Encodes texts chunk by chunk and caches the encoded chunks.

    A chunk ends where a space or line feed follows a visible character, and where an ASCII letter is followed by
    an ASCII non-letter. Most chunks repeat, so the expensive ``encode_chunks`` runs on only a small part of a
    corpus. It takes a list of chunks and returns the codes of each as little-endian bytes. Set ``separable=False``
    to treat each text as a single chunk when the encoding depends on context across those boundaries.
    """

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], Iterable[bytes]],
        separable: bool = True,
    ):
        self._translate = encode_chunks
        self._separable = separable
        self._memo: dict[str, bytes] = {}

    def __call__(self, texts: pa.Array) -> EncodedTexts:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            self._cuts(data) if self._separable else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, starts).view(pa.string()).dictionary_encode()
        encoded = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed, offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(chunks.indices)
        )
        return EncodedTexts(
            packed.view("<u4"),
            offsets[np.searchsorted(starts, text_offsets)] // 4,
            chunks,
            offsets // 4,
        )

    @staticmethod
    def _cuts(data: np.ndarray) -> np.ndarray:
        is_visible = data > 0x20
        # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
        is_visible[1:] &= data[:-1] != 0xC2
        is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_separator = (data == 0x20) | (data == 0x0A)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (is_visible[:-1] & is_separator[1:]) | (
            is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        )
        return is_boundary

    def _look_up(self, chunks: list[str]) -> list[bytes]:
        if len(self._memo) > MAX_CACHE_ENTRIES:
            self._memo.clear()
        encoded = list(map(self._memo.get, chunks))
        cache_misses = [i for i, codes in enumerate(encoded) if codes is None]
        for i, codes in zip(
            cache_misses,
            self._translate([chunks[i] for i in cache_misses]),
            strict=True,
        ):
            encoded[i] = codes
            if len(chunks[i]) <= MAX_CACHED_CHUNK_CHARS:
                self._memo[chunks[i]] = codes
        return encoded
