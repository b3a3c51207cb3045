"""Byte-level BPE encoding and decoding of DataFrame text columns with a given vocabulary.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers. Training data
loaders read this layout with ``numpy.frombuffer(token_ids, "<u4")``, and Spark can measure, slice and hash it.
"""

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from airledger.llm.batches import (
    CachingChunkEncoder,
    to_binary_array,
    make_sliced_udf,
    flatten_bytes,
)
from airledger.llm.bpe_machines import MergeTransducer, IncrementalUtf8Decoder

# Standard pre-tokenization for byte-level BPE: contractions, then letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ID_BATCH_SIZE = 2**14


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one Base64 token and its rank per line. Executors don't need access to the file."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add a column of token ids for each full text. Matches of ``pattern`` are encoded separately, without special tokens.

    Null or empty text produces no ids. Rows are encoded independently, so duplicates and other columns are
    preserved. An existing ``ids_col`` column is overwritten. No shuffle is required.
    """
    transducer = MergeTransducer(ranks)
    splitter = regex.compile(pattern)
    if splitter.groups:
        raise ValueError("the split pattern may not have capturing groups")

    def encode_chunks(chunks: list[str]) -> Iterator[bytes]:
        for chunk in chunks:
            yield b"".join(
                [transducer.encode(piece.encode()) for piece in splitter.findall(chunk)]
            )

    encoder = CachingChunkEncoder(encode_chunks, separable=pattern == SPLIT_PATTERN)

    def encode_slice(texts: pa.Array) -> pa.Array:
        encoded = encoder(texts)
        return to_binary_array(encoded.codes, encoded.bounds)

    return df.withColumn(ids_col, make_sliced_udf(encode_slice, "binary")(text_col))


class StreamingDecoder:
    """Decodes token ids incrementally. Out-of-vocabulary ids decode to U+FFFD."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank, "�".encode()) for rank in range(max(tokens) + 2)]
        )

    def token_bytes(self, ids: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the given tokens and their offsets."""
        return flatten_bytes(
            self._tokens.take(
                np.minimum(np.asarray(ids, np.uint32), len(self._tokens) - 1)
            )
        )

    def stream(self, batches: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the text completed by each batch of ids, then flush any incomplete trailing character."""
        decoder = IncrementalUtf8Decoder()
        for ids in batches:
            yield decoder.feed(self.token_bytes(ids)[0].tobytes())
        yield decoder.finish()

    def decode_slice(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each binary value of packed token ids to a string."""
        id_bytes, row_offsets = flatten_bytes(packed_ids)
        if (row_offsets % 4).any():
            raise ValueError("token ids must be whole 32-bit integers")
        data, token_offsets = self.token_bytes(id_bytes.view("<u4"))
        decoder, decoded = IncrementalUtf8Decoder(), []
        for start, stop in pairwise((row_offsets // 4).tolist()):
            byte_ranges = pairwise(
                token_offsets[[*range(start, stop, _ID_BATCH_SIZE), stop]]
            )
            decoded.append(
                "".join(
                    decoder.feed(data[low:high].tobytes()) for low, high in byte_ranges
                )
                + decoder.finish()
            )
        return pa.array(decoded, pa.string())


def decode(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add a column of text decoded from each row's token ids, exactly reproducing the input to `encode`.

    Null ids decode to an empty string, and unknown ids and invalid UTF-8 decode to U+FFFD. Other columns are
    preserved. An existing ``text_col`` column is overwritten.
    """
    return df.withColumn(
        text_col,
        make_sliced_udf(StreamingDecoder(ranks).decode_slice, "string")(ids_col),
    )
