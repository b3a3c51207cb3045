"""Best-fit packing of tokenised documents into training sequences of a fixed capacity.

Token ids use the binary layout described in `airledger.llm.bpe`, so that module's output can be packed too.
"""

import json
import struct
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from tokenizers import Tokenizer
from tokenizers.models import BPE

from airledger.llm.batches import CachingChunkEncoder, to_binary_array, make_sliced_udf
from airledger.llm.packing_plan import PackingPattern, plan_sequences
from airledger.operators.grouping import aggregate
from airledger.session import checkpoint

# Pieces of each length are ranked in buckets of about this size, so that a common length doesn't skew one task.
_PIECES_PER_BUCKET = 100
_MAX_BUCKETS = 2**14

# Byte-level vocabularies map whitespace and non-printable bytes to code points from U+0100, and the rest to Latin-1.
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


def _supports_chunked_encoding(config: dict) -> bool:
    """Check whether a tokenizer encodes `CachingChunkEncoder` chunks independently, as plain byte-level ones do."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        is_plain_byte_level
        and not config.get("normalizer")
        and all(token["special"] for token in config["added_tokens"])
    )


def tokenize(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Tokenise each full text with a Hugging Face ``tokenizers`` file and add its ids, followed by ``end_id``.

    Null texts are treated as empty. Special token strings are encoded as ordinary text. Executors don't need access
    to the file.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    supports_chunking = _supports_chunked_encoding(json.loads(tokenizer_json))

    def encode_chunks(chunks: list[str]) -> Iterator[bytes]:
        # Neither setting survives serialisation, so apply both in the task. Disable the library's own cache, which
        # would outlive the task in a reused worker.
        tokenizer.encode_special_tokens, model = True, tokenizer.model
        if isinstance(model, BPE):
            model._resize_cache(0)
        for chunk in chunks:
            if supports_chunking and chunk.removeprefix(" ").isalpha():
                # Fast path: an alphabetic word needs no pre-tokenisation, which is slower than the merges themselves.
                ids = [
                    token.id
                    for token in model.tokenize(
                        chunk.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                    )
                ]
            else:
                ids = tokenizer.encode(chunk, add_special_tokens=False).ids
            yield struct.pack(f"<{len(ids)}I", *ids)

    encoder = CachingChunkEncoder(encode_chunks, supports_chunking)

    def tokenize_slice(texts: pa.Array) -> pa.Array:
        encoded = encoder(texts)
        return to_binary_array(
            np.insert(encoded.codes, encoded.bounds[1:], end_id),
            encoded.bounds + np.arange(len(texts) + 1),
        )

    return docs.withColumn(ids_col, make_sliced_udf(tokenize_slice, "binary")(text_col))


def split_into_pieces(
    docs: DataFrame, capacity: int, id_col: str = "doc_id", ids_col: str = "token_ids"
) -> DataFrame:
    """Split documents into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` and ``length`` in tokens, and ``token_ids``.
    Only documents longer than ``capacity`` are split; the first piece may be shorter and the rest are full.
    Documents with null or empty token ids produce no rows. Other columns are dropped.
    """
    with_counts = docs.select(
        col(id_col).alias("doc_id"), col(ids_col).alias("ids")
    ).selectExpr("*", "octet_length(ids) DIV 4 AS n")
    pieces = with_counts.selectExpr(
        "*",
        f"explode(if(n > 0, sequence(0, int((n - 1) DIV {capacity})), NULL)) AS piece",
    )
    stop_expr = f"((n - 1) % {capacity} + 1 + piece * {capacity}L)"
    with_bounds = pieces.selectExpr(
        "*",
        f"greatest({stop_expr} - {capacity}, 0) AS start",
        f"least({stop_expr}, {capacity}) AS length",
    )
    return with_bounds.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "substring(ids, int(4 * start + 1), int(4 * length)) AS token_ids",
    )


def _build_slot_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Build a lookup table that assigns each run of each pattern a range of ranks among the pieces of its length."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for runs, n_sequences in patterns:
        offset = 0
        for length, per_sequence in runs:
            slots.append(
                (
                    length,
                    next_rank[length],
                    per_sequence * n_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences
    columns = [
        "length",
        "first_rank",
        "n_ranks",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(columns)).T), columns
    )


def _rank_within_length(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0, using the row number within a hash bucket plus that bucket's offset."""
    n_buckets = [
        min(-(-count // _PIECES_PER_BUCKET), _MAX_BUCKETS) for count in counts.values()
    ]
    buckets_per_length = pa.table(
        {
            "length": pa.array(list(counts), pa.int64()),
            "n_lanes": pa.array(n_buckets, pa.int64()),
        }
    )
    bucketed = pieces.join(
        broadcast(pieces.sparkSession.createDataFrame(buckets_per_length)), "length"
    ).selectExpr(
        "length", "row", "pmod(xxhash64(row.doc_id, row.piece), n_lanes) AS lane"
    )
    bucket_offsets = aggregate(
        bucketed, ["length", "lane"], "count(*) AS n"
    ).selectExpr(
        "length",
        "lane",
        "sum(n) OVER (PARTITION BY length ORDER BY lane) - n AS before",
    )
    row_number_expr = "row_number() OVER (PARTITION BY length, lane ORDER BY row.doc_id, row.piece, xxhash64(row)) AS place"
    numbered = bucketed.selectExpr("*", row_number_expr).join(
        bucket_offsets, ["length", "lane"]
    )
    return numbered.selectExpr("length", "row", "before + place - 1 AS rank")


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row from `split_into_pieces` a ``sequence_id`` and an ``offset``, with no gaps between pieces.

    Sequences are planned from a histogram of piece lengths, which has at most ``capacity`` entries: exact fits
    first, then the rest by best fit. The plan has a few rows per length and is broadcast. Pieces are shuffled once,
    with all their columns, and the result doesn't depend on the input partitioning.

    Pieces with a null or duplicate id are packed like any other. Existing ``sequence_id`` and ``offset`` columns
    are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces = checkpoint(
        pieces.select(col("length").cast("bigint"), F.struct("*").alias("row"))
    )
    valid_length_expr = f"if(length BETWEEN 1 AND {capacity}, length, NULL)"
    counts = dict(aggregate(pieces, [valid_length_expr], "count(*)").collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    slots = broadcast(
        pieces.sparkSession.createDataFrame(
            _build_slot_table(plan_sequences(counts, capacity))
        )
    )
    assigned = (
        _rank_within_length(pieces, counts)
        .join(slots, "length")
        .filter("rank - first_rank BETWEEN 0 AND n_ranks - 1")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking."""
    parts_expr = "sort_array(collect_list(struct(offset, doc_id, token_ids))) AS parts"
    return aggregate(packed, ["sequence_id"], parts_expr).selectExpr(
        "sequence_id",
        "reduce(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
