import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airledger.llm import packing, queries
from airledger.llm.packing_plan import plan_sequences
from tests.llm.support import (
    with_conflicting_columns,
    documents,
    generate_text,
    read_table_rows,
    vocabulary_file,
)
from tests.support import make_dataframe, collect_sorted_rows

TOKENIZER_FILE = vocabulary_file("byte_bpe_50k.json")
PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def reference_token_ids(texts: list[str | None]) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(str(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for text in texts
    ]


def count_gapless_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_query_matches_reference_tokenizer_and_packs_near_optimally(spark, tables):
    docs = read_table_rows(tables, "documents")
    expected = set()
    for row, ids in zip(docs, reference_token_ids([row["text"] for row in docs])):
        for piece, stop in enumerate(
            range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        ):
            start = max(stop - 2048, 0)
            expected.add(
                (
                    row["doc_id"],
                    piece,
                    start,
                    stop - start,
                    zlib.crc32(ids[start:stop].tobytes()),
                )
            )
    result = queries.best_fit_packing(spark, tables)
    assert result.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    rows = collect_sorted_rows(result)
    assert len(rows) == len(expected) and {row[:5] for row in rows} == expected
    min_sequences = math.ceil(sum(row[3] for row in rows) / 2048)
    assert (
        count_gapless_sequences([(row[5], row[6], row[3]) for row in rows], 2048)
        <= min_sequences + 1
    )


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_packs_all_pieces_within_capacity(counts):
    packed_counts = Counter()
    for runs, n_sequences in plan_sequences(counts, 40):
        assert (
            n_sequences > 0
            and 0 < sum(length * n_pieces for length, n_pieces in runs) <= 40
        )
        for length, n_pieces in runs:
            packed_counts[length] += n_pieces * n_sequences
    assert packed_counts == counts


@pytest.mark.parametrize(
    ("lengths", "capacity", "n_sequences"),
    [
        ([5, 4, 4, 3, 2, 2], 10, 2),
        ([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, 100, 9),
        ([1] * 1000, 100, 10),
        ([6, 6, 6, 3, 3], 10, 3),
    ],
)
def test_exact_complements_give_optimal_packing_even_where_best_fit_does_not(
    lengths, capacity, n_sequences
):
    assert (
        sum(
            pattern.n_sequences
            for pattern in plan_sequences(Counter(lengths), capacity)
        )
        == n_sequences
    )


def test_plan_for_100_billion_pieces_is_compact_with_little_padding():
    lengths = np.arange(1, 2049)
    weights = np.exp(-((np.log(lengths) - 6) ** 2) / 2) / lengths
    counts = dict(
        zip(
            lengths.tolist(),
            np.ceil(1e11 * weights / weights.sum()).astype(int).tolist(),
        )
    )
    plan = plan_sequences(counts, 2048)
    assert len(plan) < 4 * 2048
    assert 2048 * sum(pattern.n_sequences for pattern in plan) < 1.002 * sum(
        n * count for n, count in counts.items()
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, generate_text(50_000)),
        (6, "<|endoftext|>  é\n\n x's"),
    ]
    rows += [(7, "twice"), (7, "twice"), (None, "nameless")]
    tokenized = packing.tokenize(
        with_conflicting_columns(documents(spark, rows)), TOKENIZER_FILE, end_id=0
    )
    packed = packing.pack_pieces(packing.split_into_pieces(tokenized, 64), 64)
    sequences = dict(
        collect_sorted_rows(
            packing.assemble_sequences(packed), "sequence_id", "token_ids"
        )
    )

    restored = defaultdict(bytes)
    lengths = defaultdict(list)
    for piece in sorted(packed.collect(), key=lambda piece: piece.piece):
        restored[piece.doc_id] += sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        lengths[piece.doc_id].append(piece.length)
    expected = defaultdict(bytes)
    for (doc_id, _), ids in zip(rows, reference_token_ids([text for _, text in rows])):
        expected[doc_id] += ids.tobytes()
    assert restored == expected and [lengths[n] for n in (1, 2, 3, 4)] == [
        [1],
        [1],
        [64],
        [1, 64],
    ]


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    def collect_placements(n_partitions: int) -> list[tuple]:
        ids_df = spark.range(0, 6000, 1, n_partitions)
        pieces = ids_df.selectExpr(
            "id AS doc_id", "0 AS piece", "3 + id % 3 DIV 2 AS length"
        )
        return collect_sorted_rows(
            packing.pack_pieces(pieces, 10), "sequence_id", "offset", "length", "doc_id"
        )

    baseline = collect_placements(1)
    assert (
        baseline == collect_placements(5)
        and count_gapless_sequences([row[:3] for row in baseline], 10) == 2000
    )


def test_empty_input_has_no_sequences_and_invalid_piece_lengths_raise(spark):
    assert packing.pack_pieces(
        queries.tokenize_into_pieces(documents(spark, [])), 2048
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            make_dataframe(
                spark, PIECES_SCHEMA, [(1, 0, 11), (2, 0, None), (3, 0, 10)]
            ),
            10,
        )
