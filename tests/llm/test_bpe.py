import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm import batches, bpe, queries
from airledger.llm.bpe_machines import MergeTransducer, IncrementalUtf8Decoder
from tests.llm.support import (
    with_conflicting_columns,
    documents,
    preserves_conflicting_columns,
    generate_text,
    read_table_rows,
    vocabulary_file,
)
from tests.support import make_dataframe, collect_sorted_rows

RANKS = bpe.read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
TRANSDUCER = MergeTransducer(RANKS, max_arcs=2000)
EDGE_CASE_CHARACTERS = "aZé中😀1½'s.,!  \n\n\t\r\x1c\x85\xa0   　​\0"


def make_reference_encoding(
    ranks=RANKS, pattern=bpe.SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


REFERENCE_ENCODING = make_reference_encoding()


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_query_matches_tiktoken_ids_and_round_trips_text(spark, tables):
    expected = {}
    for row in read_table_rows(tables, "documents"):
        ids = REFERENCE_ENCODING.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), row["text"].encode())
        )
        expected[row["doc_id"]] = (len(ids), *digests)
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(queries.bpe_round_trip(spark, tables))
    } == expected


@settings(deadline=None, max_examples=300)
@given(
    st.text(EDGE_CASE_CHARACTERS)
    | st.text("aeinrst ")
    | st.text(st.characters(max_codepoint=0x52F))
)
def test_transducer_matches_tiktoken(text):
    pieces = regex.findall(bpe.SPLIT_PATTERN, text)
    assert b"".join(
        TRANSDUCER.encode(piece.encode()) for piece in pieces
    ) == pack_token_ids(REFERENCE_ENCODING.encode_ordinary(text))


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_with_arbitrary_merge_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(80)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *merged_tokens]
        )
    }
    transducer = MergeTransducer(ranks)
    reference = make_reference_encoding(ranks)
    for _ in range(200):
        text = "".join(rng.choices("abc", k=rng.randint(1, 30)))
        assert transducer.encode(text.encode()) == pack_token_ids(
            reference.encode_ordinary(text)
        )


def test_lookahead_is_bounded_for_long_pieces():
    transducer = MergeTransducer(RANKS)
    for text in (
        "a" * 5001,
        "-" * 5001,
        "ha" * 3000,
        generate_text(2000).replace(" ", ""),
    ):
        assert transducer.encode(text.encode()) == pack_token_ids(
            REFERENCE_ENCODING.encode_ordinary(text)
        )
    assert transducer.lookahead < 3 * max(map(len, RANKS))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.none() | st.text(EDGE_CASE_CHARACTERS), min_size=1))
def test_chunk_boundaries_align_with_split_pattern(texts):
    def get_piece_lengths(text: str) -> list[int]:
        return [len(piece) for piece in regex.findall(bpe.SPLIT_PATTERN, text)]

    encoded = batches.CachingChunkEncoder(
        lambda chunks: [pack_token_ids(get_piece_lengths(chunk)) for chunk in chunks]
    )(pa.array(texts, "string"))
    assert [
        part.tolist() for part in np.split(encoded.codes, encoded.bounds[1:-1])
    ] == [get_piece_lengths(t or "") for t in texts]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xe4\xed\xf0\xf4\xf5"
            ),
            max_size=4,
        )
    )
)
def test_incremental_utf8_decoding_matches_one_shot_decoding(blocks):
    decoder = IncrementalUtf8Decoder()
    text = "".join(decoder.feed(bytes(block)) for block in blocks) + decoder.finish()
    assert text == b"".join(map(bytes, blocks)).decode(errors="replace")


def test_multibyte_character_is_buffered_until_its_last_token():
    ids = [[RANKS[bytes([byte])]] for byte in "a😀".encode() + b"\xe4"]
    assert list(bpe.StreamingDecoder(RANKS).stream(ids)) == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "�",
    ]


@pytest.mark.parametrize("pattern", [bpe.SPLIT_PATTERN, r"\S+\s*|\s+"])
def test_edge_case_rows_round_trip(spark, pattern):
    texts = [
        None,
        "",
        "<|endoftext|>",
        EDGE_CASE_CHARACTERS,
        "中😀 é" * 100_000,
        "same",
        "same",
    ]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    result = bpe.decode(bpe.encode(docs, RANKS, pattern), RANKS)
    rows = collect_sorted_rows(result, "text", "token_ids", "decoded")
    reference = make_reference_encoding(pattern=pattern)
    assert len(rows) == len(texts) and preserves_conflicting_columns(result)
    for text, ids, decoded in rows:
        assert ids == pack_token_ids(
            reference.encode_ordinary(text or "")
        ) and decoded == (text or "")


def test_decode_handles_unknown_ids_nulls_and_empty_input(spark):
    ids = make_dataframe(
        spark,
        "token_ids binary",
        [(None,), (pack_token_ids([RANKS[b"a"], 2**32 - 1]),)],
    )
    assert collect_sorted_rows(bpe.decode(ids, RANKS), "decoded") == [("",), ("a�",)]
    assert (
        collect_sorted_rows(bpe.decode(bpe.encode(documents(spark, []), RANKS), RANKS))
        == []
    )
