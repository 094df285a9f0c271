"""Test that chunked encoding matches whole-text encoding and decoding restores the bytes."""

import base64

import pytest
import tiktoken
from hypothesis import given, settings

from celltally.llm import byte_bpe
from celltally.llm.support.vocabularies import read_vocabulary, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, tricky_texts


@pytest.fixture(scope="module")
def rank_file():
    return vocabulary_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(rank_file):
    lines = map(str.split, read_vocabulary(rank_file).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@settings(deadline=None, max_examples=300)
@given(text=tricky_texts())
def test_splitting_at_every_safe_boundary_preserves_token_ids(rank_file, library, text):
    ids = byte_bpe._get_codec(read_vocabulary(rank_file)).encode(text, part_bytes=1)
    assert ids.tolist() == library.encode_ordinary(text)


def test_round_trips_edge_case_long_and_duplicate_rows(spark, rank_file, library):
    whitespace_texts = [
        f"a{space * 5000}b{space * 2000}" for space in (" ", "\n", "  ")
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *whitespace_texts, generate_text(1, 200_000)]),
        (3, "one"),
        (None, "no id"),
    ]
    encoded_df = byte_bpe.encode(
        documents(spark, rows), rank_file, carry=["text"], part_bytes=500
    )
    result = byte_bpe.decode(
        encoded_df, rank_file, carry=["text", "token_ids"]
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


@pytest.mark.parametrize("unit", [" ", "ab", "?"])
def test_round_trips_run_of_over_a_million_characters(rank_file, unit):
    codec = byte_bpe._get_codec(read_vocabulary(rank_file))
    text = f"x {unit * 1_100_000} y"
    ids = codec.encode(text, byte_bpe.CHUNK_BYTES)
    assert codec.splitting.decode_bytes(ids.tolist()) == text.encode()


def test_decode_returns_raw_bytes_or_null(spark, rank_file, library):
    partial_utf8_ids = [library.encode_single_token(b"\xc3")]
    id_lists = [partial_utf8_ids, [], None, [5, None], [10**6], [-1]]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id long, token_ids array<int>"
    )
    decoded = byte_bpe.decode(encoded_df, rank_file).orderBy("doc_id").collect()
    assert [row.decoded for row in decoded] == [b"\xc3", b"", None, None, None, None]


def test_handles_empty_input(spark, rank_file):
    encoded_df = byte_bpe.encode(documents(spark, []), rank_file)
    assert byte_bpe.decode(encoded_df, rank_file).collect() == []
