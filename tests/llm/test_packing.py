"""Test that packing preserves all tokens, keeps padding low and follows the Sum-of-Squares rule."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from celltally.llm.packing import SumOfSquaresPacker, pack
from celltally.llm.support.token_ids import encoder_for
from celltally.llm.support.vocabularies import read_vocabulary, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, tricky_texts


def get_sequence_lengths(segments, capacity):
    """Validate segment contiguity, capacity and padding, then return each sequence's length."""
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    for segment in segments:
        length = lengths[segment.sequence_id]
        assert length <= capacity
        assert segment.padding == (0 if length.bit_count() == 1 else capacity - length)
    return list(lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_reassembled_segments_match_reference_token_ids(spark, name):
    texts = (
        EDGE_CASE_TEXTS * 2
        + [generate_text(n, n % 90) for n in range(400)]
        + [generate_text(0, 30_000)]
    )
    docs = documents(spark, enumerate(texts))
    segments = pack(
        docs, vocabulary_path(name), 1, 256, max_gap=2, stream_bytes=99_000
    ).collect()
    reassembled = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert segment.start == len(reassembled[segment.doc_id])
        reassembled[segment.doc_id] += np.frombuffer(segment.token_ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    assert reassembled == dict(enumerate(expected))
    assert all(
        segment.doc_tokens == len(expected[segment.doc_id]) for segment in segments
    )
    assert np.mean(get_sequence_lengths(segments, 256)) > 0.99 * 256


def test_packing_ignores_row_order_and_accepts_null_and_duplicate_ids(spark):
    rows = [(n % 40 or None, generate_text(n % 50, 20)) for n in range(300)]
    tokenizer_path = vocabulary_path("byte_bpe_50k.json")
    segments = pack(documents(spark, rows, 1), tokenizer_path, 1, 128).collect()
    assert Counter(segments) == Counter(
        pack(documents(spark, rows[::-1]), tokenizer_path, 1, 128).collect()
    )
    assert sum(segment.start == 0 for segment in segments) == len(rows)
    get_sequence_lengths(segments, 128)


def test_handles_empty_input(spark):
    assert (
        pack(documents(spark, []), vocabulary_path("byte_bpe_50k.json"), 1).collect()
        == []
    )


@given(st.lists(st.integers(1, 11), max_size=60))
def test_each_placement_minimizes_sum_of_squares(sizes):
    packer = SumOfSquaresPacker(12)

    def compute_placement_cost(level, size):
        counts = packer.levels.copy()
        counts[[level, level + size]] += [-1, 1]
        return (counts[1:-1] ** 2).sum()

    for row_index, size in enumerate(sizes):
        candidate_levels = [
            level for level in range(13 - size) if level == 0 or packer.levels[level]
        ]
        min_cost = min(
            compute_placement_cost(level, size) for level in candidate_levels
        )
        packer.add(row_index, size)
        assert (packer.levels**2).sum() == min_cost
    assert len(packer.finish(max_gap=0)) == -(-sum(sizes) // 12)


def test_long_stream_requires_few_document_splits():
    rng = random.Random(1)
    packer = SumOfSquaresPacker(256)
    for row_index in range(10_000):
        packer.add(row_index, rng.randint(1, 200))
    assert sum(map(len, packer.finish(max_gap=0))) < 10_300


@settings(deadline=None)
@given(st.lists(tricky_texts(), min_size=1, max_size=8))
def test_cached_word_encoding_matches_whole_text_encoding(texts):
    encoder = encoder_for(read_vocabulary(vocabulary_path("byte_bpe_50k.json")))
    ids, offsets = encoder.encode(pa.array(texts))
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        e.ids for e in expected
    ]
