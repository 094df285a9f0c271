"""Tests that the compiled transducer's token counts match the tokenizers library."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from celltally.llm import token_counts
from celltally.llm.support.vocabularies import read_vocabulary, vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, tricky_texts


@pytest.fixture(scope="module")
def tokenizer_file():
    return vocabulary_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library_counts(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda texts: [
        len(ids) for ids in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    """Return a counter whose short chunks end mid-word, so state maps have multiple entries."""
    return token_counts.TokenCounter(
        read_vocabulary(tokenizer_file), chunk_characters=5
    )


@settings(deadline=None, max_examples=200)
@given(texts=st.lists(tricky_texts(), min_size=1, max_size=6))
def test_matches_library_on_arbitrary_text(counter, library_counts, texts):
    assert counter.count(texts).tolist() == library_counts(texts)


def test_matches_library_on_concatenated_subwords(
    counter, library_counts, tokenizer_file
):
    tokens = json.loads(read_vocabulary(tokenizer_file))["model"]["vocab"]
    subwords = [token.removesuffix("</w>") for token in tokens]
    rng = random.Random(1)
    texts = ["".join(rng.choices(subwords, k=1 + n % 5)) for n in range(4000)]
    assert counter.count(texts).tolist() == library_counts(texts)


def test_matches_library_when_tokens_depend_on_run_length(counter, library_counts):
    texts = [
        unit * repeats
        for unit in ("a", "ha", "!", "-", "😂")
        for repeats in (*range(40), 5001)
    ]
    assert counter.count(texts).tolist() == library_counts(texts)


def test_transition_table_resets_when_full(counter, library_counts, monkeypatch):
    counter.count([generate_text(1, 50)])
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 0)
    assert counter.count(["don't stop"]).tolist() == library_counts(["don't stop"])
    assert counter.table.size < 30


def test_handles_edge_case_long_and_duplicate_rows(
    spark, tokenizer_file, library_counts
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (99, generate_text(1, 200_000)),
    ]
    texts = [text or "" for _, text in rows]
    expected = zip(
        (row[0] for row in rows),
        (len(t.encode()) for t in texts),
        library_counts(texts),
    )
    result = token_counts.count_tokens(documents(spark, rows), tokenizer_file).collect()
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert (
        token_counts.count_tokens(documents(spark, []), tokenizer_file).collect() == []
    )


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="can be compiled"):
        token_counts.count_tokens(
            documents(spark, []), vocabulary_path("byte_bpe_50k.json")
        )
