"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import pytest

from celltally.llm.repeats import remove_repeats
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def brute_force(rows, size):
    def ngrams(words):
        return enumerate(
            tuple(words[pos : pos + size]) for pos in range(len(words) - size + 1)
        )

    min_doc_id = {}
    for doc_id, text in rows:
        for _, ngram in ngrams(split_words(text)):
            min_doc_id[ngram] = min(doc_id, min_doc_id.get(ngram, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        removed = {
            pos + n
            for pos, ngram in ngrams(words)
            if min_doc_id[ngram] < doc_id
            for n in range(size)
        }
        yield doc_id, len(words), len(removed), tuple(
            w for pos, w in enumerate(words) if pos not in removed
        )


def assert_matches_brute_force(spark, rows, size=13):
    result = remove_repeats(documents(spark, rows), size, home_bytes=20_000).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text))) for r in result
    ]
    assert Counter(actual) == Counter(brute_force(rows, size))


@pytest.mark.parametrize("size", [1, 4, 13, 20])
def test_matches_brute_force_on_two_word_vocabulary(spark, size):
    """A vocabulary this small causes anchor ties, and most seed matches fail to extend."""
    rng = random.Random(size)
    assert_matches_brute_force(
        spark,
        [(n - 50, generate_text(n, rng.randrange(150), 2)) for n in range(300)],
        size,
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = generate_text(1, 300_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (-(2**63), long_text),
        (2**63 - 1, f"x {long_text[9999:]}"),
    ]
    rows += [
        (50, generate_text(2, 40)),
        (50, generate_text(2, 40)),
        (51, generate_text(2, 30)),
        (51, generate_text(3, 30)),
    ]
    assert_matches_brute_force(spark, rows)


def test_common_passage_is_kept_only_in_first_document(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {generate_text(-1000, 60)} {generate_text(n + 5000, 9)}",
        )
        for n in range(900)
    ]
    assert_matches_brute_force(spark, rows)


def test_removes_maximal_repeats_and_preserves_remaining_whitespace(spark):
    passage = generate_text(1, 40)
    too_short = generate_text(2, 12)
    first = f" {passage}\tend  {too_short}\n"
    second = f"a\n\n{passage}  b\t{too_short} {passage}"
    rows = [(1, first), (2, second), (3, None), (None, passage)]
    result = (
        remove_repeats(documents(spark, rows), carry=["home"])
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [first, f"a\n\nb\t{too_short} ", None]
    assert [row.repeats for row in result] == [[], [(1, 40), (54, 40)], []]
    assert {row.home for row in result} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark):
    result = remove_repeats(
        documents(spark, [(1, generate_text(1, 20)), (2, generate_text(1, 20))])
    )
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("+- Exchange hashpartitioning(home") == 1
