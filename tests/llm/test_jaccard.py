"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from celltally.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
    split_words,
)


def shingles(text, shingle_size):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_similar_pairs(rows, threshold, shingle_size):
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(value)
        for pair, value in similarities.items()
        if value >= Fraction(str(threshold))
    }


def assert_matches_brute_force(spark, rows, threshold=0.75, shingle_size=5):
    join = JaccardJoin(
        documents(spark, rows),
        threshold,
        shingle_size,
        group_members=8,
        home_bytes=20_000,
    )
    edges = brute_force_similar_pairs(rows, threshold, shingle_size)
    components = find_connected_components(dict(rows), edges)
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    clusters = join.classes().collect()
    expected = [
        (n, len(shingles(text, shingle_size)), components[n], degrees[n])
        for n, text in rows
    ]
    assert sorted(row[:4] for row in clusters) == sorted(expected)
    representative_ids = {row.representative_id for row in clusters}
    expected_pairs = sorted(
        (*pair, value)
        for pair, value in edges.items()
        if representative_ids.issuperset(pair)
    )
    assert sorted(join.pairs().collect()) == expected_pairs


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_clusters_exact_duplicates_near_duplicates_and_boilerplate(spark):
    texts = [
        apply_random_edits(generate_text(n % 4, 110), n, n % 5) for n in range(160)
    ]
    texts += [
        f"{generate_text(77, 60)} {generate_text(100 + n, n)}" for n in range(40)
    ] + EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts, -20)))


@pytest.mark.parametrize("threshold, size", [(0.5, 2), (0.9, 1), (1.0, 1)])
def test_small_dense_sets_with_custom_threshold_and_shingle_size(
    spark, threshold, size
):
    assert_matches_brute_force(
        spark, [(n, generate_text(n, n % 14, 5)) for n in range(120)], threshold, size
    )


def test_chain_at_exact_threshold_forms_one_component(spark):
    words = generate_text(1, 400, 10**6).split()
    rows = [(n * 37 % 41, " ".join(words[5 * n : 5 * n + 39])) for n in range(41)]
    assert set(brute_force_similar_pairs(rows, 0.75, 5).values()) == {0.75}
    assert_matches_brute_force(spark, rows)


def test_compares_long_texts_without_truncation(spark):
    prefix = generate_text(1, 40_000)
    suffix = generate_text(2, 40_000)
    assert_matches_brute_force(
        spark,
        [
            (1, f"{prefix} {suffix}"),
            (2, f"{prefix} {generate_text(3, 40_000)}"),
            (3, suffix + prefix),
        ],
    )


def test_clusters_duplicate_rows_and_drops_null_ids(spark):
    rows = [(7, "a b"), (7, "a b"), (None, "a b"), (9, "A  b")]
    clusters = JaccardJoin(documents(spark, rows)).classes()
    assert sorted(clusters.collect()) == [
        (7, 1, 7, 2, 7),
        (7, 1, 7, 2, 7),
        (9, 1, 7, 2, 9),
    ]


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])
