"""Tests for word hashing, record packing and connected components."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from celltally.llm.support import parcels, tasks
from celltally.llm.support.components import (
    connected_components,
    label_bipartite_components,
)
from celltally.llm.support.words import Words
from tests.llm.corpus import find_connected_components, split_words

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)


@given(
    st.lists(st.none() | st.text("ab\0é \n", max_size=12) | st.text("ab", max_size=70))
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@given(st.lists(st.tuples(st.integers(0, 3), LONGS, LONGS)))
def test_pack_round_trip_orders_records_by_destination(records):
    destinations, *columns = np.array(records, np.int64).reshape(-1, 3).T
    unpacked, senders = parcels.unpack(
        pa.table(parcels.pack(destinations, columns, sender=7)), 2
    )
    expected = [
        list(record[1:]) for record in sorted(records, key=lambda record: record[0])
    ]
    assert unpacked.view(np.int64).T.tolist() == expected
    assert senders.tolist() == [7] * len(records)


@given(st.sets(st.tuples(st.integers(0, 5), st.integers(6, 12)), max_size=15))
def test_bipartite_components_match_reference(edges):
    adjacency = np.array(
        [[(row, column) in edges for column in range(6, 13)] for row in range(6)]
    )
    assert dict(
        enumerate(label_bipartite_components(adjacency))
    ) == find_connected_components(range(13), edges)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((2000, n) for n in range(1000, 2001))]
    edges += [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(250)]
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame(edges, "node long, parent long").repartition(8)
    actual = connected_components(edges_df, links_per_task=100).collect()
    assert sorted(actual) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_replaces_invalid_utf8_bytes(spark):
    # The text is corrupted on purpose.
    corrupt_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert tasks.select_texts(corrupt_df).toArrow()["text"].to_pylist() == [
        "a\N{REPLACEMENT CHARACTER}b"
    ]
