"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

N-grams are stored in reverse order, so each level extends the context of the last word. Nodes in a
level are sorted by parent and then by word. The pointers (each parent's child offset) are monotonic.
So are the word ids, because each parent's child ids are offset by the last id preceding them.
A word lookup is therefore a successor search relative to the context matched so far.
"""

import uuid
from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyarrow import fs

from celltally.llm.support import arrays
from celltally.llm.support.elias_fano import EliasFano, BitPackedArray

# Padding id for n-grams shorter than the model's order.
NO_WORD = 0


class Level(NamedTuple):
    """All n-grams of one length, each with three weights stored as quantised negative logs."""

    pointers: EliasFano
    ids: EliasFano
    # Smoothed probability of the last word given its context.
    cost: BitPackedArray
    # Backoff weight of the n-gram when it is used as a context.
    backoff: BitPackedArray
    # Cost of the last word when backing off to a shorter context.
    fallback: BitPackedArray

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (context node, word) pair, or -1 if there is none."""
        start = self.pointers[contexts]
        end = self.pointers[contexts + 1]
        non_empty = np.flatnonzero(start < end)
        targets = self.ids[start[non_empty]] + words[non_empty] + 1
        positions = np.minimum(self.ids.successors(targets), end[non_empty])
        nodes = np.full(len(contexts), -1)
        nodes[non_empty] = np.where(self.ids[positions] == targets, positions - 1, -1)
        return nodes


class Trie(NamedTuple):
    """A model shard. `words` holds every word id in the shard, and the levels index into it.

    Word counts and costs are only populated for words that were supplied as unigrams.
    """

    words: np.ndarray
    word_counts: BitPackedArray
    word_costs: BitPackedArray
    levels: Sequence[Level]

    @classmethod
    def build(
        cls,
        ngrams: np.ndarray,
        count: np.ndarray,
        cost: np.ndarray,
        backoff: np.ndarray,
        fallback: np.ndarray,
    ) -> Self:
        """Build a trie from a matrix of word ids with one n-gram per column.

        For every n-gram of three or more words, its parent n-gram must also be present.
        """
        words = np.sort(arrays.factorize(ngrams.ravel())[1])
        codes = (
            arrays.index_in(words, ngrams.ravel())
            .reshape(ngrams.shape)
            .astype(np.int64)
        )
        lengths = (ngrams != NO_WORD).sum(axis=0)
        is_unigram, (counts, costs) = lengths == 1, np.zeros((2, len(words)), np.int64)
        counts[codes[0, is_unigram]], costs[codes[0, is_unigram]] = (
            count[is_unigram],
            (cost + backoff)[is_unigram],
        )

        levels = []
        nodes = codes[0]
        node_count = len(words)
        for length in range(2, len(ngrams) + 1):
            keys = nodes * len(words) + codes[length - 1]
            rows = np.flatnonzero(lengths == length)
            rows = rows[np.argsort(keys[rows])]
            contexts = nodes[rows]
            word_codes = codes[length - 1, rows]
            deltas = np.diff(word_codes, prepend=0)
            group_starts = arrays.run_starts(contexts)
            deltas[group_starts] = word_codes[group_starts] + 1
            pointers = arrays.lengths_to_offsets(
                np.bincount(contexts, minlength=node_count)
            )
            weights = (
                BitPackedArray.of(weight[rows]) for weight in (cost, backoff, fallback)
            )
            levels.append(
                Level(
                    EliasFano.of(pointers),
                    EliasFano.of(arrays.lengths_to_offsets(deltas)),
                    *weights,
                )
            )
            nodes = np.searchsorted(keys[rows], keys)
            node_count = len(rows)
        return cls(
            words.view(np.uint64),
            BitPackedArray.of(counts),
            BitPackedArray.of(costs),
            levels,
        )

    def save(self, uri: str) -> None:
        """Write to a unique temp file and rename it, so task attempts can't interleave writes."""
        sequences = [
            self.word_counts,
            self.word_costs,
            *(s for level in self.levels for s in level),
        ]
        parts = [self.words, *(sequence.words for sequence in sequences)]
        batch = pa.record_batch({"part": pa.array(parts, pa.large_list(pa.uint64()))})
        filesystem, path = fs.FileSystem.from_uri(uri)
        tmp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(tmp_path, path)

    @classmethod
    def open(cls, uri: str) -> Self:
        """Memory-map a local shard, or read it into memory from any other filesystem."""
        filesystem, path = fs.FileSystem.from_uri(uri)
        source = (
            pa.memory_map(path)
            if filesystem.type_name == "local"
            else filesystem.open_input_file(path)
        )
        parts = pa.ipc.open_file(source).get_batch(0)["part"]
        words, counts, costs, *level_parts = (part.values.to_numpy() for part in parts)
        levels = [
            Level(EliasFano(pointers), EliasFano(ids), *map(BitPackedArray, weights))
            for pointers, ids, *weights in batched(level_parts, len(Level._fields))
        ]
        return cls(words, BitPackedArray(counts), BitPackedArray(costs), levels)

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's contribution to a text's cost and, for unigrams, its count.

        `ngrams` has one n-gram per column. For higher-order n-grams, each match along the trie
        path replaces the fallback cost with its own cost and adds its backoff weight in advance.
        """
        codes = arrays.index_in(self.words, ngrams[0]).astype(np.int64)
        costs, counts = np.zeros((2, len(codes)), np.int64)
        unigram_indices = np.flatnonzero((ngrams[1] == NO_WORD) & (codes >= 0))
        costs[unigram_indices] = self.word_costs[codes[unigram_indices]]
        counts[unigram_indices] = self.word_counts[codes[unigram_indices]]

        active = np.flatnonzero(codes >= 0)
        nodes = codes[active]
        for level, ids in zip(self.levels, ngrams[1:]):
            codes = arrays.index_in(self.words, ids[active])
            active, nodes, codes = (
                column[codes >= 0] for column in (active, nodes, codes)
            )
            inverse, unique_indices = arrays.dense_rank(nodes * len(self.words) + codes)
            nodes = level.find(nodes[unique_indices], codes[unique_indices])[inverse]
            active, nodes = active[nodes >= 0], nodes[nodes >= 0]
            costs[active] += (
                level.cost[nodes] + level.backoff[nodes] - level.fallback[nodes]
            )
        return costs, counts
