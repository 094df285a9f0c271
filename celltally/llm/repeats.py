"""Substring deduplication using seed-and-extend matching.

1. Seed. In every window of `min_words` words, winnowing selects the short n-gram with the smallest
   hash as the anchor. Documents that share a window share its anchor, so joining on anchors (a
   fifth of all positions) misses no duplicates. An anchor found in multiple documents is a seed.
2. Extend. Each seed is extended word by word in both directions, and the documents that contain it
   are joined again on the extension's hash. Matching is by group rather than pairwise, so a
   passage in a million documents produces only a million records.
3. Remove. Matches of `min_words` words that also occur in an earlier document are merged into
   maximal repeats and removed from the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.llm.support import arrays, homes, parcels, tasks
from celltally.llm.support.words import Words

_RESULT_SCHEMA = """doc_id long, text string, n_words long, n_removed long,
    repeats array<struct<start long, length long>>"""


def remove_repeats(
    documents: DataFrame,
    min_words: int = 13,
    carry: Sequence[str] = (),
    home_bytes: int = homes.PARTITION_BYTES,
) -> DataFrame:
    """Remove spans of at least `min_words` words that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Returns,
    for each row, `doc_id`, the remaining `text`, `n_words`, `n_removed`, the maximal `repeats`
    (`start` and `length` in words) and the pass-through columns named in `carry`.

    Repeats are detected on the original input, so the first document containing a passage always
    keeps it. Text without repeats is returned unchanged, and null or empty text has zero words.
    Rows with the same id each produce a result and are not deduplicated against each other. Rows
    with a null id are dropped.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    spark = documents.sparkSession
    texts_df = tasks.select_texts_with_ids(documents, carry)
    text_bytes = tasks.estimate_text_bytes(texts_df)
    # A word takes at least two bytes, and about six in typical prose.
    num_buckets = tasks.choose_partition_count(
        spark, text_bytes / 6, homes.REQUESTS_PER_BUCKET
    )
    search = _RepeatSearch(min_words, max(1, min_words // 2), num_buckets)

    partition_id = tasks.hash_partition_id(
        tasks.whole_row_key(),
        tasks.choose_partition_count(spark, text_bytes, home_bytes),
    )
    passthrough = F.struct("doc_id", *carry).alias("carried")
    partitioned_df = texts_df.select(
        "doc_id", "text", passthrough, partition_id.alias("home")
    )
    anchors_df = tasks.map_groups(
        partitioned_df, "home", search.claim_anchors, parcels.SCHEMA
    )
    seeds_df = homes.aggregate_shared_keys(anchors_df)
    extensions_df = homes.cogroup_with_messages(
        partitioned_df, seeds_df, search.claim_extensions, parcels.SCHEMA
    )
    matches_df = homes.aggregate_shared_keys(extensions_df, with_first_holder=True)
    responses_df = seeds_df.selectExpr("*", "true AS is_seed").union(
        matches_df.selectExpr("*", "false")
    )
    result_df = homes.cogroup_with_messages(
        partitioned_df,
        responses_df,
        search.cut,
        tasks.build_output_schema(_RESULT_SCHEMA, partitioned_df, ["carried"]),
    )
    return result_df.select(
        *result_df.columns[:-1], *(F.col("carried")[c].alias(c) for c in carry)
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Per-partition logic for the three passes: seed, extend and remove."""

    min_words: int
    anchor_words: int
    buckets: int

    @property
    def reach(self) -> int:
        """Total number of words, left plus right, needed to extend a seed to `min_words`."""
        return self.min_words - self.anchor_words

    def claim_anchors(self, documents: pa.Table) -> dict:
        words = Words(documents["text"])
        anchors, hashes, _ = self._winnow(words)
        codes, keys = arrays.factorize(homes.short_keys(hashes, self.buckets))
        pair_codes, _, _ = arrays.count_pairs(codes, words.rows[anchors])
        return homes.pack_key_counts(
            homes.get_partition_id(documents), keys, np.bincount(pair_codes)
        )

    def claim_extensions(self, documents: pa.Table, seeds: pa.Table) -> dict:
        words = Words(documents["text"])
        starts, extension_hashes, seed_hashes = self._extend(words, seeds)
        codes, keys = arrays.factorize(extension_hashes)
        pair_codes, rows, _ = arrays.count_pairs(codes, words.rows[starts])
        min_doc_ids = np.minimum.reduceat(
            documents["doc_id"].to_numpy()[rows], arrays.run_starts(pair_codes)
        )
        # Mix the seed hash into the bucket hash so false matches stay equally rare as the corpus
        # grows: two extensions must collide on both their 64-bit hash and their bucket.
        bucket_hashes = arrays.mix64(
            keys + seed_hashes[arrays.representative_indices(codes, len(keys))]
        )
        payload = [keys, np.bincount(pair_codes), min_doc_ids]
        return parcels.pack(
            bucket_hashes % np.uint64(self.buckets),
            payload,
            homes.get_partition_id(documents),
        )

    def cut(self, documents: pa.Table, responses: pa.Table) -> dict:
        words = Words(documents["text"])
        starts, extension_hashes, _ = self._extend(
            words, responses.filter(responses["is_seed"])
        )
        (keys, _, min_doc_ids), _ = parcels.unpack(
            responses.filter(pc.invert(responses["is_seed"])), 3
        )
        match = arrays.index_in(keys, extension_hashes)
        starts = starts[match >= 0]
        min_doc_ids = min_doc_ids.view(np.int64)[match[match >= 0]]
        duplicate_starts = np.sort(
            starts[min_doc_ids < documents["doc_id"].to_numpy()[words.rows[starts]]]
        )
        span_starts, span_ends = self._maximal_repeats(words, duplicate_starts)

        rows = words.rows[span_starts]
        lengths = span_ends - span_starts
        deduped_texts = _remove_word_ranges(words, span_starts, span_ends)
        return {
            "doc_id": documents["doc_id"],
            "text": pc.if_else(documents["text"].is_valid(), deduped_texts, None),
            "n_words": words.counts,
            "n_removed": arrays.sum_by_code(rows, lengths, len(documents)),
            "repeats": arrays.build_struct_lists(
                rows,
                len(documents),
                start=span_starts - words.bounds[rows],
                length=lengths,
            ),
            "carried": documents["carried"],
        }

    def _winnow(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return anchor positions, their hashes, and each window's anchor (-1 if incomplete)."""
        ngram_hashes = words.gram_hashes(self.anchor_words)
        # Pack the position into the low bits so ties resolve to the leftmost minimum hash.
        window_min = (ngram_hashes & ~arrays.LOW_32_BITS) | np.arange(
            len(words), dtype=np.uint64
        )
        for _ in range(self.reach):
            window_min[:-1] = np.minimum(window_min[:-1], window_min[1:])
        window_anchors = (window_min & arrays.LOW_32_BITS).view(np.int64)
        window_anchors[words.remaining() < self.min_words] = -1
        anchors = window_anchors[arrays.run_starts(window_anchors)]
        anchors = anchors[anchors >= 0]
        return anchors, ngram_hashes[anchors], window_anchors

    def _extend(self, words: Words, responses: pa.Table) -> tuple[np.ndarray, ...]:
        """Extend each seed in both directions to every `min_words` window that it anchors.

        Returns each extension's start position, hash and seed hash.
        """
        anchors, hashes, window_anchors = self._winnow(words)
        (shared_keys, _), _ = parcels.unpack(responses, 2)
        is_seed = (
            arrays.index_in(shared_keys, homes.short_keys(hashes, self.buckets)) >= 0
        )
        seeds, hashes = anchors[is_seed], hashes[is_seed]

        left_hashes, right_hashes = [hashes], [~hashes]
        for step in range(self.reach):
            prev_hashes = words.hashes.take(seeds - 1 - step, mode="clip")
            next_hashes = words.hashes.take(
                seeds + self.anchor_words + step, mode="clip"
            )
            left_hashes.append(arrays.mix64(left_hashes[-1]) + prev_hashes)
            right_hashes.append(arrays.mix64(right_hashes[-1]) + next_hashes)

        extensions = []
        for offset, (left, right) in enumerate(
            zip(left_hashes, reversed(right_hashes))
        ):
            is_anchor = (seeds >= offset) & (
                window_anchors.take(seeds - offset, mode="clip") == seeds
            )
            extension_hashes = arrays.mix64(left[is_anchor]) ^ right[is_anchor]
            extensions.append(
                (seeds[is_anchor] - offset, extension_hashes, hashes[is_anchor])
            )
        return tuple(np.concatenate(column) for column in zip(*extensions))

    def _maximal_repeats(
        self, words: Words, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge sorted overlapping or adjacent matches within each document into word ranges."""
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(starts) > self.min_words) | (
            np.diff(words.rows[starts]) > 0
        )
        return starts[is_boundary[:-1]], starts[is_boundary[1:]] + self.min_words


def _remove_word_ranges(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove the given word ranges and their trailing whitespace from the texts."""
    rows = words.rows[starts]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(next_word_starts, words.text_offsets[rows + 1]) - byte_starts
    )
    offset_shifts = arrays.lengths_to_offsets(
        arrays.sum_by_code(rows, byte_lengths, len(words.counts))
    )
    data = np.delete(words.data, arrays.concat_ranges(byte_starts, byte_lengths))
    return arrays.from_byte_buffer(data, words.text_offsets - offset_shifts).cast(
        pa.string()
    )
