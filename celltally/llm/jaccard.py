"""An exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Deduplicate identical texts to one representative, whose tokens are its shingle hashes.
2. Compute each token's document frequency. A token in only one text cannot contribute to an
   overlap, so each set keeps only its shared tokens. Prune sets with too few to meet the threshold.
3. Bucket similar sets into bounded-size groups by MinHash signature. Each group stores the union
   of its members' tokens and a token membership bit matrix.
4. Self-join the token-group matrix on each member's rarest tokens (prefix filtering). Two similar
   sets must share one of these, so boilerplate does not generate candidate group pairs.
5. Use a query's overlap with a group's union as an upper bound on its overlap with any member.
   Compute exact overlaps only where that bound meets the threshold.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.llm.support import arrays, components, homes, parcels, tasks
from celltally.llm.support.words import Words

MAX_GROUP_MEMBERS = 512
MAX_GROUP_TOKENS = 250_000
_COLUMNS_PER_BATCH = 8192

_SETS_SCHEMA = """text_key binary, doc_id long, copies long, n_shingles long, signature long,
    shared binary"""
_GROUPS_SCHEMA = """group_id long, members long, smallest long, largest long, rarest array<long>,
    body binary"""
_PAIRS_SCHEMA = "left_id long, right_id long, jaccard double"


class JaccardJoin:
    """A self-join that links documents with shingle Jaccard similarity of at least `threshold`.

    The constructor groups the corpus; `classes` and `pairs` read those groups. Texts are
    ASCII-lowercased and split on ASCII whitespace, and shingles are compared by 64-bit hash. A text
    with fewer than `shingle_words` words forms a single shingle. A null or blank text has an empty
    set and is never linked, even to its duplicates. The threshold is inclusive.

    Rows with a null id are dropped. A duplicate row counts as another copy of its text. Different
    texts with the same id map to one graph node and therefore share a connected component.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = 0.75,
        shingle_words: int = 5,
        group_members: int = MAX_GROUP_MEMBERS,
        home_bytes: int = homes.PARTITION_BYTES,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError("threshold must be in (0, 1] and shingle_words at least 1")
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        text_key = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
        self.texts = tasks.select_texts_with_ids(documents).withColumn(
            "text_key", text_key
        )
        self.sets = tasks.checkpoint_phase(
            self._sets(shingle_words, home_bytes), "shingle-sets"
        )
        self.groups = tasks.checkpoint_phase(
            self._groups(group_members), "token-groups"
        )

    def classes(self) -> DataFrame:
        """Cluster near-duplicate documents into connected components.

        Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in
        its component), `n_links` (the number of other documents linked directly, including exact
        duplicates) and `representative_id` (the smallest id with the same text).
        """
        compare = partial(_compare_groups, self.threshold, _summarize_links)
        link_summaries_df = tasks.map_batches(
            self._tiles(),
            lambda tiles: components.merge_link_summaries(compare(tiles)),
            components.LINK_SUMMARY_SCHEMA,
        )
        clusters_df = components.assign_clusters(link_summaries_df)
        has_words = F.col("n_shingles") > 0
        n_duplicate_links = F.when(has_words, F.col("copies") - 1).otherwise(0)
        representatives_df = self.sets.select(
            "text_key", F.col("doc_id").alias("node"), "copies", "n_shingles"
        )
        representatives_df = representatives_df.join(clusters_df, "node", "left")
        component_id = F.when(has_words, F.coalesce("component_id", "node")).otherwise(
            F.col("doc_id")
        )
        return self.texts.join(representatives_df, "text_key").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (F.coalesce("n_links", F.lit(0)) + n_duplicate_links).alias("n_links"),
            F.col("node").alias("representative_id"),
        )

    def pairs(self) -> DataFrame:
        """Return linked representatives as `left_id`, `right_id` (the larger id) and `jaccard`."""
        compare = partial(_compare_groups, self.threshold, _emit_pairs)
        return tasks.map_batches(self._tiles(), compare, _PAIRS_SCHEMA)

    def _sets(self, shingle_words: int, home_bytes: int) -> DataFrame:
        spark = self.texts.sparkSession
        total_bytes = tasks.estimate_text_bytes(self.texts)
        # Prose averages about one shingle per six bytes.
        n_buckets = tasks.choose_partition_count(
            spark, total_bytes / 6, homes.REQUESTS_PER_BUCKET
        )
        shingler = _Shingler(shingle_words, self.threshold, n_buckets)
        partition_id = tasks.hash_partition_id(
            "text_key", tasks.choose_partition_count(spark, total_bytes, home_bytes)
        )
        partitioned_df = self.texts.withColumns(
            {"home": partition_id, "copies": F.lit(1).cast("long")}
        )
        # Duplicates hash to the same partition, so deduplicate each batch before the shuffle.
        partitioned_df = tasks.map_batches(
            partitioned_df,
            partial(map, _deduplicate_texts),
            partitioned_df.schema.toNullable(),
        )
        token_counts_df = tasks.map_groups(
            partitioned_df, "home", shingler.claim_tokens, parcels.SCHEMA
        )
        return homes.cogroup_with_messages(
            partitioned_df,
            homes.aggregate_shared_keys(token_counts_df),
            shingler.shared_sets,
            _SETS_SCHEMA,
        )

    def _groups(self, group_members: int) -> DataFrame:
        candidates_df = self.sets.filter(F.col("signature").isNotNull())
        load_factor = F.greatest(
            F.count("*") / group_members, F.sum("n_shingles") / MAX_GROUP_TOKENS
        )
        split_counts_df = candidates_df.groupBy("signature").agg(
            F.ceil(load_factor).alias("parts")
        )
        member = F.struct("doc_id", "copies", "n_shingles", "shared")
        grouped_df = (
            candidates_df.join(split_counts_df, "signature")
            .groupBy(
                F.xxhash64(
                    "signature", tasks.hash_partition_id("text_key", F.col("parts"))
                )
            )
            .agg(F.collect_list(member))
            .toDF("group_id", "members")
        )
        return tasks.map_batches(
            grouped_df, partial(_build_groups, self.threshold), _GROUPS_SCHEMA
        )

    def _candidates(self) -> DataFrame:
        """Return the group pairs that share a prefix token and have compatible set sizes."""
        token_groups_df = self.groups.select(
            F.explode("rarest"), "group_id", "smallest", "largest"
        )
        queries_df = token_groups_df.toDF(
            "token", "query_id", "query_smallest", "query_largest"
        )
        groups_df = token_groups_df.toDF("token", "group_id", "smallest", "largest")
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            queries_df.join(groups_df, "token")
            .filter(F.col("query_id") < F.col("group_id"))
            .filter(
                F.col("query_largest") * denominator >= F.col("smallest") * numerator
            )
            .filter(
                F.col("largest") * denominator >= F.col("query_smallest") * numerator
            )
            .select("query_id", "group_id")
            .distinct()
        )

    def _tiles(self) -> DataFrame:
        """Return the serialized group pairs to compare. Null `queries` marks a self-comparison."""
        payloads_df = self.groups.select("group_id", "body")
        inter_group_df = self._candidates().join(
            payloads_df.toDF("query_id", "queries"), "query_id"
        )
        inter_group_df = inter_group_df.join(payloads_df, "group_id").select(
            "queries", "body"
        )
        intra_group_df = self.groups.filter(F.col("members") > 1).select(
            F.lit(None).cast("binary"), "body"
        )
        return inter_group_df.union(intra_group_df)


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap that a set of each size needs to meet the threshold."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def _deduplicate_texts(texts: pa.RecordBatch | pa.Table) -> pa.RecordBatch | pa.Table:
    """Return one row per distinct text, keeping the smallest id and summing `copies`."""
    order = pc.sort_indices(
        texts, [("text_key", "ascending"), ("doc_id", "ascending")]
    ).to_numpy()
    starts = arrays.run_starts(texts["text_key"].to_numpy(zero_copy_only=False)[order])
    copies = np.add.reduceat(texts["copies"].to_numpy()[order], starts)
    return (
        texts.take(order[starts])
        .drop_columns("copies")
        .append_column("copies", pa.array(copies))
    )


@dataclass(frozen=True)
class _Shingler:
    """Two-pass shingling of a partition: count tokens, then build the shared-token sets."""

    shingle_words: int
    threshold: Fraction
    buckets: int

    def claim_tokens(self, documents: pa.Table) -> dict:
        _, codes, tokens = self._shingle(_deduplicate_texts(documents))
        keys = homes.short_keys(tokens, self.buckets)
        return homes.pack_key_counts(
            homes.get_partition_id(documents), keys, np.bincount(codes)
        )

    def shared_sets(self, documents: pa.Table, responses: pa.Table) -> dict:
        """Return each text's shingle count, plus the signature and shared tokens of candidates.

        A text is a candidate if it has enough shared tokens to meet the threshold. Its tokens are
        sorted by ascending document frequency.
        """
        texts = _deduplicate_texts(documents)
        rows, codes, tokens = self._shingle(texts)
        (keys, totals), _ = parcels.unpack(responses, 2)
        key_idx = arrays.index_in(keys, homes.short_keys(tokens, self.buckets))
        doc_freqs = np.append(totals, np.uint64(1))[key_idx][codes]

        sizes = np.bincount(rows, minlength=len(texts))
        shared_sizes = np.bincount(rows[doc_freqs > 1], minlength=len(texts))
        is_candidate = (sizes > 0) & (
            shared_sizes >= _min_overlap(sizes, self.threshold)
        )
        token_mask = (doc_freqs > 1) & is_candidate[rows]
        shared_tokens = tokens[codes[token_mask]]
        shared_tokens = shared_tokens[
            np.lexsort((shared_tokens, doc_freqs[token_mask], rows[token_mask]))
        ]
        offsets = arrays.lengths_to_offsets(shared_sizes * is_candidate)

        starts = offsets[:-1][is_candidate]
        signatures = np.zeros(len(texts), np.uint64)
        signatures[is_candidate] = np.minimum.reduceat(shared_tokens, starts)
        signatures[is_candidate] ^= np.minimum.reduceat(
            arrays.mix64(shared_tokens), starts
        )
        return {
            **{name: texts[name] for name in ("text_key", "doc_id", "copies")},
            "n_shingles": sizes,
            "signature": pa.array(signatures.view(np.int64), mask=~is_candidate),
            "shared": arrays.from_byte_buffer(
                shared_tokens.view(np.uint8), offsets * shared_tokens.itemsize
            ),
        }

    def _shingle(self, texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted, distinct (row, token code) pairs and the tokens indexed by code."""
        words = Words(pc.ascii_lower(texts["text"]))
        is_shingle_start = words.remaining() >= self.shingle_words
        is_shingle_start[words.bounds[:-1][words.counts > 0]] = True
        codes, tokens = arrays.factorize(
            words.gram_hashes(self.shingle_words)[is_shingle_start]
        )
        rows, codes, _ = arrays.count_pairs(words.rows[is_shingle_start], codes)
        return rows, codes, tokens


@dataclass(frozen=True)
class _Group:
    """A group of similar sets. `holders[i]` is a bitmap of the members containing `union[i]`."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    holders: np.ndarray

    def columns(self, token_idx: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the member-by-token matrix for the given indices into `union`, in batches."""
        for start in range(0, len(token_idx), _COLUMNS_PER_BATCH):
            packed = self.holders[token_idx[start : start + _COLUMNS_PER_BATCH]]
            yield np.unpackbits(
                packed, axis=1, count=len(self.ids), bitorder="little"
            ).T


def _build_groups(threshold: Fraction, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = zip(batch["group_id"].to_pylist(), batch["members"])
        rows = [
            _build_group(group_id, members.values, threshold)
            for group_id, members in groups
        ]
        yield pa.RecordBatch.from_pylist(rows)


def _build_group(group_id: int, members: pa.StructArray, threshold: Fraction) -> dict:
    ids, copies, sizes, shared_tokens = members.flatten()
    data, offsets = arrays.to_byte_buffer(shared_tokens)
    tokens = data.view(np.int64)
    offsets = offsets // 8
    sizes = sizes.to_numpy()
    union, token_idx = np.unique(tokens, return_inverse=True)
    member_idx = np.repeat(np.arange(len(members)), np.diff(offsets))
    bitmaps = np.zeros((len(union), -(-len(members) // 8)), np.uint8)
    np.add.at(
        bitmaps, (token_idx, member_idx // 8), (1 << member_idx % 8).astype(np.uint8)
    )
    # Prefix filter: beyond these rarest tokens, a member has too few left to meet the threshold.
    prefix_idx = arrays.concat_ranges(
        offsets[:-1], np.diff(offsets) - _min_overlap(sizes, threshold) + 1
    )
    return {
        "group_id": group_id,
        "members": len(members),
        "smallest": sizes.min(),
        "largest": sizes.max(),
        "rarest": np.unique(tokens[prefix_idx]),
        "body": pickle.dumps(
            _Group(ids.to_numpy(), copies.to_numpy(), sizes, union, bitmaps)
        ),
    }


class _Tile(NamedTuple):
    """The result of an exact comparison between two groups.

    `askers` and `members` index the candidate sets in `queries` and `group` respectively, and
    `linked` marks the pairs that meet the threshold.
    """

    queries: _Group
    askers: np.ndarray
    group: _Group
    members: np.ndarray
    overlaps: np.ndarray
    linked: np.ndarray


def _compare_groups(
    threshold: Fraction, report: Callable, batches
) -> Iterator[pa.RecordBatch]:
    for batch in tasks.split_batches(batches, "body", tasks.BATCH_BYTES // 8):
        results = []
        for queries, payload in zip(*batch.columns):
            group = pickle.loads(payload.as_py())
            queries = pickle.loads(queries.as_py()) if queries.is_valid else group
            query_idx, query_token_idx = _filter_candidate_queries(
                queries, group, threshold
            )
            if len(query_idx):
                results.append(
                    report(
                        _compute_overlaps(
                            queries, query_idx, query_token_idx, group, threshold
                        )
                    )
                )
        if results:
            columns = zip(*(result.values() for result in results))
            yield pa.record_batch(list(map(np.concatenate, columns)), list(results[0]))


def _filter_candidate_queries(
    queries: _Group, group: _Group, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of queries that overlap `group.union` enough to possibly match a member.

    Also returns the indices into `queries.union` of the tokens common to both groups.
    """
    positions = np.searchsorted(group.union, queries.union)
    common_token_idx = np.flatnonzero(
        group.union.take(positions, mode="clip") == queries.union
    )
    upper_bounds = sum(
        membership.sum(axis=1, dtype=np.int64)
        for membership in queries.columns(common_token_idx)
    )
    min_overlaps = _min_overlap(np.maximum(queries.sizes, group.sizes.min()), threshold)
    return np.flatnonzero(upper_bounds >= min_overlaps), common_token_idx


def _compute_overlaps(
    queries: _Group,
    query_idx: np.ndarray,
    query_token_idx: np.ndarray,
    group: _Group,
    threshold: Fraction,
) -> _Tile:
    """Compute exact overlaps between candidate queries and the members passing the same filter."""
    member_idx, group_token_idx = _filter_candidate_queries(group, queries, threshold)
    overlaps = np.zeros((len(query_idx), len(member_idx)), np.int64)
    for left, right in zip(
        queries.columns(query_token_idx), group.columns(group_token_idx)
    ):
        product = (
            left[query_idx].astype(np.float32) @ right[member_idx].astype(np.float32).T
        )
        overlaps += product.astype(np.int64)
    numerator, denominator = threshold.as_integer_ratio()
    scaled_size_sums = (
        queries.sizes[query_idx, None] * numerator + group.sizes[member_idx] * numerator
    )
    is_linked = overlaps * (numerator + denominator) >= scaled_size_sums
    if queries is group:
        is_linked &= query_idx[:, None] < member_idx
    return _Tile(queries, query_idx, group, member_idx, overlaps, is_linked)


def _emit_pairs(tile: _Tile) -> dict:
    rows, columns = np.nonzero(tile.linked)
    query_idx = tile.askers[rows]
    member_idx = tile.members[columns]
    overlaps = tile.overlaps[tile.linked]
    min_ids, max_ids = np.sort(
        [tile.queries.ids[query_idx], tile.group.ids[member_idx]], axis=0
    )
    union_sizes = (
        tile.queries.sizes[query_idx] + tile.group.sizes[member_idx] - overlaps
    )
    return {"left_id": min_ids, "right_id": max_ids, "jaccard": overlaps / union_sizes}


def _summarize_links(tile: _Tile) -> dict:
    """Return one row per linked set rather than per link, so dense matches stay compact."""
    ids = np.append(tile.queries.ids[tile.askers], tile.group.ids[tile.members])
    n_links = np.append(
        np.einsum("ij,j", tile.linked, tile.group.copies[tile.members]),
        np.einsum("ij,i", tile.linked, tile.queries.copies[tile.askers]),
    )
    parents = ids[components.label_bipartite_components(tile.linked)]
    has_links = n_links > 0
    return {
        "node": ids[has_links],
        "parent": parents[has_links],
        "n_links": n_links[has_links],
    }
