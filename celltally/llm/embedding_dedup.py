"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Vectors are ordered by a random-hyperplane hash and range-partitioned into equal-sized blocks, so
large groups of duplicates span many blocks instead of skewing one. A cover tree is built for each
block. Spark joins the trees whose root balls are within the search radius of each other, and each
pair is traversed in its own task. Clustered embeddings are pruned early. For uniformly distributed
high-dimensional vectors, pruning is ineffective and the cost approaches that of an all-pairs
matrix multiplication.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from celltally.llm.cover_tree import (
    CoverTree,
    cosine_to_distance,
    find_similar_node_pairs,
)
from celltally.llm.support import arrays, components, tasks, vectors

# Target number of vector elements per block, regardless of dimensionality.
BLOCK_VALUES = 1 << 19
_HYPERPLANES = 20
_TREES_SCHEMA = """block long, first_block long, centre array<double>, radius double, ids array<long>,
    body binary"""
# A run is `size` consecutive points of a tree, starting at `begin`, that have the same parent and
# link count. `node` is the id of its first point.
_RUNS_SCHEMA = f"block long, begin long, size long, {components.LINK_SUMMARY_SCHEMA}"


class EmbeddingJoin:
    """A self-join that links vectors with cosine similarity of at least `threshold`.

    The constructor builds the trees; `classes` and `pairs` traverse them. Matches are exact in
    double precision. Vectors rejected by `vectors.filter_valid_vectors` have no links, and vectors
    of different dimensions are never linked. Rows with a null id are dropped, and duplicate ids
    count once.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        threshold: float = 0.95,
        block_values: int = BLOCK_VALUES,
    ):
        if not -1 <= threshold <= 1:
            raise ValueError("threshold must be a cosine")
        self.embeddings = embeddings
        self.threshold = threshold
        self.trees = tasks.checkpoint_phase(self._trees(block_values), "cover-trees")

    def classes(self) -> DataFrame:
        """Cluster near-duplicate vectors into connected components.

        Returns one row per id with `vec_id`, `n_links`, `component_id` and `kept`, which flags the
        component's representative.
        """
        runs_df = tasks.checkpoint_phase(
            self._traverse(_summarize_links, _RUNS_SCHEMA), "linked-runs"
        )
        member_ids = F.explode(F.slice("ids", F.col("begin") + 1, F.col("size")))
        intra_run_edges_df = (
            runs_df.groupBy("block", "begin", "size", "node")
            .agg(F.sum("n_links").alias("n_links"))
            .join(self.trees.select("block", "ids"), "block")
            .select(member_ids, "node", "n_links")
        )
        inter_run_edges_df = runs_df.select("node", "parent", F.lit(0).alias("n_links"))
        clusters_df = components.assign_clusters(
            inter_run_edges_df.union(intra_run_edges_df)
        )
        ids_df = (
            self.embeddings.select(F.col("vec_id").cast("long").alias("node"))
            .dropna()
            .distinct()
        )
        component_id = F.coalesce("component_id", "node")
        return ids_df.join(clusters_df, "node", "left").select(
            F.col("node").alias("vec_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("node")).alias("kept"),
        )

    def pairs(self) -> DataFrame:
        """Return every linked pair as `left_id`, `right_id` (the larger id) and `cosine`.

        The output can be quadratic: n duplicates produce about n^2/2 pairs.
        """
        return self._traverse(_emit_pairs, "left_id long, right_id long, cosine double")

    def _trees(self, block_values: int) -> DataFrame:
        valid_df = vectors.filter_valid_vectors(self.embeddings)
        schema = StructType(
            [*valid_df.schema, StructField("place", DoubleType())]
        ).toNullable()
        keyed_df = tasks.checkpoint_phase(
            tasks.map_batches(valid_df, _add_locality_keys, schema), "vectors"
        )
        n_blocks = max(
            1,
            math.ceil(
                (keyed_df.agg(F.sum("dimensions")).first()[0] or 0) / block_values
            ),
        )
        probabilities = [i / n_blocks for i in range(1, n_blocks + 1)]
        quantiles = keyed_df.approxQuantile("place", probabilities, 0.05 / n_blocks)[
            :-1
        ]
        splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
        keyed_df = Bucketizer(
            splits=splits, inputCol="place", outputCol="stretch"
        ).transform(keyed_df)
        # Reserve a separate range of block ids for each dimensionality.
        keyed_df = keyed_df.withColumn("first_block", F.col("dimensions") * len(splits))
        keyed_df = keyed_df.withColumn(
            "block", F.col("first_block") + F.col("stretch").cast("long")
        )
        return tasks.map_groups(
            keyed_df, "block", partial(_build_tree, self.threshold), _TREES_SCHEMA
        )

    def _traverse(self, report: Callable, schema: str) -> DataFrame:
        roots_df = self.trees.drop("ids", "body")
        other_roots_df = roots_df.select("block", "centre", "radius").toDF(
            "other", "far_centre", "far_radius"
        )
        squared_diffs = F.zip_with(
            "centre", "far_centre", lambda x, y: (x - y) * (x - y)
        )
        centre_distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        min_distance = centre_distance - F.col("radius") - F.col("far_radius")
        candidates_df = (
            roots_df.withColumn("other", F.explode(F.sequence("first_block", "block")))
            .join(other_roots_df, "other")
            .filter(min_distance <= cosine_to_distance(self.threshold) + 1e-6)
            .select("block", "other")
        )
        payloads_df = self.trees.select("block", "body")
        tiles_df = candidates_df.join(payloads_df, "block").join(
            payloads_df.toDF("other", "other_body"), "other"
        )
        return tasks.map_batches(
            tiles_df, partial(_traverse_tiles, self.threshold, report), schema
        )


def _add_locality_keys(batches) -> Iterator[pa.RecordBatch]:
    """Append `place`, a locality-sensitive sort key that keeps similar vectors close together.

    Its fractional part is a salt derived from the id, so duplicates can be split across blocks.
    """
    for batch in batches:
        lengths = batch["dimensions"].to_numpy()
        for dimensions in np.unique(lengths):
            rows = batch.filter(lengths == dimensions)
            hyperplanes = np.random.default_rng(0).standard_normal(
                (dimensions, _HYPERPLANES)
            )
            hash_bits = vectors.l2_normalise(vectors.to_matrix(rows)) @ hyperplanes > 0
            salt = arrays.mix64(rows["vec_id"].to_numpy().view(np.uint64)) / 2**64
            sort_keys = hash_bits @ 2.0 ** np.arange(_HYPERPLANES) + salt
            yield rows.append_column("place", pa.array(sort_keys))


def _build_tree(threshold: float, rows: pa.Table) -> dict:
    rows = rows.sort_by("vec_id")
    tree = CoverTree(
        rows["vec_id"].to_numpy(),
        vectors.to_matrix(rows),
        cosine_to_distance(threshold),
    )
    return {
        "block": rows["block"][:1],
        "first_block": rows["first_block"][:1],
        "centre": vectors.l2_normalise(tree.originals[:1]).tolist(),
        "radius": tree.radius[:1],
        "ids": [tree.ids],
        "body": [pickle.dumps(tree)],
    }


def _traverse_tiles(
    threshold: float, report: Callable, batches
) -> Iterator[pa.RecordBatch]:
    for batch in tasks.split_batches(batches, "body"):
        for tile in batch.to_pylist():
            left = pickle.loads(tile["body"])
            right = (
                left
                if tile["block"] == tile["other"]
                else pickle.loads(tile["other_body"])
            )
            node_pairs = find_similar_node_pairs(left, right, threshold)
            yield from map(pa.record_batch, report(tile, left, right, node_pairs))


def _emit_pairs(
    _tile: dict, left: CoverTree, right: CoverTree, node_pairs
) -> Iterator[dict]:
    for left_nodes, right_nodes in node_pairs:
        left_rows = arrays.concat_ranges(left.begin[left_nodes], left.size[left_nodes])
        right_nodes = right_nodes.repeat(left.size[left_nodes])
        splits = arrays.run_starts(np.cumsum(right.size[right_nodes]) >> 18)[1:]
        for batch_rows, batch_nodes in zip(
            np.split(left_rows, splits), np.split(right_nodes, splits)
        ):
            left_idx = batch_rows.repeat(right.size[batch_nodes])
            right_idx = arrays.concat_ranges(
                right.begin[batch_nodes], right.size[batch_nodes]
            )
            if left is right:
                left_idx, right_idx = (
                    left_idx[left_idx < right_idx],
                    right_idx[left_idx < right_idx],
                )
            min_ids, max_ids = np.sort(
                [left.ids[left_idx], right.ids[right_idx]], axis=0
            )
            cosines = vectors.cosine_similarities(
                left.originals, left_idx, right.originals, right_idx
            )
            yield {"left_id": min_ids, "right_id": max_ids, "cosine": cosines}


def _summarize_links(
    tile: dict, left: CoverTree, right: CoverTree, node_pairs
) -> Iterator[dict]:
    """Compute link counts and connected components without materializing point pairs."""
    ids = left.ids if left is right else np.append(left.ids, right.ids)
    # Difference arrays for each point's link count and for whether it is chained to the next point.
    link_deltas, chain_deltas = np.zeros((2, len(ids) + 1), np.int64)
    point_idx = parents = np.arange(len(ids))
    for left_nodes, right_nodes in _batch_node_pairs(node_pairs):
        ranges = [(left.begin[left_nodes], left.size[left_nodes])]
        ranges.append(
            (
                right.begin[right_nodes] + len(ids) - len(right.ids),
                right.size[right_nodes],
            )
        )
        for (begin, size), (_, other_size) in zip(ranges, reversed(ranges)):
            link_deltas += arrays.sum_by_code(begin, other_size, len(link_deltas))
            link_deltas -= arrays.sum_by_code(
                begin + size, other_size, len(link_deltas)
            )
            chain_deltas += np.bincount(begin, minlength=len(chain_deltas))
            chain_deltas -= np.bincount(begin + size - 1, minlength=len(chain_deltas))
        edges = np.append(ranges[0][0], point_idx), np.append(ranges[1][0], parents)
        parents = components.label_components(len(ids), *edges)
    chained_idx = np.flatnonzero(np.cumsum(chain_deltas))
    edges = np.append(chained_idx, point_idx), np.append(chained_idx + 1, parents)
    parents = components.label_components(len(ids), *edges)
    n_links = np.cumsum(link_deltas)[:-1]
    if left is right:
        # Comparing a tree with itself counts each pair twice and includes self-matches.
        n_links = n_links // 2 - 1
    starts = np.union1d(
        arrays.run_starts(parents << 32 | n_links), len(left.ids) % len(ids)
    )
    has_links = n_links[starts] > 0
    starts, sizes = starts[has_links], np.diff(starts, append=len(ids))[has_links]
    in_right_tree = starts >= len(left.ids)
    yield {
        "block": np.where(in_right_tree, tile["other"], tile["block"]),
        "begin": starts - in_right_tree * len(left.ids),
        "size": sizes,
        "node": ids[starts],
        "parent": ids[parents[starts]],
        "n_links": n_links[starts],
    }


def _batch_node_pairs(node_pairs, batch_size: int = 1 << 18) -> Iterator[np.ndarray]:
    """Concatenate small traversal results into arrays of about `batch_size` node pairs."""
    buffer, n_pairs = [], 0
    for pairs in node_pairs:
        buffer.append(pairs)
        n_pairs += len(pairs[0])
        if n_pairs >= batch_size:
            yield np.hstack(buffer)
            buffer, n_pairs = [], 0
    if buffer:
        yield np.hstack(buffer)
