"""Exact k-nearest-neighbour search using a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks and quantised to int8. Each tile (a query
block paired with a candidate block) is scored by matrix multiplication. The quantisation error of
each unit vector is known, so each dot product gives lower and upper bounds on the true cosine
similarity. Pairs whose upper bound is below the k-th best lower bound are pruned, and the few that
remain are rescored in double precision. The sorted per-tile results are then combined with a heap
merge. The bounds are guaranteed, so no neighbour is missed.
"""

import heapq
import math
import pickle
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.llm.support import arrays, tasks, vectors
from celltally.sources.scratch import staged

# Target number of vector components per block, regardless of dimensionality.
BLOCK_VALUES = 1 << 21
_DOT_PRODUCTS_PER_BATCH = 1 << 22
_MAX_QUANTISED_VALUE = 127
# Allows for rounding error in the bounds themselves, which are single-precision.
_ROUNDING_TOLERANCE = 1e-5


class _QuantisedBlock(NamedTuple):
    """Quantised vectors. `codes * scales` is within L2 distance `errors` of each unit vector."""

    ids: np.ndarray
    originals: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and cosine `score` for each query's top `k`.

    Ties are broken by the smaller `vec_id`, and self-matches are excluded. Only vectors of the same
    dimensionality are compared, and a query with fewer than `k` candidates returns all of them.
    Rows rejected by `vectors.filter_valid_vectors` are ignored, and duplicate ids count once.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    queries, query_values = _stage_vectors(queries)
    candidates, candidate_values = _stage_vectors(candidates)
    num_blocks = tasks.choose_partition_count(spark, candidate_values, block_values)
    # Only the first k identical candidates can reach the top k, or k + 1 if one is the query.
    candidate_blocks = _build_blocks(candidates, num_blocks, copies=k + 1).toDF(
        "dimensions", "block", "candidates"
    )
    query_blocks = _build_blocks(
        queries, max(1, math.ceil(query_values / block_values)), copies=None
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias("block")
    query_blocks = query_blocks.select(
        "dimensions", block_ids, F.col("body").alias("queries")
    )

    tiles = query_blocks.join(
        candidate_blocks.hint("merge"), ["dimensions", "block"]
    ).select("queries", "candidates")
    schema = "query_id long, nearest array<struct<score double, vec_id long>>"
    tile_results = tasks.map_batches(tiles, partial(_search_tiles, k), schema)
    tile_results = tile_results.repartition("query_id").sortWithinPartitions("query_id")
    schema = "query_id long, rank int, vec_id long, score double"
    return tasks.map_batches(tile_results, partial(_merge_top_k, k), schema)


def _stage_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    valid_vectors = staged(vectors.filter_valid_vectors(embeddings), "vectors")
    return valid_vectors, valid_vectors.agg(F.sum("dimensions")).first()[0] or 0


def _build_blocks(
    valid_vectors: DataFrame, num_blocks: int, copies: int | None
) -> DataFrame:
    def quantise_block(rows: pa.Table) -> dict:
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        originals = vectors.to_matrix(rows)
        if copies:
            keep_indices = _limit_duplicates(originals, copies)
            ids = ids[keep_indices]
            originals = originals[keep_indices]
        unit_vectors = vectors.l2_normalise(originals)
        scales = (np.abs(unit_vectors).max(axis=1) / _MAX_QUANTISED_VALUE).astype(
            np.float32
        )
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1).astype(
            np.float32
        )
        payload = pickle.dumps(_QuantisedBlock(ids, originals, codes, scales, errors))
        dimensions, block_id = divmod(rows["cell"][0].as_py(), num_blocks)
        return {"dimensions": [dimensions], "block": [block_id], "body": [payload]}

    bucketed = valid_vectors.withColumn(
        "cell",
        F.col("dimensions") * num_blocks
        + tasks.hash_partition_id("vec_id", num_blocks),
    )
    return tasks.map_groups(
        bucketed, "cell", quantise_block, "dimensions long, block long, body binary"
    )


def _limit_duplicates(originals: np.ndarray, copies: int) -> np.ndarray:
    """Return the row indices of the first `copies` occurrences of each distinct vector."""
    _, group_ids, counts = np.unique(
        originals, axis=0, return_inverse=True, return_counts=True
    )
    indices = arrays.concat_ranges(
        arrays.lengths_to_offsets(counts)[:-1], counts.clip(max=copies)
    )
    return arrays.stable_argsort(group_ids)[indices]


def _search_tiles(k: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payloads in zip(*batch.columns):
            queries, candidates = (
                pickle.loads(payload.as_buffer()) for payload in payloads
            )
            # BLAS multiplies the codes exactly as long as the sums fit in the mantissa.
            fits_float32 = candidates.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
            float_codes = candidates.codes.astype(
                np.float32 if fits_float32 else np.float64
            )
            chunk_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(candidates.ids))
            for start in range(0, len(queries.ids), chunk_size):
                chunk = _QuantisedBlock(
                    *(column[start : start + chunk_size] for column in queries)
                )
                yield pa.record_batch(
                    _search_block(chunk, candidates._replace(codes=float_codes), k)
                )


def _search_block(
    queries: _QuantisedBlock, candidates: _QuantisedBlock, k: int
) -> dict:
    dot_products = queries.codes.astype(candidates.codes.dtype) @ candidates.codes.T
    estimates = dot_products * queries.scales[:, None] * candidates.scales
    self_indices = arrays.index_in(candidates.ids, queries.ids)
    estimates[np.flatnonzero(self_indices >= 0), self_indices[self_indices >= 0]] = (
        -np.inf
    )
    errors = np.outer(1 + queries.errors, 1 + candidates.errors) - np.float32(
        1 - _ROUNDING_TOLERANCE
    )

    kth = max(0, len(candidates.ids) - k)
    kth_lower_bounds = np.partition(estimates - errors, kth, axis=1)[:, kth].clip(
        min=-2
    )
    rows, cols = np.nonzero(estimates + errors >= kth_lower_bounds[:, None])
    scores = vectors.cosine_similarities(
        queries.originals, rows, candidates.originals, cols
    )

    top_indices = np.lexsort((candidates.ids[cols], -scores, rows))
    top_indices = top_indices[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    fields = {"score": scores[top_indices], "vec_id": candidates.ids[cols[top_indices]]}
    nearest = arrays.build_struct_lists(rows[top_indices], len(queries.ids), **fields)
    return {"query_id": queries.ids, "nearest": nearest}


def _merge_top_k(k: int, batches) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-tile results into its top `k`. A query's rows must be contiguous."""

    def iter_ranked_rows():
        rows = (row for batch in batches for row in batch.to_pylist())
        for query_id, query_rows in groupby(rows, key=lambda row: row["query_id"]):
            top_k = []
            for chunk in batched((row["nearest"] for row in query_rows), 256):
                merged = heapq.merge(
                    top_k, *chunk, key=lambda hit: (-hit["score"], hit["vec_id"])
                )
                top_k = list(islice(merged, k))
            yield from (
                {"query_id": query_id, "rank": n, **hit}
                for n, hit in enumerate(top_k, 1)
            )

    types = {
        "query_id": "int64",
        "rank": "int32",
        "vec_id": "int64",
        "score": "float64",
    }
    for rows in batched(iter_ranked_rows(), 10_000):
        yield pa.RecordBatch.from_pylist(list(rows), pa.schema(list(types.items())))
