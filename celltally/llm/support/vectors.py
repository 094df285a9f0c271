"""Embedding validation and double-precision cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VALUES_PER_BATCH = 1 << 20


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id`, `embedding` and `dimensions` for valid vectors with a non-null id.

    Vectors that are null, empty or zero, or that contain a null, NaN or infinity, are dropped. Rows
    are deduplicated by id, keeping the lexicographically smallest vector.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_df = embeddings.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    grouped = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    deduplicated_df = grouped.agg(F.min("embedding").alias("embedding"))
    return deduplicated_df.withColumn("dimensions", F.size("embedding").cast("long"))


def to_matrix(vectors: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert equal-length embeddings to a matrix with one row each, preserving their dtype."""
    values = pc.list_flatten(vectors["embedding"]).to_numpy()
    return values.reshape(len(vectors), -1)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_similarities(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each indexed row pair. Equal pairs get equal results."""
    similarities = np.empty(len(left_rows))
    batch_size = max(1, _VALUES_PER_BATCH // left.shape[1])
    for i in range(0, len(left_rows), batch_size):
        a = _rescale(left[left_rows[i : i + batch_size]])
        b = _rescale(right[right_rows[i : i + batch_size]])
        norm_products = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        similarities[i : i + batch_size] = (a * b).sum(axis=1) / norm_products
    return similarities


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Return doubles whose squares can't overflow or underflow. Power-of-two scaling is exact."""
    if vectors.dtype != np.float64:
        return vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
