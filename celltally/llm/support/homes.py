"""Corpus-wide key counts for documents, without reshuffling the texts.

Texts are shuffled once, into bounded-size partitions identified by the `home` column. A partition
sends one request per distinct key to that key's bucket, and the bucket responds only for keys that
occur in multiple documents. This limits skew: a key found in a third of all documents costs its
bucket one record per partition. Spark reuses the text shuffle for every pass within a query.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from celltally.llm.support import parcels
from celltally.llm.support.arrays import (
    LOW_32_BITS,
    factorize,
    stable_argsort,
    sum_by_code,
)
from celltally.llm.support.tasks import map_groups

PARTITION_BYTES = 6 * 1024**2
REQUESTS_PER_BUCKET = 1_000_000


def get_partition_id(documents: pa.Table) -> int:
    return documents["home"][0].as_py()


def cogroup_with_messages(
    partitioned_df: DataFrame,
    messages_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], dict],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's documents and the messages addressed to that partition."""
    cogrouped = partitioned_df.groupBy("home").cogroup(messages_df.groupBy("to"))
    return cogrouped.applyInArrow(
        lambda documents, messages: pa.table(func(documents, messages)), schema
    )


def short_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return compact keys with the bucket id in the high bits and the hash's low 32 bits below.

    These cost half as much to shuffle as full hashes. About one in four thousand collides, so they
    are suited to filters, where an overcount only causes a little extra work.
    """
    return ((hashes >> 32) % np.uint64(num_buckets) << 32) | (hashes & LOW_32_BITS)


def pack_key_counts(
    partition_id: int, keys: np.ndarray, doc_counts: np.ndarray
) -> dict:
    """Pack a partition's document count for each short key into one message per bucket."""
    order = stable_argsort(keys)
    return parcels.pack(
        keys[order] >> 32, [keys[order], doc_counts[order]], partition_id
    )


def aggregate_shared_keys(
    claims: DataFrame, with_first_holder: bool = False
) -> DataFrame:
    """Respond to each `(key, doc_count)` request with the corpus-wide total, if it is at least two.

    `with_first_holder` adds a third field to requests and responses: the minimum `doc_id`.
    """
    aggregate = partial(_aggregate_bucket, width=3 if with_first_holder else 2)
    return map_groups(claims, "to", aggregate, parcels.SCHEMA)


def _aggregate_bucket(claims: pa.Table, width: int) -> dict:
    (keys, doc_counts, *doc_id_columns), partition_ids = parcels.unpack(claims, width)
    codes, unique_keys = factorize(keys)
    totals = sum_by_code(codes, doc_counts, len(unique_keys))[codes]
    shared_indices = np.flatnonzero(totals > 1)
    response_columns = [keys[shared_indices], totals[shared_indices]]
    for doc_ids in doc_id_columns:
        min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, doc_ids.view(np.int64))
        response_columns.append(min_doc_ids[codes[shared_indices]])
    return parcels.pack(partition_ids[shared_indices], response_columns)
