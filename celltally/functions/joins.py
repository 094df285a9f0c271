"""Helpers for joining a large table to a smaller one, safe for any table size and key skew.

All broadcasts here are bounded by the session's `spark.sql.autoBroadcastJoinThreshold`.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.functions.sizes import broadcast_limit, fits_broadcast

# Sample size for hot key detection. A hot key needs 20 occurrences, so at most 1,000 keys qualify.
HOT_KEY_SAMPLE_ROWS = 20_000
_MIN_HOT_KEY_COUNT = 20

_WORDS_PER_ROW = 16
_BLOOM_ROW_BYTES = 8 * _WORDS_PER_ROW + 56
# Set four bits of a 64-bit word, selected by the top 24 bits of the hash. Shifts are modulo 64.
_BLOOM_MASK_SQL = """
    shiftleft(1L, int(shiftright(digest, 40))) | shiftleft(1L, int(shiftright(digest, 46))) |
    shiftleft(1L, int(shiftright(digest, 52))) | shiftleft(1L, int(shiftright(digest, 58)))"""


def join_dimension(
    df: DataFrame, dimension_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a dimension table; `how` is inner, left, left_semi or left_anti.

    A dimension within the threshold is broadcast to avoid shuffling `df`. For a larger one, only
    the hot keys are salted: their rows are spread across all tasks and their few dimension rows are
    replicated per salt. Other keys are joined normally, and adaptive query execution splits any
    remaining skewed partitions. The salt comes from the partition id, so retries are deterministic.
    """
    if fits_broadcast(dimension_df):
        return df.join(F.broadcast(dimension_df), list(join_keys), how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = _detect_hot_keys(df, join_keys, num_partitions)
    if is_hot is None:
        return df.join(dimension_df, list(join_keys), how)
    num_salts = F.when(is_hot, 4 * num_partitions).otherwise(1)
    salted_df = df.withColumn("salt", F.spark_partition_id() % num_salts)
    replicated_df = dimension_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "salt"], how).drop(
        "salt"
    )


def _detect_hot_keys(
    df: DataFrame, join_keys: Sequence[str], num_partitions: int
) -> Column | None:
    """Return a predicate matching hot keys in the first rows of `df`, or None if there are none.

    A key is hot if it accounts for at least half of one partition's share of the sample and occurs
    at least `_MIN_HOT_KEY_COUNT` times.
    """
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in join_keys)
    )
    hash_counts = Counter(
        value for (value,) in df.select(key_hash).take(HOT_KEY_SAMPLE_ROWS)
    )
    threshold = max(_MIN_HOT_KEY_COUNT, hash_counts.total() / num_partitions / 2)
    hot_hashes = [value for value, count in hash_counts.items() if count >= threshold]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Prefilter `df` during the scan, keeping every row whose `join_key` is in `keys_df`.

    This avoids shuffling all of a large table for an exact join. The keys are hashed into a blocked
    Bloom filter, stored as a table of 64-bit words sized to the broadcast threshold. At one byte
    per key, it drops over 90% of non-matching rows. More keys don't increase its size; they only
    cause more false positives, which the exact join must discard.
    """
    num_bloom_rows = broadcast_limit(df.sparkSession) // _BLOOM_ROW_BYTES
    if num_bloom_rows < 1 or fits_broadcast(df):
        return df
    bloom_columns = {
        "row_no": F.pmod(F.shiftright("digest", 4), F.lit(num_bloom_rows)),
        "word_no": F.pmod("digest", F.lit(_WORDS_PER_ROW)).cast("int"),
        "bits": F.expr(_BLOOM_MASK_SQL),
    }

    def add_bloom_columns(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("digest", F.xxhash64(join_key)).withColumns(
            bloom_columns
        )

    words = (
        F.expr(f"bit_or(if(word_no = {n}, bits, 0))") for n in range(_WORDS_PER_ROW)
    )
    bloom_df = (
        add_bloom_columns(keys_df).groupBy("row_no").agg(F.array(*words).alias("words"))
    )
    probed_df = add_bloom_columns(df).join(F.broadcast(bloom_df), "row_no")
    return probed_df.filter("words[word_no] & bits = bits").select(*df.columns)
