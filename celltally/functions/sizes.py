"""DataFrame size estimation and partition tuning. None of these helpers triggers a Spark job."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from celltally.session import clone_session, rebind_to_session, with_settings

MEBIBYTE = 1024**2

# Compressed lines expand to two to seven times their size once parsed and cached.
SMALL_TASK_BYTES = 16 * MEBIBYTE
_FILES_PER_SMALL_TASK = 32
_LINES_PER_SHUFFLE_TASK = 500_000

# Spark's default minimum file split size.
_SMALLEST_SCAN_TASK_BYTES = 4 * MEBIBYTE
_MIN_TASK_BYTES = MEBIBYTE // 8


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is reliable for files and cached DataFrames."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasting is switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def bytes_per_core(df: DataFrame) -> int:
    return estimated_bytes(df) // df.sparkSession.sparkContext.defaultParallelism


def leaves_cores_idle(df: DataFrame) -> bool:
    """Return whether `df` is too small for its scan to produce one task per core."""
    return bytes_per_core(df) < _SMALLEST_SCAN_TASK_BYTES


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input before expensive per-row work. Large inputs are unchanged."""
    if df.isStreaming or not leaves_cores_idle(df):
        return df
    max_partitions = estimated_bytes(df) // _MIN_TASK_BYTES
    num_partitions = min(
        max_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions) if num_partitions > 1 else df


def read_in_small_partitions(
    spark: SparkSession,
    read_fn: Callable[[SparkSession], DataFrame],
    partition_bytes: int = SMALL_TASK_BYTES,
) -> DataFrame:
    """Read with `read_fn` in partitions of at most `partition_bytes` or one unsplittable file.

    Larger inputs then produce more partitions rather than larger ones, without a shuffle. File
    splits depend on the config of the session that reads them, so `read_fn` gets a cloned session.
    """
    max_bytes = min(partition_bytes, spark._jconf.filesMaxPartitionBytes())
    settings = {
        "spark.sql.files.maxPartitionBytes": str(max_bytes),
        "spark.sql.files.openCostInBytes": str(max_bytes // _FILES_PER_SMALL_TASK),
    }
    return rebind_to_session(read_fn(clone_session(spark, settings)), spark)


def scale_shuffle_partitions(df: DataFrame, line_count: int) -> DataFrame:
    """Return `df` with more shuffle partitions if its session has too few for `line_count`.

    Unlike `repartition`, this allows map-side partial aggregation of hot keys before the shuffle.
    """
    config_key = "spark.sql.shuffle.partitions"
    num_partitions = math.ceil(line_count / _LINES_PER_SHUFFLE_TASK)
    if num_partitions <= int(df.sparkSession.conf.get(config_key)):
        return df
    return with_settings(df, {config_key: str(num_partitions)})
