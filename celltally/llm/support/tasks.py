"""Helpers for running Python functions on executors over bounded-size batches and groups."""

import io
import math
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import celltally
from celltally.llm.support.arrays import run_starts
from celltally.session import with_settings
from celltally.sources import files
from celltally.sources.scratch import new_scratch_path

# Bytes of text a task converts to arrays at once. The arrays need about 20 times as much memory.
BATCH_BYTES = 4 * 1024**2
# Added to each row's text size, so that batches of short texts are bounded too.
ROW_OVERHEAD_BYTES = 64
# Don't split partitions below this fraction of their maximum size just to increase parallelism.
_MIN_PARTITION_FRACTION = 1 / 32
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_shipped_to = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that don't have it installed."""
    sc = spark.sparkContext
    package_dir = Path(celltally.__file__).parent
    if sc in _shipped_to or not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.overwrite(spark, path, archive.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))
    _shipped_to.add(sc)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table, clean up its shuffle files, and read it back.

    Spark would otherwise keep the shuffle files until their handles are garbage collected, and a
    multi-phase job would need disk space for all of them.
    """
    with_settings(df, _SHUFFLE_CLEANUP_CONF).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_phase(df: DataFrame, label: str) -> DataFrame:
    """Materialize a phase's result in the shared scratch directory."""
    return materialize(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a shared temporary directory for intermediate results and delete it on exit."""
    temp_dir = new_scratch_path(spark, "workspace")
    file_system, hadoop_path = files.get_filesystem_and_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


def select_texts(
    documents: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select `doc_id`, `text` and the passthrough columns, replacing invalid UTF-8 with U+FFFD."""
    text = F.make_valid_utf8(F.col("text").cast("string"))
    extra_cols = (name for name in passthrough_cols if name not in ("doc_id", "text"))
    return documents.select(
        F.col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def select_texts_with_ids(
    documents: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Like `select_texts`, but drop rows with a null `doc_id`, which can't be referenced."""
    return select_texts(documents, passthrough_cols).filter(F.col("doc_id").isNotNull())


def estimate_text_bytes(texts_df: DataFrame) -> int:
    """Return the total text size in bytes, plus `ROW_OVERHEAD_BYTES` per row."""
    num_rows, text_bytes = texts_df.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return num_rows * ROW_OVERHEAD_BYTES + (text_bytes or 0)


def choose_partition_count(
    spark: SparkSession, total_size: float, max_partition_size: int
) -> int:
    """Choose a partition count that respects `max_partition_size` and gives enough parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_useful_partitions = math.ceil(
        total_size / (max_partition_size * _MIN_PARTITION_FRACTION)
    )
    return max(
        1,
        math.ceil(total_size / max_partition_size),
        min(shuffle_partitions, max_useful_partitions),
    )


def hash_partition_id(key: str | Column, num_partitions: int | Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_partitions))


def whole_row_key() -> Column:
    """Return a partition key that avoids skew even if many ids are duplicated or null."""
    return F.struct("doc_id", "text")


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `column`, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        bounds = [
            *run_starts(np.cumsum(sizes + ROW_OVERHEAD_BYTES) // max_bytes),
            len(batch),
        ]
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about `target_rows` rows."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= target_rows:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def map_batches(df: DataFrame, func: Callable, schema: str | StructType) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    texts_df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to bounded-size text batches. It must return the columns of `schema` by name."""

    def process_batches(batches):
        return (
            pa.record_batch(func(batch)) for batch in split_batches(batches, "text")
        )

    return map_batches(texts_df, process_batches, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], dict], schema: str | StructType
) -> DataFrame:
    """Apply `func` to each group. The caller must choose a `key` that bounds the group size."""
    ship_package(df.sparkSession)
    return df.groupBy(key).applyInArrow(lambda group: pa.table(func(group)), schema)


def build_output_schema(
    result_ddl: str, df: DataFrame, passthrough_cols: Sequence[str]
) -> StructType:
    """Build a schema of the `result_ddl` fields followed by the passthrough columns of `df`."""
    fields = StructType.fromDDL(result_ddl).fields
    if conflicts := {field.name for field in fields} & {
        name.lower() for name in passthrough_cols
    }:
        raise ValueError(
            f"can't carry columns that the result has itself: {sorted(conflicts)}"
        )
    return StructType([*fields, *df.select(*passthrough_cols).schema])
