"""Interval-partitioned storage for raw log lines and for lines excluded from loads."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions import clock
from celltally.functions.sizes import (
    MEBIBYTE,
    read_in_small_partitions,
    leaves_cores_idle,
)
from celltally.intervals import from_epoch
from celltally.sources import files
from celltally.sources.interval_folders import (
    IntervalPartitionedStore,
    RunStarts,
    parse_run_start_from_path,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_MARKED_LINES_PER_FILE = 1000
# Uncompressed bytes that one task writes or parses. Gzip compresses log lines by more than 4:1.
_TASK_TEXT_BYTES = 32 * MEBIBYTE
_TASK_GZIP_BYTES = _TASK_TEXT_BYTES // 4
# A file is worth repartitioning once it exceeds this multiple of the input size per core.
_LARGE_FILE_SKEW_FACTOR = 1.5
# Files above this size are repartitioned regardless of the total input size.
_LARGE_FILE_BYTES = 2 * _TASK_GZIP_BYTES
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class RawLogs(IntervalPartitionedStore):
    """Landed log lines, exactly as they arrived, in gzip text files."""

    file_format = "text"
    schema = "raw_record string"
    options = _FAST_GZIP_OPTIONS | {"lineSep": "\n"}
    rows_per_file = 1_000_000

    def land(self, lines: DataFrame) -> list[datetime]:
        """Overwrite the intervals present in `lines` and return their start times.

        Files are split by uncompressed size, since each must be decompressed by a single task.
        """
        lines = lines.select("run_start", "raw_record")
        has_bom = F.col("raw_record").startswith(_BYTE_ORDER_MARK)
        # Apply a minimum line size so that files of short lines also respect `rows_per_file`.
        min_line_bytes = math.ceil(_TASK_TEXT_BYTES / self.rows_per_file)
        line_bytes = F.greatest(F.octet_length("raw_record"), F.lit(min_line_bytes))
        non_bom_bytes = F.sum(F.when(~has_bom, line_bytes).otherwise(0))
        by_interval = lines.groupBy(F.unix_seconds("run_start"))
        interval_stats = sorted(
            by_interval.agg(non_bom_bytes, F.count_if(has_bom)).collect()
        )
        sizes = {
            from_epoch(seconds): num_bytes for seconds, num_bytes, _ in interval_stats
        }
        self._replace_in_shares(lines.filter(~has_bom), sizes, _TASK_TEXT_BYTES)
        if any(bom_count for _, _, bom_count in interval_stats):
            self._append_marked(lines.filter(has_bom))
        return list(sizes)

    def read_for_parsing(self, run_starts: RunStarts | None = None) -> DataFrame:
        """Like `read`, but keep partition sizes bounded as the input grows.

        Gzip is not splittable, so a single task decompresses each file. If a file is large, in
        absolute terms or relative to the input size per core, its lines are repartitioned to
        parallelize the expensive parsing. Small inputs are left for the parser to repartition.
        """
        lines = self.read(run_starts)
        if leaves_cores_idle(lines):
            return lines
        return read_in_small_partitions(
            self.spark,
            lambda session: RawLogs(session, self.path)._spread(run_starts),
            _TASK_GZIP_BYTES,
        )

    def _spread(self, run_starts: RunStarts | None) -> DataFrame:
        """Read the intervals, repartitioning only the lines that come from large files."""
        lines = self.read(run_starts)
        parallelism = self.spark.sparkContext.defaultParallelism
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing = reader.load(self._roots(run_starts)).select(
            parse_run_start_from_path("path"), "length"
        )
        if run_starts is not None:
            listing = listing.filter(clock.within_intervals("run_start", run_starts))
        total_bytes, max_file_bytes = (
            listing.agg(F.sum("length"), F.max("length")).fillna(0).first()
        )
        threshold_bytes = min(
            _LARGE_FILE_SKEW_FACTOR * total_bytes / parallelism, _LARGE_FILE_BYTES
        )
        if max_file_bytes <= threshold_bytes:
            return lines
        is_large_file = F.col("_metadata.file_size") > int(threshold_bytes)
        large_file_lines = lines.filter(is_large_file).withColumn(
            "line_no", F.monotonically_increasing_id()
        )
        num_partitions = max(parallelism, math.ceil(total_bytes / _TASK_GZIP_BYTES))
        return lines.filter(~is_large_file).union(
            large_file_lines.repartition(num_partitions, "line_no").drop("line_no")
        )

    def arrivals(self) -> DataFrame:
        """Stream the `run_start` of every existing and new file, without opening the files."""
        files.make_folder(self.spark, self.path)
        reader = self.spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
        listing = reader.load(
            self.path,
            recursiveFileLookup=True,
            ignoreMissingFiles=True,
            **files.STREAM_OPTIONS,
        )
        return listing.select(parse_run_start_from_path("path"))

    def _append_marked(self, lines: DataFrame) -> None:
        """Append lines that start with a byte order mark (BOM), preserving the BOM.

        Readers strip a BOM at the start of a file, so these lines are written to separate small
        files, each prefixed with an extra BOM.
        """
        file_no = F.floor(F.monotonically_increasing_id() / _MARKED_LINES_PER_FILE)
        text = F.concat(F.lit(_BYTE_ORDER_MARK), F.listagg("raw_record", "\n"))
        chunks = lines.withColumn("file_no", file_no).groupBy("run_start", "file_no")
        self._write(
            chunks.agg(text.alias("text")).drop("file_no"),
            "append",
            maxRecordsPerFile=1,
        )


class Quarantine(IntervalPartitionedStore):
    """Rejected lines and their rejection reasons, stored as gzipped JSON Lines."""

    file_format = "json"
    schema = (
        "raw_record string, invalid_reasons array<string>, run_start_utc string, "
        "quarantine_ts timestamp"
    )
    options = _FAST_GZIP_OPTIONS | {"timeZone": "UTC"}

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.select(
            "run_start",
            "raw_record",
            "invalid_reasons",
            clock.format_run_start("run_start").alias("run_start_utc"),
            F.current_timestamp().alias("quarantine_ts"),
        )


class FlaggedEvents(IntervalPartitionedStore):
    """Valid lines that the streaming load excluded because a dimension lookup found no match."""

    file_format = "parquet"
    schema = (
        "event_id string, subscriber_id string, cell_tower_id string, event_ts timestamp, "
        "missing_dimensions array<string>, raw_record string"
    )


class ConflictingLines(IntervalPartitionedStore):
    """Valid lines that a repair excluded because another line or fact has the same event id."""

    file_format = "parquet"
    schema = "event_id string, raw_record string"
