"""Streaming ingestion. Unresolved lines are flagged instead of blocking their interval.

An interval's lines may arrive over many micro-batches. Each affected interval is rebuilt from all
of its lines, so the result is independent of arrival order and restarts.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from celltally.functions.frames import cached, intervals_of
from celltally.functions.sizes import scale_shuffle_partitions
from celltally.intervals import from_epoch
from celltally.operators import keys, validation
from celltally.session import run_concurrently
from celltally.sources.warehouse import Warehouse
from celltally.streaming.journal import JOURNAL_SETTINGS, Journal
from celltally.streaming.runner import start


def ingest_raw_logs(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Keep the fact, quarantine and flagged event tables in sync with the raw directories.

    A new file only signals which interval to reload. Adding files to an interval therefore appends
    to it, while landing the interval again replaces its earlier lines.
    """

    def reload_intervals(arrivals: DataFrame, batch_id: int) -> None:
        run_starts = intervals_of(arrivals)
        _rebuild_intervals(
            warehouse, run_starts, warehouse.raw.read_for_parsing(run_starts)
        )

    stream_dir = f"{warehouse.root}/streams/ingest-landed"
    return start(warehouse.raw.arrivals(), stream_dir, reload_intervals, every)


def ingest(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest any stream with `run_start` and `raw_record` columns, journaling each batch."""
    stream_dir = f"{warehouse.root}/streams/ingest"
    journal = Journal(warehouse.spark, f"{stream_dir}/journal")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        _rebuild_intervals(warehouse, *journal.add(batch_df, batch_id))

    lines = lines.select("run_start", "raw_record")
    return start(lines, stream_dir, ingest_batch, every, JOURNAL_SETTINGS)


def _rebuild_intervals(
    warehouse: Warehouse, run_starts: list[datetime], lines: DataFrame
) -> None:
    """Overwrite the intervals in all three tables, parsing and counting their lines only once."""
    with cached(
        keys.resolve_keys(validation.check_lines(lines), warehouse.star())
    ) as resolved_df:
        is_valid = F.col("is_valid")
        outputs = {
            warehouse.facts: (keys.one_fact_per_id, is_valid & ~keys.has_missing_key()),
            warehouse.quarantine: (validation.rejected_lines, ~is_valid),
            warehouse.flagged: (keys.unresolved_events, keys.is_unresolved()),
        }
        count_exprs = (F.count_if(condition) for _, condition in outputs.values())
        counts = (
            resolved_df.groupBy(F.unix_seconds("run_start")).agg(*count_exprs).collect()
        )
        writes = []
        for column_index, (table, (transform, _)) in enumerate(
            outputs.items(), start=1
        ):
            row_counts = dict.fromkeys(run_starts, 0)
            row_counts.update((from_epoch(row[0]), row[column_index]) for row in counts)
            output_df = scale_shuffle_partitions(
                transform(resolved_df), sum(row_counts.values())
            )
            writes.append(partial(table.replace_counted, output_df, row_counts))
        run_concurrently(warehouse.spark, writes)
