"""Deduplicate and load intervals that were blocked by duplicate event ids."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions import clock
from celltally.functions.frames import counts_per_interval, intervals_of, sum_by_keys
from celltally.intervals import Instant, validate_run_starts
from celltally.operators import keys, validation
from celltally.sources.scratch import staged
from celltally.sources.warehouse import Warehouse


def repair_duplicates(
    warehouse: Warehouse, run_starts: Iterable[Instant], lines: DataFrame | None = None
) -> DataFrame:
    """Load the intervals deduplicated by event id, writing valid duplicates to `set_aside`.

    An id already stored in another interval stays there. Any other id is assigned to the earliest
    interval that contains it. Lines are read from the raw folders unless `lines` is provided.
    Returns row counts per interval; intervals without valid lines are left unchanged. Duplicates
    are written before any facts are replaced, and the job is safe to rerun.
    """
    intervals = validate_run_starts(run_starts)
    checked = validation.check_lines(warehouse.lines_of(intervals, lines)).filter(
        "is_valid"
    )
    valid = keys.resolve_keys(checked, warehouse.star())
    # Materialize the generated ids so that they stay stable and distinguish identical lines.
    valid = staged(
        valid.withColumn("line_no", F.monotonically_increasing_id()), "repaired-lines"
    )
    misses_by_interval = counts_per_interval(valid, keys.has_missing_key())
    if unresolved := [
        start.isoformat() for start, misses in misses_by_interval.items() if misses
    ]:
        raise ValueError(f"merge the dimension feeds first for {', '.join(unresolved)}")

    existing_facts = warehouse.facts.read_rivals(
        keys.candidate_event_ids(valid), misses_by_interval
    )
    retained_lines = staged(keys.winning_lines(valid, existing_facts), "winning-lines")
    deduplicated, duplicates = (
        valid.join(retained_lines, "line_no", how) for how in ("left_semi", "left_anti")
    )
    rows_by_metric = {
        "valid_rows": valid,
        "set_aside_rows": duplicates,
        "deleted_fact_rows": existing_facts.filter(
            clock.within_intervals("event_ts", misses_by_interval)
        ),
        "inserted_fact_rows": deduplicated,
    }
    indicators = (
        df.select("run_start", F.lit(1).alias(name))
        for name, df in rows_by_metric.items()
    )
    report = staged(sum_by_keys(["run_start"], *indicators), "repair-report")

    repaired_intervals = intervals_of(report)
    warehouse.set_aside.replace(
        duplicates.select("run_start", "event_id", "raw_record"), repaired_intervals
    )
    warehouse.facts.replace(keys.as_facts(deduplicated), repaired_intervals)
    return report
