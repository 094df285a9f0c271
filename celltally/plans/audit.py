"""Audit reports for diagnosing failed intervals."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from celltally.functions import clock
from celltally.functions.frames import intervals_of
from celltally.intervals import Instant, validate_run_starts
from celltally.operators import audits, keys, validation
from celltally.sources.scratch import staged
from celltally.sources.warehouse import Warehouse


def audit_intervals(
    warehouse: Warehouse, run_starts: Iterable[Instant]
) -> dict[str, DataFrame]:
    """Return all audits for the intervals, keyed by name, parsing the raw lines only once."""
    intervals = validate_run_starts(run_starts)
    star = warehouse.star()
    checked = validation.check_lines(warehouse.raw.read_for_parsing(intervals))
    lines = staged(
        keys.resolve_keys(validation.clear_valid_raw_records(checked), star),
        "audited-lines",
    )
    unmatched_runs = audits.reconcile_metrics(
        warehouse.facts.read(intervals), star.run_metrics
    )
    return {
        "missing_intervals": audits.missing_intervals(
            lines, intervals, warehouse.raw.path
        ),
        "reason_counts": audits.reason_counts(lines),
        "late_lines": audits.late_lines(lines),
        "dimension_misses": keys.dimension_miss_counts(lines).filter("blocks_load"),
        "unresolved_events": keys.unresolved_events(lines).drop("raw_record"),
        "contested_ids": keys.contested_ids(lines, star.facts),
        "constraints": audits.constraint_audit(lines, star, intervals_of(lines)),
        "unmatched_runs": unmatched_runs.filter(
            clock.within_intervals("run_start", intervals)
        ),
    }
