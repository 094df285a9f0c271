"""The pipeline scheduled every ten minutes: load, apply the quality gate, record passing runs."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally import schemas
from celltally.functions import clock
from celltally.functions.frames import cached, counts_per_interval
from celltally.functions.sizes import read_in_small_partitions
from celltally.intervals import Instant, validate_run_starts
from celltally.operators import keys, verdicts
from celltally.operators.dimensions import upsert
from celltally.plans.load import load_intervals, screen_lines
from celltally.session import run_concurrently
from celltally.sources.logs import Quarantine, RawLogs
from celltally.sources.scratch import checkpointed
from celltally.sources.warehouse import Warehouse


class QualityGateError(RuntimeError):
    """Raised when intervals fail data-quality checks. `checks` holds all results, passed or not."""

    def __init__(self, failures: list[str], checks: DataFrame):
        super().__init__(f"{len(failures)} failed checks: {'; '.join(failures)}")
        self.checks = checks


def record_runs(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Upsert the counts of `runs` into the metrics table and return it with each `change_kind`.

    Only the days containing those runs are rewritten. The result's lineage includes `runs`, so the
    caller should checkpoint it first.
    """
    table = warehouse.table(schemas.RUN_METRICS)
    existing = table.read()
    changes = runs.withColumn("load_ts", F.current_timestamp()).select(
        *existing.columns
    )
    table.merge(changes, ["run_start"])
    change_kinds = upsert(existing, changes, ["run_start"]).select(
        "run_start", "change_kind"
    )
    return table.read().join(change_kinds, "run_start")


def record_passing_runs(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Record metrics for the intervals in `lines` that would load and pass the quality gate.

    This backfills lost or stale metrics from the logs without rerunning loads or modifying facts.
    """
    with cached(screen_lines(lines, warehouse.star())) as resolved:
        tasks = [partial(counts_per_interval, resolved), warehouse.facts.ensure_indexed]
        line_counts, _ = run_concurrently(warehouse.spark, tasks)
        intervals = list(line_counts)
        existing_facts = warehouse.facts.read_rivals(
            keys.candidate_event_ids(resolved), intervals
        )
        load_results = verdicts.load_verdicts(
            resolved, existing_facts, intervals, sum(line_counts.values())
        )
        gate_metrics = verdicts.expected_gate_figures(load_results)
        return record_runs(
            warehouse, checkpointed(gate_metrics.filter(verdicts.passes_gate()))
        )


def recount_lines(
    warehouse: Warehouse, run_starts: list[datetime] | None = None
) -> DataFrame:
    """Compute `written_line_counts` for the given intervals (default: all) in small partitions."""

    def recount(spark: SparkSession) -> DataFrame:
        raw = RawLogs(spark, warehouse.raw.path)
        quarantine = Quarantine(spark, warehouse.quarantine.path)
        return verdicts.written_line_counts(
            raw.read(run_starts), quarantine.read(run_starts)
        )

    return read_in_small_partitions(warehouse.spark, recount)


def _recount_stored_rows(warehouse: Warehouse, run_starts: list[datetime]) -> DataFrame:
    """Recount rows from storage so that the gate doesn't rely on counts reported by the load."""
    line_counts = recount_lines(warehouse, run_starts)
    return verdicts.gate_figures(
        line_counts, warehouse.facts.read(run_starts), run_starts
    )


def enforce_gate(warehouse: Warehouse, run_starts: Iterable[Instant]) -> DataFrame:
    """Run quality checks on the stored intervals. Returns the results, or raises if any failed."""
    gate_metrics = _recount_stored_rows(warehouse, validate_run_starts(run_starts))
    checks = checkpointed(verdicts.gate_checks(gate_metrics))
    message = F.format_string(
        "%s %s=%s", clock.format_run_start("run_start"), "check_name", "observed"
    )
    failures = checks.filter("NOT passed").select(message.alias("text")).orderBy("text")
    if failure_messages := [row.text for row in failures.collect()]:
        raise QualityGateError(failure_messages, checks)
    return checks


def load_and_gate(warehouse: Warehouse, run_starts: Iterable[Instant]) -> DataFrame:
    """Run the scheduled intervals end to end and return the `outcome` of each.

    Only intervals whose raw files have arrived are loaded. A failed gate doesn't roll back the
    load; it only excludes the run from the metrics table. Retrying any interval is safe.
    """
    intervals = validate_run_starts(run_starts)
    report = load_intervals(warehouse, warehouse.raw.intervals(among=intervals))
    outcomes = checkpointed(
        verdicts.run_outcomes(report, _recount_stored_rows(warehouse, intervals))
    )
    record_runs(warehouse, outcomes.filter(F.col("outcome") == verdicts.PASSED))
    return outcomes
