"""Commands that load and maintain a warehouse."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally import intervals, schemas
from celltally.cli.common import (
    add_command,
    add_date_range_arguments,
    add_trigger_argument,
    open_warehouse,
    print_rows,
)
from celltally.functions import clock
from celltally.operators.verdicts import LOADED, PASSED
from celltally.plans import landing, load, maintenance, repair, schedule
from celltally.plans.summaries import DailySummaries
from celltally.selection import Selection
from celltally.sources.logs import RawLogs
from celltally.streaming.ingest import ingest_raw_logs

_RUN_START_HELP = "an interval's start in UTC, like 2024-03-01T09:20:00Z"


def _report_status(df: DataFrame, status_col: str, success_value: str) -> int:
    """Print one row per interval; return 1 if any status differs from `success_value`, else 0."""
    print_rows(df.orderBy("run_start"))
    return 0 if df.filter(F.col(status_col) != success_value).isEmpty() else 1


def _read_feeds(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    paths = {name: getattr(args, name) for name in maintenance.FEED_TO_DIMENSION}
    return {
        name: spark.read.schema(schemas.SCHEMAS[name]).parquet(path)
        for name, path in paths.items()
        if path
    }


def init(spark: SparkSession, args: Namespace) -> None:
    """Create or migrate the warehouse's tables."""
    warehouse = open_warehouse(spark, args)
    maintenance.migrate(warehouse)
    if args.absorb:
        maintenance.copy_base_tables(warehouse)
    if args.seed:
        for name in maintenance.SEEDS:
            maintenance.seed_dimension(warehouse, name)


def land(spark: SparkSession, args: Namespace) -> None:
    """Land log files, plain or gzip, as the raw lines of one interval."""
    run_start = clock.timestamp_literal(
        intervals.parse_aligned_utc(args.run_start)
    ).alias("run_start")
    text_df = spark.read.text(args.files, lineSep="\n")
    lines = text_df.select(run_start, F.col("value").alias("raw_record"))
    open_warehouse(spark, args).raw.land(lines)


def resplit(spark: SparkSession, args: Namespace) -> None:
    """Copy the raw lines to a new location, splitting hourly files into interval partitions."""
    lines = open_warehouse(spark, args).raw.read_for_parsing()
    counts = landing.resplit_hourly_files(lines, RawLogs(spark, args.target))
    print_rows(counts.orderBy("run_start"))


def load_intervals(spark: SparkSession, args: Namespace) -> int:
    """Validate the given intervals, quarantine their invalid lines and overwrite their facts."""
    job = load.LoadJob(open_warehouse(spark, args), args.job_id)
    return _report_status(job.run(args.run_starts), "status", LOADED)


def resume(spark: SparkSession, args: Namespace) -> int:
    """Resume an interrupted load job."""
    job = load.LoadJob(open_warehouse(spark, args), args.job_id)
    return _report_status(job.rerun() if args.rerun else job.resume(), "status", LOADED)


def backfill(spark: SparkSession, args: Namespace) -> int:
    """Load all landed data for a range of hours in a single job."""
    report = load.backfill(open_warehouse(spark, args), args.last_hour, args.hours)
    return _report_status(report, "status", LOADED)


def run_schedule(spark: SparkSession, args: Namespace) -> int:
    """Load intervals, apply the quality gate and record the runs that pass."""
    start = intervals.parse_aligned_utc(args.start or intervals.last_completed_start())
    run_starts = intervals.between(start, args.end or start + intervals.INTERVAL)
    outcomes = schedule.load_and_gate(open_warehouse(spark, args), run_starts)
    return _report_status(outcomes, "outcome", PASSED)


def gate(spark: SparkSession, args: Namespace) -> int:
    """Run the quality checks on the stored data for the given intervals."""
    try:
        checks = schedule.enforce_gate(open_warehouse(spark, args), args.run_starts)
    except schedule.QualityGateError as error:
        checks = error.checks
    print_rows(checks.orderBy("run_start", "check_name"))
    return 0 if checks.filter("NOT passed").isEmpty() else 1


def merge_feeds(spark: SparkSession, args: Namespace) -> int:
    """Upsert subscriber and tower feeds into their dimension tables."""
    warehouse = open_warehouse(spark, args)
    feeds = _read_feeds(spark, args)
    if args.retry:
        lines = warehouse.raw.read_for_parsing(intervals.between(*args.retry))
        return _report_status(
            maintenance.retry_blocked(warehouse, lines, feeds), "status", LOADED
        )
    for name, feed in feeds.items():
        maintenance.merge_feed(warehouse, name, feed)
    return 0


def repair_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Load intervals blocked by duplicate event ids, quarantining the duplicate lines."""
    report = repair.repair_duplicates(open_warehouse(spark, args), args.run_starts)
    print_rows(report.orderBy("run_start"))


def reindex(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the event id index, compacting its files and dropping stale entries."""
    facts = open_warehouse(spark, args).facts
    facts.ids.rebuild(facts.read(), args.buckets)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Load raw files as they arrive."""
    ingest_raw_logs(open_warehouse(spark, args), args.every).awaitTermination()


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Recompute the daily subscriber sketches, from which `reach` estimates distinct counts."""
    warehouse = open_warehouse(spark, args)
    date_range = Selection(args.date_from, args.date_to)
    DailySummaries(spark, warehouse.summaries_path).refresh(
        warehouse.star(), date_range
    )


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, "init", init)
    parser.add_argument(
        "--seed", action="store_true", help="also seed the three dimensions"
    )
    parser.add_argument(
        "--absorb", action="store_true", help="copy the tables of --base in"
    )

    parser = add_command(subparsers, "land", land)
    parser.add_argument("run_start", help=_RUN_START_HELP)
    parser.add_argument("files", nargs="+")

    parser = add_command(subparsers, "resplit", resplit)
    parser.add_argument(
        "target", help="the folder that receives the new interval folders"
    )

    parser = add_command(subparsers, "load", load_intervals)
    parser.add_argument(
        "run_starts", nargs="+", metavar="run_start", help=_RUN_START_HELP
    )
    parser.add_argument("--job-id", help="a name under which the job can be resumed")

    parser = add_command(subparsers, "resume", resume)
    parser.add_argument("job_id")
    parser.add_argument(
        "--rerun", action="store_true", help="repeat its finished intervals too"
    )

    parser = add_command(subparsers, "backfill", backfill)
    parser.add_argument(
        "--last-hour", help="the last hour to load; by default the last full one"
    )
    parser.add_argument("--hours", type=int, default=load.BACKFILL_HOURS)

    parser = add_command(subparsers, "schedule", run_schedule)
    parser.add_argument(
        "--start", help="the first interval; by default the last that is over"
    )
    parser.add_argument(
        "--end", help="where the range ends; by default after one interval"
    )

    parser = add_command(subparsers, "gate", gate)
    parser.add_argument(
        "run_starts", nargs="+", metavar="run_start", help=_RUN_START_HELP
    )

    parser = add_command(subparsers, "merge-feeds", merge_feeds)
    parser.add_argument("--subscriber-feed", help="a Parquet file or folder")
    parser.add_argument("--tower-feed", help="a Parquet file or folder")
    parser.add_argument(
        "--retry",
        nargs=2,
        metavar=("START", "END"),
        help="retry this range's blocked intervals",
    )

    parser = add_command(subparsers, "repair", repair_duplicates)
    parser.add_argument(
        "run_starts", nargs="+", metavar="run_start", help=_RUN_START_HELP
    )

    parser = add_command(subparsers, "reindex", reindex)
    parser.add_argument(
        "--buckets", type=int, help="by default at least one for each core"
    )

    add_trigger_argument(add_command(subparsers, "stream", stream))
    add_date_range_arguments(add_command(subparsers, "summarize", summarize))
