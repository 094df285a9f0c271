"""Commands that monitor log quality, loads and network traffic."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from celltally import intervals, schemas
from celltally.cli.common import (
    add_command,
    add_trigger_argument,
    open_warehouse,
    read_rules,
)
from celltally.plans.audit import audit_intervals
from celltally.selection import validate_choice
from celltally.sources import files
from celltally.sources.outputs import publish_sections
from celltally.sources.tables import read_table, stream_table, table_path
from celltally.sources.warehouse import Warehouse
from celltally.streaming import figures
from celltally.streaming.dedupe import DeduplicatedEvents

# Table name -> (table class, streaming source table, static lookup tables).
_STREAMING_TABLES = {
    "ten-minute-counts": (figures.TenMinuteCounts, schemas.FACTS, ()),
    "region-figures": (figures.RegionMetrics, schemas.FACTS, (schemas.TOWERS,)),
    "traffic-alerts": (figures.TrafficAlerts, schemas.FACTS, (schemas.ALERT_RULES,)),
    "interval-quality": (figures.IntervalQuality, schemas.LOG_LINES, ()),
    "unique-events": (DeduplicatedEvents, schemas.LOG_LINES, ()),
}
_WAREHOUSE_METRIC_TABLES = {
    "hourly-traffic": figures.HourlyTraffic,
    "ten-minute-counts": figures.TenMinuteCounts,
    "region-figures": figures.RegionMetrics,
    "traffic-alerts": figures.TrafficAlerts,
}


def audit(spark: SparkSession, args: Namespace) -> None:
    """Report missing, rejected, late, unknown or inconsistent data in a range of intervals."""
    run_starts = intervals.between(args.start, args.end)
    publish_sections(
        audit_intervals(open_warehouse(spark, args), run_starts), args.output
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Update metrics, alerts or deduplicated events as a warehouse is loaded or files arrive."""
    warehouse = Warehouse(spark, args.source)
    query = (
        _start_warehouse_stream(warehouse, args)
        if warehouse.exists()
        else _start_file_stream(spark, args)
    )
    query.awaitTermination()


def _start_warehouse_stream(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    validate_choice("table for a warehouse", args.name, _WAREHOUSE_METRIC_TABLES)
    table = _WAREHOUSE_METRIC_TABLES[args.name](warehouse.spark, args.output)
    if not isinstance(table, figures.TrafficAlerts):
        return table.follow(warehouse, args.every)
    if not args.rules:
        raise ValueError("alerts on a warehouse need --rules")
    return table.follow(warehouse, read_rules(warehouse.spark, args), args.every)


def _start_file_stream(spark: SparkSession, args: Namespace) -> StreamingQuery:
    validate_choice("table for a folder of files", args.name, _STREAMING_TABLES)
    table_class, source_table, lookup_tables = _STREAMING_TABLES[args.name]
    if not files.exists(spark, table_path(args.source, source_table)):
        raise ValueError(
            f"{args.source} is no warehouse and has no {source_table}.parquet"
        )
    inputs = [stream_table(spark, args.source, source_table)]
    for name in lookup_tables:
        if name == schemas.ALERT_RULES and args.rules:
            inputs.append(read_rules(spark, args))
        else:
            inputs.append(read_table(spark, args.source, name))
    return table_class(spark, args.output).start(*inputs, every=args.every)


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, "audit", audit)
    parser.add_argument("start", help="the first interval, like 2024-03-01T00:00:00Z")
    parser.add_argument("end", help="where the range ends")
    parser.add_argument("output", help="the folder for the findings")

    parser = add_command(subparsers, "watch", watch, warehouse=False)
    parser.add_argument("name", choices=_STREAMING_TABLES | _WAREHOUSE_METRIC_TABLES)
    parser.add_argument(
        "source", help="a warehouse, or a folder of <name>.parquet tables"
    )
    parser.add_argument(
        "output", help="the folder for the table and the stream's progress"
    )
    parser.add_argument("--rules", help="a Parquet file or folder of alert rules")
    add_trigger_argument(parser)
