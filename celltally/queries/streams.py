"""Run each streaming query over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.frames import intervals_of
from celltally.operators.verdicts import LOADED
from celltally.plans.load import LoadJob
from celltally.schemas import ALERT_RULES, FACTS, LOG_LINES, TOWERS
from celltally.sources.scratch import new_scratch_path
from celltally.sources.tables import read_table, stream_table
from celltally.sources.warehouse import Warehouse
from celltally.streaming import figures
from celltally.streaming.dedupe import DeduplicatedEvents
from celltally.streaming.ingest import ingest


def stream_usage_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the log stream and return the final facts for intervals that received data."""
    warehouse = Warehouse.scratch(spark, folder)
    ingest(stream_table(spark, folder, LOG_LINES), warehouse).awaitTermination()
    return warehouse.facts.read_loaded().drop("load_ts")


def stream_event_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate valid events by ID, regardless of how often or how late they are redelivered."""
    events = DeduplicatedEvents(spark, new_scratch_path(spark, "unique-events"))
    events.start(stream_table(spark, folder, LOG_LINES)).awaitTermination()
    return events.read()


def stream_interval_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected and late lines per interval, flagging quarantine rates of 5% or more."""
    table = figures.IntervalQuality(spark, new_scratch_path(spark, "interval-quality"))
    table.start(stream_table(spark, folder, LOG_LINES)).awaitTermination()
    return table.read()


def stream_ten_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate event counts and volumes per ten-minute window and usage type."""
    table = figures.TenMinuteCounts(spark, new_scratch_path(spark, "ten-minute-counts"))
    table.start(stream_table(spark, folder, FACTS)).awaitTermination()
    return table.read()


def stream_region_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly KPIs per region with exact distinct counts."""
    table = figures.RegionMetrics(spark, new_scratch_path(spark, "region-figures"))
    towers_df = read_table(spark, folder, TOWERS)
    table.start(stream_table(spark, folder, FACTS), towers_df).awaitTermination()
    return table.read()


def stream_kpi_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert each time a ten-minute metric crosses a rule's threshold."""
    monitor = figures.TrafficAlerts(spark, new_scratch_path(spark, "traffic-alerts"))
    rules_df = read_table(spark, folder, ALERT_RULES)
    monitor.start(stream_table(spark, folder, FACTS), rules_df).awaitTermination()
    return monitor.alerts.read()


def stream_warehouse_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Keep hourly traffic in sync with a warehouse across a load and reload of its intervals."""
    warehouse = Warehouse.scratch(spark, folder)
    lines_df = read_table(spark, folder, LOG_LINES)
    traffic = figures.HourlyTraffic(spark, new_scratch_path(spark, "hourly-traffic"))
    traffic.follow(warehouse).awaitTermination()
    report_df = LoadJob(warehouse, lines=lines_df).run(intervals_of(lines_df))
    traffic.follow(warehouse).awaitTermination()
    LoadJob(warehouse, lines=lines_df).run(
        intervals_of(report_df.filter(F.col("status") == LOADED))
    )
    traffic.follow(warehouse).awaitTermination()
    return traffic.read()
