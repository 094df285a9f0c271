"""Queries for network traffic, regional performance and tower usage."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.operators import network, runs, search, traffic, usage
from celltally.plans import reports
from celltally.queries import presets
from celltally.selection import UNFILTERED, Selection
from celltally.sources.outputs import export_csv, publish_sections
from celltally.sources.scratch import new_scratch_path
from celltally.sources.star import Star


def _towers(
    spark: SparkSession, folder: str, selection: Selection = UNFILTERED
) -> DataFrame:
    return usage.tower_usage(Star.from_folder(spark, folder), selection)


def _load_hourly_usage(
    spark: SparkSession, folder: str, selection: Selection = UNFILTERED
) -> DataFrame:
    return usage.hourly_usage(Star.from_folder(spark, folder), selection)


def network_dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write all 13 dashboard cards for the core network and return the headline row."""
    cards = reports.network_dashboard(
        Star.from_folder(spark, folder), presets.CORE_NETWORK
    )
    return publish_sections(cards, new_scratch_path(spark, "network-dashboard"))[
        "headline"
    ]


def network_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full network report for the focus customers and return the headline row."""
    selection = replace(presets.FOCUS_CUSTOMERS, region=presets.WIDER_REGIONS)
    sections = reports.network_report(Star.from_folder(spark, folder), selection)
    return publish_sections(sections, new_scratch_path(spark, "network-report"))[
        "headline"
    ]


def network_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Return total events, volumes, active towers and subscribers with traffic over all facts."""
    return network.network_kpis(
        usage.usage_with_distinct_counts(Star.from_folder(spark, folder), UNFILTERED)
    )


def executive_summary_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the network and customer KPIs as a single CSV row and read it back."""
    summary_df = reports.executive_summary(Star.from_folder(spark, folder))
    return export_csv(summary_df, new_scratch_path(spark, "summary")).drop(
        "selection", "exported_at"
    )


def hourly_traffic_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per hour and usage type."""
    return traffic.traffic_by_type(_load_hourly_usage(spark, folder))


def daily_traffic_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily events for the core services and regions, zero-filling missing usage types."""
    selection = Selection(event_type=presets.CORE_SERVICES, region=presets.CORE_REGIONS)
    return traffic.dense_trend(_load_hourly_usage(spark, folder, selection), "day")


def service_mix_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each usage type's event count and share of all events."""
    star = Star.from_folder(spark, folder)
    return traffic.service_mix(usage.usage_by(star, UNFILTERED, "event_type"))


def traffic_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full weekday-by-hour matrix, normalized by the maximum event count."""
    return traffic.heatmap(_load_hourly_usage(spark, folder))


def regional_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate events, data, voice, messages and active towers per region."""
    return network.regional_performance(_towers(spark, folder))


def regions_by_data_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Rank regions by data volume on consumer plans during the reporting period."""
    selection = replace(presets.REPORTING_PERIOD, plan=("prepaid", "postpaid"))
    return network.regions_by_data(_towers(spark, folder, selection))


def tower_coverage_map(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tower's coordinates and traffic, normalized for plotting on a map."""
    return network.coverage_map(_towers(spark, folder))


def top_towers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten towers by event count, with their usage volumes."""
    return network.top_towers(_towers(spark, folder))


def tower_performance_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tower's volumes, distinct subscriber count, and first and last event times."""
    return network.tower_detail(_towers(spark, folder))


def tower_region_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot tower event counts into one column per region."""
    return network.region_pivot(_towers(spark, folder))


def tower_table_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export all towers as CSV, sorted by descending event count, and read the file back."""
    return export_csv(
        network.tower_table(_towers(spark, folder)), new_scratch_path(spark, "towers")
    )


def tower_table_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first page of towers matching "TH", sorted by descending data volume."""
    towers_df = network.tower_table(_towers(spark, folder))
    return search.search_tower_table(towers_df, "TH", "data_mb", descending=True)


def quarantine_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the recorded row counts and quarantine rate per interval in the reporting period."""
    run_metrics_df = Star.from_folder(spark, folder).run_metrics
    trend_df = runs.quarantine_trend(run_metrics_df, presets.REPORTING_PERIOD)
    count_columns = ("raw_rows", "fact_rows", "quarantine_rows")
    return trend_df.withColumns(
        {name: F.col(name).cast("int") for name in count_columns}
    )
