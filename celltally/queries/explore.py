"""Queries for filter states, search, cross analysis, drill-downs, comparisons and alerts."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from celltally.functions.measures import TYPE_COUNT_COLUMNS
from celltally.operators import (
    alerts,
    bookmarks,
    compare,
    cross,
    filters,
    search,
    usage,
)
from celltally.operators.cross import CrossAnalysisSpec
from celltally.plans import reports
from celltally.queries import presets
from celltally.schemas import ALERT_RULES, SAVED_SELECTIONS
from celltally.selection import Selection
from celltally.sources.outputs import to_json_documents, publish_sections
from celltally.sources.scratch import new_scratch_path
from celltally.sources.star import Star
from celltally.sources.tables import read_table


def analytics_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write all sections refreshed by a selection change, compared against a pinned week.

    Return each section's rows as JSON.
    """
    star = Star.from_folder(spark, folder)
    sections = reports.full_refresh(star, presets.CURRENT_WEEK, presets.PINNED_WEEK)
    return to_json_documents(
        publish_sections(sections, new_scratch_path(spark, "full-refresh"))
    )


def filter_value_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return each filter value's state and event count, applying the other fields' filters."""
    return filters.value_states(Star.from_folder(spark, folder), presets.FOCUS_ON_CORE)


def selection_bar_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return the region, plan and city filter bars, normalized to each field's maximum."""
    selection = presets.FOCUS_ON_CORE.only("region", "plan")
    return filters.selection_bars(Star.from_folder(spark, folder), selection)


def tower_value_search(spark: SparkSession, folder: str) -> DataFrame:
    """Search tower IDs by pattern and return the top matches by focus plan event count."""
    selection = replace(
        presets.FOCUS_CUSTOMERS.only("plan"), tower=("TWR-0118", "TWR-0150")
    )
    return search.search_values(
        Star.from_folder(spark, folder), "tower", "twr-_1", selection
    )


def subscriber_value_search(spark: SparkSession, folder: str) -> DataFrame:
    """Search subscriber IDs by substring and return the top matches by core service event count."""
    selection = replace(
        presets.CORE_NETWORK, region=presets.WIDER_REGIONS, subscriber="SUB-004217"
    )
    return search.search_values(
        Star.from_folder(spark, folder), "subscriber", "1", selection
    )


def smart_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 12 matches across all six fields for each of four search terms."""
    return search.smart_search(
        Star.from_folder(spark, folder), ["OR", "st", "118", "sub"]
    )


def cross_region_by_type_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return event counts for the top regions, split by event type."""
    spec = CrossAnalysisSpec("region", "event_type", "events")
    return cross.cross_analysis(Star.from_folder(spark, folder), spec)


def cross_plan_by_city_data_mb(spark: SparkSession, folder: str) -> DataFrame:
    """Return data usage for the top plans, split by city."""
    spec = CrossAnalysisSpec("plan", "city", "data_mb")
    return cross.cross_analysis(Star.from_folder(spark, folder), spec)


def cross_city_sms_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 cities by SMS message count."""
    spec = CrossAnalysisSpec("city", measure="sms_messages")
    return cross.cross_analysis(Star.from_folder(spark, folder), spec)


def cross_type_by_region_voice_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reporting period's voice minutes per event type, split by region."""
    spec = CrossAnalysisSpec("event_type", "region", "voice_minutes")
    return cross.cross_analysis(
        Star.from_folder(spark, folder), spec, presets.REPORTING_PERIOD
    )


def cross_tower_by_plan_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 towers by distinct subscriber count, split by plan."""
    spec = CrossAnalysisSpec("tower", "plan", "subscribers")
    return cross.cross_analysis(Star.from_folder(spark, folder), spec)


def cross_subscriber_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 subscribers by event count, pivoted by event type."""
    spec = CrossAnalysisSpec("subscriber", "event_type", "events")
    analysis_df = cross.cross_analysis(Star.from_folder(spark, folder), spec)
    return cross.pivot_series(analysis_df, TYPE_COUNT_COLUMNS)


def cross_all_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cross analysis for all 155 combinations of dimension, split and measure."""
    return cross.compute_all_cross_analyses(Star.from_folder(spark, folder))


def cross_analysis_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export consumer plan data usage by city and region to CSV and read the file back."""
    selection = replace(presets.REPORTING_PERIOD, plan=("prepaid", "postpaid"))
    spec = CrossAnalysisSpec("city", "region", "data_mb")
    path = new_scratch_path(spark, "cross-analysis")
    return reports.export_cross_analysis(
        Star.from_folder(spark, folder), spec, selection, path
    )


def drill_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Drill down from regions to the top region's towers, ranked by event count."""
    return cross.drill(Star.from_folder(spark, folder), "geography", "events")


def drill_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Drill down from plan to city to subscriber, ranked by data usage."""
    return cross.drill(Star.from_folder(spark, folder), "customer", "data_mb")


def drill_service(spark: SparkSession, folder: str) -> DataFrame:
    """Drill down from event type to region to tower, ranked by distinct subscriber count."""
    return cross.drill(Star.from_folder(spark, folder), "service", "subscribers")


def compare_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compare six KPIs between the pinned week and the current week."""
    star = Star.from_folder(spark, folder)
    return compare.compare_metrics(
        compare.headline_figures(star, presets.PINNED_WEEK),
        compare.headline_figures(star, presets.CURRENT_WEEK),
    )


def compare_traffic_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the North region's hourly totals with the South and East traffic trend."""
    star = Star.from_folder(spark, folder)
    pinned = Selection("2024-02-05", "2024-02-18", region="North")
    current = Selection("2024-02-12", "2024-02-25", region=("South", "East"))
    return compare.compare_trend(
        usage.hourly_usage(star, pinned), usage.hourly_usage(star, current)
    )


def kpi_alert_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each alert rule against hourly metrics and flag the hours when it fires."""
    metrics_df = alerts.hourly_metrics(Star.from_folder(spark, folder))
    return alerts.flag_fired_rules(
        metrics_df, read_table(spark, folder, ALERT_RULES), "hour_utc"
    )


def saved_selection_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the network KPIs for each saved selection."""
    selections_df = read_table(spark, folder, SAVED_SELECTIONS)
    return bookmarks.SavedSelections(
        Star.from_folder(spark, folder), selections_df
    ).network_kpis()


def selection_kpi_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each alert rule against the KPIs of each saved selection."""
    selections_df = read_table(spark, folder, SAVED_SELECTIONS)
    saved_selections = bookmarks.SavedSelections(
        Star.from_folder(spark, folder), selections_df
    )
    rules_df = read_table(spark, folder, ALERT_RULES)
    checks_df = alerts.evaluate_rules(
        saved_selections.headline_figures(), rules_df, "selection_id"
    )
    return checks_df.select("selection_id", "rule_id", "observed", "triggered")
