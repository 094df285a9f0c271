"""Dashboards and reports.

Each is a mapping from section names to DataFrames, for `outputs.publish_sections`. The selected
facts are aggregated in a single pass, and the sections are derived from that result.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions import clock
from celltally.functions.frames import combine_single_rows
from celltally.operators import (
    compare,
    cross,
    customers,
    filters,
    network,
    runs,
    traffic,
    usage,
)
from celltally.operators.usage import BY_HOUR, BY_SUBSCRIBER, BY_TOWER, Grouping, Rollup
from celltally.selection import CUSTOMER_FIELDS, UNFILTERED, Selection, validate_choice
from celltally.session import run_concurrently
from celltally.sources.outputs import export_csv
from celltally.sources.star import Star

Sections = dict[str, DataFrame]

DEFAULT_CROSS = cross.CrossAnalysisSpec("region", "event_type", "events")


def network_dashboard(star: Star, selection: Selection = UNFILTERED) -> Sections:
    """Build the thirteen network cards, six of them in `headline`.

    Only the date, event type and region filters apply.
    """
    selection = selection.only("event_type", "region")
    rollup = Rollup(star, selection, BY_TOWER, BY_HOUR)
    towers, hours = rollup.towers(), rollup.hours()
    return {
        "headline": combine_single_rows(
            network.network_kpis(rollup.overall()).drop("subscribers_with_traffic"),
            runs.latest_quality(star.run_metrics, selection).select(
                "quarantine_rate_pct"
            ),
        ),
        "hourly_traffic_by_type": traffic.traffic_by_type(hours),
        "service_mix_share": traffic.service_mix(hours),
        "regional_performance": network.regional_performance(towers),
        "tower_coverage_map": network.coverage_map(towers),
        "top_towers": network.top_towers(towers),
        "tower_performance_detail": network.tower_detail(towers),
        "quarantine_rate_trend": runs.quarantine_trend(star.run_metrics, selection),
    }


def customer_dashboard(star: Star, selection: Selection = UNFILTERED) -> Sections:
    """Build the nine customer cards, four of them in `headline`.

    Plan and city filters apply to all cards, and date filters to those that show usage. The event
    type filter doesn't apply to cards that cover a single service.
    """
    base_selection = selection.only("plan", "city")
    subscribers = usage.selected_subscribers(star, base_selection)
    rollup = Rollup(star, base_selection, BY_SUBSCRIBER, BY_HOUR)
    all_users = rollup.users()
    users = rollup.users(types=selection)
    has_date_filter = selection.is_dated
    return {
        "headline": customers.dashboard_kpis(subscribers, all_users, has_date_filter),
        "plan_data_of_data_users": customers.plan_usage_card(
            subscribers, all_users, has_date_filter
        ),
        "subscribers_by_city": customers.count_subscribers_by_city(subscribers),
        "weekday_weekend_usage": traffic.day_type_usage(rollup.days(types=selection)),
        "top_subscribers": customers.top_subscribers(users),
        "subscriber_usage_detail": customers.subscriber_detail(users),
    }


def network_report(
    star: Star, selection: Selection = UNFILTERED, grain: str = "hour"
) -> Sections:
    """Build the network report. All six filter fields apply."""
    validate_choice("grain", grain, clock.GRAIN_SECONDS)
    return _network_sections(
        Rollup(star, selection, BY_TOWER, BY_HOUR, BY_SUBSCRIBER), grain
    )


def _network_sections(rollup: Rollup, grain: str) -> Sections:
    run_metrics = rollup.star.run_metrics
    selection = rollup.selection
    towers, hours = rollup.towers(), rollup.hours()
    tower_table = network.tower_table(towers)
    return {
        "headline": combine_single_rows(
            network.network_kpis(rollup.overall()),
            runs.latest_quality(run_metrics, selection),
        ),
        "traffic_trend": traffic.dense_trend(hours, grain),
        "heatmap": traffic.heatmap(hours),
        "regions": network.regional_performance(towers),
        "service_mix": traffic.service_mix(hours),
        "towers": tower_table,
        "top_towers": tower_table.filter(F.col("rank_no") <= network.TOP_TOWERS),
        "quarantine_trend": runs.quarantine_trend(run_metrics, selection),
    }


def _plan_data_grouping(selection: Selection) -> Grouping:
    return Grouping(
        replace(selection.only(*CUSTOMER_FIELDS), event_type="data"), ["plan_type"]
    )


def plan_data(star: Star, selection: Selection = UNFILTERED) -> DataFrame:
    """Return data usage per plan across all selected subscribers.

    Only the date and customer filters apply.
    """
    subscribers = usage.selected_subscribers(star, selection)
    return customers.plan_usage_all_subscribers(
        subscribers, _plan_data_grouping(selection).totals(star)
    )


def customer_report(star: Star, selection: Selection = UNFILTERED) -> Sections:
    """Build the customer report. Customer base metrics use only the customer filters."""
    extras = _extra_customer_groupings(selection)
    return _customer_sections(
        Rollup(star, selection, BY_SUBSCRIBER, BY_HOUR, extras=extras)
    )


def _extra_customer_groupings(selection: Selection) -> dict[str, Grouping]:
    """Return a separate grouping for per-plan data usage if it must ignore any active filters."""
    has_ignored_fields = selection != selection.only(*CUSTOMER_FIELDS)
    return {"data": _plan_data_grouping(selection)} if has_ignored_fields else {}


def _customer_sections(rollup: Rollup) -> Sections:
    star, selection = rollup.star, rollup.selection
    subscribers = usage.selected_subscribers(star, selection)
    users = rollup.users()
    data_usage = (
        rollup.extra("data")
        if _extra_customer_groupings(selection)
        else rollup.users(usage.DATA_ONLY)
    )
    data_per_plan = customers.plan_usage_all_subscribers(subscribers, data_usage)
    return {
        "headline": combine_single_rows(
            customers.count_subscribers(subscribers), customers.usage_averages(users)
        ),
        "plan_usage": customers.plan_usage(users),
        "plan_data_all_subscribers": data_per_plan,
        "subscribers_by_city": customers.count_subscribers_by_city(subscribers),
        "weekday_weekend": traffic.day_type_grid(rollup.days()),
        "top_subscribers": customers.subscriber_table(users),
    }


def _prefix_section_names(prefix: str, sections: Sections) -> Sections:
    return {f"{prefix}/{name}": df for name, df in sections.items()}


def full_refresh(
    star: Star,
    selection: Selection = UNFILTERED,
    pinned: Selection | None = None,
    choice: cross.CrossAnalysisSpec = DEFAULT_CROSS,
    grain: str = "hour",
) -> Sections:
    """Rebuild both reports, the filter states and the cross analysis after a selection change.

    Report sections have names like `current/network/heatmap`. A `pinned` selection adds its own two
    reports, a `comparison` of headline metrics and a `trend_overlay`. The facts are scanned once
    per selection.
    """
    validate_choice("grain", grain, clock.GRAIN_SECONDS)
    selections = (
        {"current": selection}
        if pinned is None
        else {"pinned": pinned, "current": selection}
    )
    exploration_groupings = {
        "filters": filters.build_filter_cube(selection),
        "cross": choice.grouping(selection),
    }

    def build_reports(role: str, role_selection: Selection) -> tuple[Rollup, Sections]:
        extras = _extra_customer_groupings(role_selection) | (
            exploration_groupings if role == "current" else {}
        )
        rollup = Rollup(
            star, role_selection, BY_TOWER, BY_HOUR, BY_SUBSCRIBER, extras=extras
        )
        network_sections = _prefix_section_names(
            f"{role}/network", _network_sections(rollup, grain)
        )
        return rollup, network_sections | _prefix_section_names(
            f"{role}/customer", _customer_sections(rollup)
        )

    tasks = (
        partial(build_reports, role, role_selection)
        for role, role_selection in selections.items()
    )
    results = run_concurrently(star.towers.sparkSession, tasks)
    sections = {
        name: df for _, role_sections in results for name, df in role_sections.items()
    }
    current_rollup, _ = results[-1]
    sections["filter_states"] = filters.value_states(
        star, selection, current_rollup.extra("filters")
    )
    sections["cross_analysis"] = cross.cross_analysis(
        star, choice, totals=current_rollup.extra("cross")
    )

    if pinned is not None:
        headlines = (
            combine_single_rows(
                *(
                    sections[f"{role}/{report}/headline"]
                    for report in ("network", "customer")
                )
            )
            for role in selections
        )
        sections["comparison"] = compare.compare_metrics(*headlines)
        sections["trend_overlay"] = compare.compare_trend(
            *(rollup.hours() for rollup, _ in results)
        )
    return sections


def export_cross_analysis(
    star: Star, choice: cross.CrossAnalysisSpec, selection: Selection, path: str
) -> DataFrame:
    """Write a cross analysis as CSV and read it back. No file is written if no facts match."""
    table = cross.add_row_numbers(cross.cross_analysis(star, choice, selection))
    return table if table.isEmpty() else export_csv(table, path)


def executive_summary(star: Star, selection: Selection = UNFILTERED) -> DataFrame:
    """Return one row of headline metrics with the selection description and export timestamp."""
    return compare.headline_figures(star, selection).select(
        "total_events",
        "data_gb",
        "voice_minutes",
        "sms_messages",
        "active_towers",
        "active_subscribers",
        "quarantine_rate_pct",
        "raw_rows",
        "fact_rows",
        "latest_interval",
        "total_subscribers",
        "avg_data_mb",
        "avg_voice_minutes",
        F.lit(selection.describe()).alias("selection"),
        F.current_timestamp().alias("exported_at"),
    )
