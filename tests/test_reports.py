"""Test dashboards, reports and exploratory queries with custom filter selections."""

import json
from dataclasses import replace

import pytest

from celltally import Selection
from celltally.operators import (
    compare,
    cross,
    customers,
    filters,
    network,
    runs,
    search,
)
from celltally.operators import traffic, usage
from celltally.plans import reports
from celltally.queries import explore, explore_sql
from celltally.queries.common_sql import STAR
from celltally.sources.outputs import publish_sections
from tests.support import (
    assert_matches_sql,
    assert_same_frames,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)

BROAD_SELECTION = Selection(
    "2024-02-05",
    "2024-02-25",
    event_type=("voice", "data"),
    region=("North", "South", "East", "West"),
    plan=("prepaid", "business"),
    city=("Velmora", "Tarnwyck", "Élandry"),
    tower=[f"TWR-{number:04d}" for number in (*range(1, 25), 118)],
    subscriber=[f"SUB-{number:06d}" for number in (*range(1, 45), 4217)],
)


def assert_sections(sections, expected):
    assert sections.keys() == {"headline", *expected}
    for name, expected_df in expected.items():
        assert not expected_df.isEmpty(), name
        assert_same_frames(sections[name], expected_df)


def test_network_cards_apply_only_date_type_and_region_filters(odd_star):
    selection = BROAD_SELECTION.only("event_type", "region")
    towers_df = usage.tower_usage(odd_star, selection)
    hourly_df = usage.hourly_usage(odd_star, selection)
    expected_cards = {
        "hourly_traffic_by_type": traffic.traffic_by_type(hourly_df),
        "service_mix_share": traffic.service_mix(hourly_df),
        "regional_performance": network.regional_performance(towers_df),
        "tower_coverage_map": network.coverage_map(towers_df),
        "top_towers": network.top_towers(towers_df),
        "tower_performance_detail": network.tower_detail(towers_df),
        "quarantine_rate_trend": runs.quarantine_trend(
            odd_star.run_metrics, BROAD_SELECTION.only()
        ),
    }
    assert_sections(
        reports.network_dashboard(odd_star, BROAD_SELECTION), expected_cards
    )


def test_customer_cards_apply_card_specific_filters(odd_star):
    selection = replace(BROAD_SELECTION, event_type="sms")
    sms_selection = selection.only("event_type", "plan", "city")
    all_types_selection = selection.only("plan", "city")
    subscribers_df = usage.selected_subscribers(odd_star, sms_selection)
    sms_usage_df = usage.subscriber_usage(odd_star, sms_selection)
    all_usage_df = usage.subscriber_usage(odd_star, all_types_selection)
    expected_cards = {
        "plan_data_of_data_users": customers.plan_usage_card(
            subscribers_df, all_usage_df, dated=True
        ),
        "subscribers_by_city": customers.count_subscribers_by_city(subscribers_df),
        "weekday_weekend_usage": traffic.day_type_usage(
            usage.daily_usage(odd_star, sms_selection)
        ),
        "top_subscribers": customers.top_subscribers(sms_usage_df),
        "subscriber_usage_detail": customers.subscriber_detail(sms_usage_df),
    }
    assert_sections(reports.customer_dashboard(odd_star, selection), expected_cards)


def test_plan_card_counts_all_subscribers_without_date_filter(odd_star):
    card_df = reports.customer_dashboard(odd_star)["plan_data_of_data_users"]
    assert_same_frames(card_df, reports.plan_data(odd_star))
    assert (
        sum(count for (count,) in collect_sorted_rows(card_df, "subscriber_count"))
        == 64
    )


def test_network_report_applies_all_six_filters(odd_star):
    towers_df = usage.tower_usage(odd_star, BROAD_SELECTION)
    hourly_df = usage.hourly_usage(odd_star, BROAD_SELECTION)
    expected_sections = {
        "traffic_trend": traffic.dense_trend(hourly_df, "day"),
        "heatmap": traffic.heatmap(hourly_df),
        "regions": network.regional_performance(towers_df),
        "service_mix": traffic.service_mix(hourly_df),
        "towers": network.tower_table(towers_df),
        "top_towers": network.tower_table(towers_df).orderBy("rank_no").limit(10),
        "quarantine_trend": runs.quarantine_trend(
            odd_star.run_metrics, BROAD_SELECTION.only()
        ),
    }
    assert_sections(
        reports.network_report(odd_star, BROAD_SELECTION, "day"), expected_sections
    )
    with pytest.raises(ValueError, match="grain"):
        reports.network_report(odd_star, BROAD_SELECTION, "week")


@pytest.mark.parametrize(
    "selection", [BROAD_SELECTION, BROAD_SELECTION.only("plan", "subscriber")]
)
def test_customer_report_applies_only_customer_filters_to_subscriber_base(
    odd_star, selection
):
    usage_df = usage.subscriber_usage(odd_star, selection)
    customer_selection = selection.only("plan", "city", "subscriber")
    subscribers_df = usage.selected_subscribers(odd_star, customer_selection)
    expected_sections = {
        "plan_usage": customers.plan_usage(usage_df),
        "plan_data_all_subscribers": reports.plan_data(odd_star, customer_selection),
        "subscribers_by_city": customers.count_subscribers_by_city(subscribers_df),
        "weekday_weekend": traffic.day_type_grid(
            usage.daily_usage(odd_star, selection)
        ),
        "top_subscribers": customers.subscriber_table(usage_df),
    }
    assert_sections(reports.customer_report(odd_star, selection), expected_sections)


def test_refresh_overwrites_cards_even_with_empty_results(odd_star, tmp_path):
    publish_sections(reports.network_dashboard(odd_star), str(tmp_path))
    cards = publish_sections(
        reports.network_dashboard(odd_star, Selection("2030-01-01")), str(tmp_path)
    )
    assert collect_sorted_rows(cards.pop("headline")) == [
        (0, None, None, None, 0, None)
    ]
    assert all(card_df.isEmpty() for card_df in cards.values())


def test_full_refresh_returns_all_sections_with_consistent_totals(spark, odd_tables):
    sections = {}
    for section, document in collect_sorted_rows(
        explore.analytics_full_refresh(spark, odd_tables)
    ):
        sections.setdefault(section, []).append(json.loads(document))
    assert len(sections) == 2 * (8 + 6) + 4

    _, expected_comparison = run_sql(odd_tables, explore_sql.COMPARE_KPIS)
    assert_same_rows(
        [row.values() for row in sections["comparison"]], expected_comparison
    )
    total = sections["current/network/headline"][0]["total_events"]
    event_count_sections = (
        "network/towers",
        "network/heatmap",
        "network/traffic_trend",
        "customer/plan_usage",
    )
    for name in event_count_sections:
        assert sum(row["event_count"] for row in sections[f"current/{name}"]) == total
    assert sum(row["metric_value"] for row in sections["cross_analysis"]) == total
    overlay = sections["trend_overlay"]
    assert (
        sum(row["b_data"] + row["b_voice"] + row["b_sms"] for row in overlay) == total
    )
    selected_counts = [
        row["event_count"] for row in sections["filter_states"] if row["selected"]
    ]
    assert sum(selected_counts) == 2 * total


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_shared_rollup_supports_sections_with_different_filters(
    odd_star, limit_broadcasts, broadcast_limit
):
    limit_broadcasts(broadcast_limit)
    spec = cross.CrossAnalysisSpec("tower", "plan", "subscribers")
    sections = reports.full_refresh(odd_star, BROAD_SELECTION, choice=spec)
    assert_same_frames(
        sections["filter_states"], filters.value_states(odd_star, BROAD_SELECTION)
    )
    assert_same_frames(
        sections["cross_analysis"],
        cross.cross_analysis(odd_star, spec, BROAD_SELECTION),
    )
    plan_data_df = sections["current/customer/plan_data_all_subscribers"]
    assert_same_frames(plan_data_df, reports.plan_data(odd_star, BROAD_SELECTION))


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_filtering_on_all_six_fields_matches_reference_sql(
    odd_star, odd_tables, limit_broadcasts, broadcast_limit
):
    limit_broadcasts(broadcast_limit)
    _, [(expected_count,)] = run_sql(
        odd_tables,
        f"""WITH {STAR} SELECT count(*) FROM usage
        WHERE event_date BETWEEN '2024-02-05' AND '2024-02-25' AND event_type IN {BROAD_SELECTION.event_type}
            AND region IN {BROAD_SELECTION.region} AND plan_type IN {BROAD_SELECTION.plan} AND city IN {BROAD_SELECTION.city}
            AND cell_tower_id IN {BROAD_SELECTION.tower} AND subscriber_id IN {BROAD_SELECTION.subscriber}""",
    )
    assert collect_sorted_rows(
        compare.headline_figures(odd_star, BROAD_SELECTION), "total_events"
    ) == [(expected_count,)]
    selected_df = filters.value_states(odd_star, BROAD_SELECTION).filter("selected")
    totals_df = selected_df.groupBy("field_name").sum("event_count")
    assert dict(collect_sorted_rows(totals_df)) == dict.fromkeys(
        filters.LISTED_FIELDS, expected_count
    )


def test_comparison_with_empty_selection_reports_100_percent_change(odd_star):
    empty_kpis_df = compare.headline_figures(odd_star, Selection("2030-01-01"))
    voice_kpis_df = compare.headline_figures(odd_star, Selection(event_type="voice"))
    columns = ("metric", "delta_pct", "direction")
    increase_rows = set(
        collect_sorted_rows(
            compare.compare_metrics(empty_kpis_df, voice_kpis_df), *columns
        )
    )
    assert increase_rows >= {("total_events", 100, "up"), ("sms_messages", 0, "flat")}
    decrease_rows = collect_sorted_rows(
        compare.compare_metrics(voice_kpis_df, empty_kpis_df), *columns
    )
    assert ("total_events", -100, "down") in decrease_rows


def test_cross_analysis_splits_by_subscriber_with_custom_limit(odd_star, odd_tables):
    spec = cross.CrossAnalysisSpec("region", "subscriber", "subscribers", limit=3)
    reference_sql = f"""
        WITH {STAR},
        calls AS (FROM usage WHERE event_type = 'voice'),
        top AS (SELECT region, count(DISTINCT subscriber_id) AS n FROM calls GROUP BY 1
                ORDER BY n DESC, region LIMIT 3)
        SELECT DISTINCT dense_rank() OVER (ORDER BY n DESC, region)::INT AS rank_no,
            region AS dimension_value, subscriber_id AS series_value, 1::BIGINT AS metric_value,
            n AS total_value
        FROM top JOIN calls USING (region)"""
    analysis_df = cross.cross_analysis(odd_star, spec, Selection(event_type="voice"))
    assert_matches_sql(analysis_df, odd_tables, reference_sql)


def test_drill_down_expands_selected_value(odd_star):
    levels_df = cross.drill(
        odd_star, "geography", selection=Selection(region="Offshore"), limit=20
    )
    assert collect_sorted_rows(levels_df, "level_no", "dimension_value") == [
        (1, "Offshore"),
        *((2, f"TWR-{number:04d}") for number in (6, 13, 20, 27)),
    ]


@pytest.mark.parametrize(
    "text, found",
    [
        ("r-%18", {"TWR-0018", "TWR-0118"}),
        ("-_1_", {"TWR-0118"}),
        ("\\", set()),
        (".*", set()),
    ],
)
def test_value_search_supports_only_sql_like_wildcards(odd_star, text, found):
    matches = collect_sorted_rows(
        search.search_values(odd_star, "tower", text), "cell_tower_id", "selected"
    )
    assert dict(matches) == dict.fromkeys(found, False)


@pytest.mark.parametrize(
    "request_", [{"field": "city"}, {"limit": 0}, {"limit": 101}, {"text": "x" * 65}]
)
def test_value_search_rejects_invalid_arguments(odd_star, request_):
    with pytest.raises(ValueError):
        search.search_values(odd_star, **({"field": "tower"} | request_))


@pytest.mark.parametrize("descending", [False, True])
def test_subscriber_table_sort_is_stable_for_every_column(odd_star, descending):
    table_df = customers.subscriber_table(usage.subscriber_usage(odd_star)).checkpoint()
    matches = [
        row for row in collect_sorted_rows(table_df) if "velmora" in row[3].lower()
    ]
    for index, column in enumerate(table_df.columns):
        sorted_rows = sorted(matches, key=lambda row: row[index], reverse=descending)
        result_df = search.search_subscriber_table(
            table_df, "VELMORA", column, descending
        )
        assert collect_sorted_rows(result_df) == [
            (rank, *row[1:]) for rank, row in enumerate(sorted_rows, start=1)
        ]
    assert search.search_subscriber_table(table_df, "%").isEmpty()
    with pytest.raises(ValueError):
        search.search_subscriber_table(table_df, sort_by="subscriber_key")
