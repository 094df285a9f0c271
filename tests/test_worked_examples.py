"""Tests that compare analytics on small synthetic fact tables with hand-computed results."""

from datetime import date

import pytest

from celltally import Selection, Star, schemas
from celltally.operators import (
    alerts,
    compare,
    cross,
    customers,
    filters,
    network,
    search,
    usage,
)
from celltally.operators.bookmarks import SavedSelections
from celltally.plans import reports
from celltally.plans.alerting import AlertMonitor
from tests.support import (
    CALENDAR,
    LONG_AGO,
    at,
    get_data_file_mtimes,
    make_fact,
    make_df,
    collect_sorted_rows,
)

# Surrogate keys sort in reverse ID order, so tie-breaking by key would fail the tests.
NUMBERS = range(1, 61)
SUBSCRIBERS = [
    (100 - n, f"SUB-{n:06}", "prepaid", f"City {n:02}", LONG_AGO.date(), n < 5)
    for n in NUMBERS
]
TOWERS = [
    (100 - n, f"TWR-{n:04}", "North" if n % 2 else "South", 0.0, 0.0) for n in NUMBERS
]
MIDNIGHT, DAY = -540, 1440


@pytest.fixture
def star_of(spark):
    """Return a factory for a star schema with only subscribers, towers and the given tables."""

    def build(facts, **extra_tables):
        tables = {
            schemas.FACTS: facts,
            schemas.SUBSCRIBERS: SUBSCRIBERS,
            schemas.TOWERS: TOWERS,
        }
        return Star(lambda name: make_df(spark, name, (tables | extra_tables)[name]))

    return build


def of(number, when=None, **details):
    """Build a fact row for the subscriber and tower with the given number."""
    return make_fact(
        number, when or at(0), subscriber=100 - number, tower=100 - number, **details
    )


def test_top_n_breaks_ties_by_name_ascending(star_of):
    star = star_of([*map(of, NUMBERS), of(60)])
    subscriber_usage_df = usage.subscriber_usage(star)
    tower_usage_df = usage.tower_usage(star)
    by_city_df = cross.cross_analysis(star, cross.CrossAnalysisSpec("city", limit=3))
    for ranked_df, column, expected_count in [
        (network.top_towers(tower_usage_df), "cell_tower_id", 10),
        (
            search.search_tower_table(network.tower_table(tower_usage_df)),
            "cell_tower_id",
            25,
        ),
        (customers.top_subscribers(subscriber_usage_df), "subscriber_id", 15),
        (customers.subscriber_table(subscriber_usage_df), "subscriber_id", 50),
        (search.search_values(star, "tower"), "cell_tower_id", 30),
        (search.smart_search(star, ["sub"]), "field_value", 12),
        (search.smart_search(star, ["sub"], limit=40), "field_value", 40),
        (by_city_df, "dimension_value", 3),
    ]:
        ranking = [
            int(name[-2:])
            for _, name in collect_sorted_rows(ranked_df, "rank_no", column)
        ]
        assert ranking == [60, *range(1, expected_count)]


def test_date_range_includes_full_utc_start_and_end_days(star_of):
    offset_seconds = (-1e-6, 0, 86_400 - 1e-6, 86_400)
    star = star_of(
        [of(n, at(MIDNIGHT, offset)) for n, offset in enumerate(offset_seconds, 1)]
    )
    usage_df = usage.usage_by(
        star, Selection("2024-03-01", "2024-03-01"), "cell_tower_id"
    )
    assert collect_sorted_rows(usage_df, "cell_tower_id") == [
        ("TWR-0002",),
        ("TWR-0003",),
    ]


def test_dashboard_averages_over_all_subscribers_and_report_over_those_with_usage(
    star_of,
):
    star = star_of([of(1, size=3600), of(2, kind="sms", size=1)], dim_date=CALENDAR)
    for build_report, expected_minutes in (
        (reports.customer_dashboard, 1.0),
        (reports.customer_report, 30.0),
    ):
        assert collect_sorted_rows(
            build_report(star)["headline"], "avg_voice_minutes"
        ) == [(expected_minutes,)]


def test_gap_between_checks_does_not_resolve_or_refire_alert(spark):
    event_counts = {0: 5, 60: 6, 600: 7, 660: 5, 6000: 6}
    metrics_df = make_df(
        spark,
        "hour timestamp, total_events bigint",
        [(at(m), n) for m, n in event_counts.items()],
    )
    rules_df = make_df(
        spark,
        schemas.ALERT_RULES,
        [(1, "total_events", ">", 5.0), (2, "other", "<", 1.0)],
    )
    fired_df = alerts.flag_fired_rules(metrics_df, rules_df, "hour").filter("fired")
    assert collect_sorted_rows(fired_df, "rule_id", "hour") == [
        (1, at(60)),
        (1, at(6000)),
        (2, at(0)),
    ]


def test_percent_change_exactly_at_threshold_is_flat(spark):
    schema = ", ".join(f"{name} double" for name in compare.COMPARED_METRICS)
    baseline_df = make_df(spark, schema, [(2000.0, 20.0, 20.0, 1999.0, 1999.0, 0.0)])
    current_df = make_df(spark, schema, [(2001.0, 20.01, 19.99, 2000.0, 1998.0, 0.0)])
    directions = dict(
        collect_sorted_rows(
            compare.compare_metrics(baseline_df, current_df), "metric", "direction"
        )
    )
    actual = [directions[name] for name in compare.COMPARED_METRICS]
    assert actual == ["flat", "flat", "flat", "up", "down", "flat"]


def test_value_counts_ignore_only_their_own_field_filter(star_of):
    star = star_of(
        [of(1), of(1, kind="sms"), of(2), of(3), make_fact(4, subscriber=99, tower=98)]
    )
    selection = Selection(event_type="voice", region="North", subscriber="SUB-000001")
    counts_df = filters.all_value_counts(star, selection).filter("event_count > 0")
    expected_values = [
        "City 01",
        "North",
        "SUB-000001",
        "SUB-000003",
        "South",
        "TWR-0001",
        "prepaid",
        "sms",
        "voice",
    ]
    assert collect_sorted_rows(counts_df, "field_value", "event_count") == [
        (value, 1) for value in expected_values
    ]


def test_saved_selections_do_not_require_date_dimension(spark, star_of):
    day, unset_filters = date(2024, 3, 1), [None] * 6
    date_ranges = [
        (None, None),
        (day, None),
        (None, day),
        (day, day),
        (date.max, day),
        (day, date.max),
    ]
    selection_rows = [
        (n - 2, "", *date_range, *unset_filters)
        for n, date_range in enumerate(date_ranges)
    ]
    star = star_of(
        [of(1, at(-(10**7))), of(2, at(MIDNIGHT)), of(3, at(MIDNIGHT + DAY))]
    )
    kpis_df = SavedSelections(
        star, make_df(spark, schemas.SAVED_SELECTIONS, selection_rows)
    ).network_kpis()
    assert [row[1] for row in collect_sorted_rows(kpis_df)] == [3, 2, 2, 1, 0, 2]


def test_selection_alert_fires_only_when_condition_becomes_true(
    spark, star_of, tmp_path
):
    star = star_of([of(1), of(1), of(2)], etl_interval_metrics=[])
    rules = [(1, "total_events", ">", 1.0), (2, "active_subscribers", "<", 5.0)]
    rules = make_df(spark, schemas.ALERT_RULES, rules)

    def check_alerts(region):
        monitor = AlertMonitor(spark, str(tmp_path / "states"))
        return collect_sorted_rows(
            monitor.check(star, rules, Selection(region=region)), "rule_id", "observed"
        )

    assert check_alerts("North") == [(1, 2.0), (2, 4.0)]
    assert check_alerts("North") == check_alerts("South") == []
    assert check_alerts("North") == [(1, 2.0)]


def test_cross_analysis_export_preserves_row_order(star_of, tmp_path):
    star = star_of([of(1), of(2), of(2), of(2, kind="sms"), of(2, kind="data")])
    spec = cross.CrossAnalysisSpec("region", "event_type")
    export_dir = tmp_path / "export"
    empty_df = reports.export_cross_analysis(
        star, spec, Selection("2030-01-01"), str(export_dir)
    )
    assert empty_df.isEmpty() and not export_dir.exists()
    reports.export_cross_analysis(star, spec, Selection(), str(export_dir))
    [path] = get_data_file_mtimes(export_dir)
    assert path.read_text().splitlines()[1:] == [
        '"1","South","voice","2","4"',
        '"2","South","data","1","4"',
        '"3","South","sms","1","4"',
        '"4","North","voice","1","1"',
    ]
