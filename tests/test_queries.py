"""Test every catalog query with a fully specified result against its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

from celltally.queries.catalog import QUERIES
from tests.support import assert_matches_sql, broadcast_limit


def get_reference_sql(name):
    return getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
EXPECTED_SCHEMAS = {
    "subscriber_dimension_upsert": (
        "subscriber_id string, subscriber_key bigint, plan_type string, city string, "
        "activation_date date, is_active boolean, change_kind string"
    ),
    "tower_dimension_upsert": (
        "cell_tower_id string, tower_key bigint, region string, latitude double, "
        "longitude double, change_kind string"
    ),
    "subscriber_dimension_seed": (
        "subscriber_id string, subscriber_key bigint, plan_type string, city string, "
        "activation_date date, is_active boolean"
    ),
    "tower_dimension_seed": (
        "cell_tower_id string, tower_key bigint, region string, latitude double, longitude double"
    ),
    "analytics_full_refresh": "section string, document string",
    "stream_event_dedupe": (
        "event_id string, subscriber_id string, cell_tower_id string, event_ts timestamp, "
        "event_type string, duration_sec int, sms_count int, bytes_up bigint, bytes_down bigint"
    ),
    "approx_tower_subscribers": (
        "cell_tower_id string, week_start date, event_count bigint, approx_subscribers bigint"
    ),
    "approx_period_subscribers": (
        "grain string, period_start date, region string, event_count bigint, "
        "approx_subscribers bigint"
    ),
    "approx_heavy_subscribers": (
        "region string, subscriber_id string, approx_events bigint, region_events bigint"
    ),
    "approx_usage_percentiles": (
        "plan_type string, event_type string, event_count bigint, p50 bigint, p90 bigint, "
        "p99 bigint, max_size bigint"
    ),
    "hourly_traffic_forecast": (
        "region string, hour_utc timestamp, actual_events bigint, baseline_events double, "
        "forecast_events double"
    ),
    "subscriber_usage_segments": (
        "subscriber_id string, data_mb double, voice_minutes double, sms_messages bigint, "
        "segment_no int"
    ),
    "subscriber_inactivity_risk": (
        "subscriber_id string, is_active boolean, event_count bigint, risk double"
    ),
}

# Disable broadcasts for odd_tables to also exercise the join strategies for large dimensions.
BROADCAST_LIMITS = {"sample_tables": "10m", "odd_tables": -1, "empty_tables": "10m"}


@pytest.fixture(scope="module", params=BROADCAST_LIMITS)
def comparisons(spark, request):
    """Run the selected comparisons on one dataset concurrently, as small jobs are latency-bound."""
    folder = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    selected_queries = [
        case["name"] for case in cases if case.get("comparisons") == request.param
    ]

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, folder), folder, get_reference_sql(name)
        )

    with broadcast_limit(spark, BROADCAST_LIMITS[request.param]), ThreadPoolExecutor(
        5
    ) as pool:
        yield {name: pool.submit(compare, name) for name in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_has_expected_count_and_schema_on_empty_tables(
    spark, empty_tables, name
):
    # Full refresh: two reports' headlines, heatmaps and weekday grids, 3 usage types, 6 comparisons.
    expected_row_counts = {
        "subscriber_dimension_seed": 5000,
        "tower_dimension_seed": 200,
        "analytics_full_refresh": 2 * (2 + 168 + 2) + 3 + 6,
    }
    result_df = QUERIES[name](spark, empty_tables)
    assert result_df.count() == expected_row_counts.get(name, 0)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[name]


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text("utf-8")
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__} |" in query_docs
