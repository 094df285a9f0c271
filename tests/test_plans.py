"""Test the physical plan properties that determine whether queries scale."""

import re

import pytest

from celltally import Star
from celltally.functions.joins import join_dimension
from celltally.operators import service_areas, usage
from celltally.plans import reports
from celltally.queries import presets
from celltally.queries.catalog import QUERIES
from celltally.sources import scratch
from tests.support import plan_of


def find_table_scans(plan, table_name):
    return [
        node
        for node in plan.split("\n\n")
        if "ReadSchema" in node and table_name in node
    ]


@pytest.fixture
def plan(spark, sample_tables):
    return lambda name: plan_of(QUERIES[name](spark, sample_tables))


def test_scan_pushes_down_date_and_type_filters_and_prunes_columns(plan):
    [scan] = find_table_scans(plan("subscriber_value_search"), "fact_usage_events")
    for pushed_filter in (
        "GreaterThanOrEqual(event_ts",
        "LessThan(event_ts",
        "In(event_type",
    ):
        assert pushed_filter in scan
    assert "event_id" not in scan and "bytes_up" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "filter_value_states",
        "drill_service",
        "saved_selection_kpis",
        "selection_kpi_alerts",
        "kpi_alert_checks",
        "smart_search",
    ],
)
def test_query_scans_facts_once_without_cross_join(plan, name):
    plan_text = plan(name)
    assert len(find_table_scans(plan_text, "fact_usage_events")) == 1
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_text)


@pytest.mark.parametrize(
    "name", ["top_towers", "top_subscribers", "cross_city_sms_messages"]
)
def test_top_n_queries_avoid_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name)


@pytest.mark.parametrize("name", ["top_towers", "regional_performance", "compare_kpis"])
def test_unused_distinct_counts_are_not_computed(plan, name):
    assert not re.search("count.distinct|Expand", plan(name))


def test_facts_are_aggregated_before_joining_large_subscriber_dimension(
    plan, limit_broadcasts
):
    limit_broadcasts(-1)
    plan_tree = plan("cross_city_sms_messages").split("\n\n")[0]
    assert "Broadcast" not in plan_tree
    assert "HashAggregate" in plan_tree.split("SortMergeJoin")[1]


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the plans of intermediate results materialized by rollups and service areas."""
    plans = []
    for module, name in ((usage, "checkpointed"), (service_areas, "staged")):

        def capture_and_materialize(df, *args, materialize=getattr(scratch, name)):
            plans.append(plan_of(df))
            return materialize(df, *args)

        monkeypatch.setattr(module, name, capture_and_materialize)
    return plans


def test_full_refresh_scans_facts_once_per_period(spark, sample_tables, stored_plans):
    star = Star.from_folder(spark, sample_tables)
    sections = reports.full_refresh(star, presets.CURRENT_WEEK, presets.PINNED_WEEK)
    plans = [*stored_plans, *map(plan_of, sections.values())]
    assert len(find_table_scans("\n\n".join(plans), "fact_usage_events")) == 2


def test_service_areas_read_event_ids_once(plan, stored_plans):
    final_plan = plan("tower_service_areas")
    scans = find_table_scans(
        "\n\n".join([*stored_plans, final_plan]), "fact_usage_events"
    )
    assert ["event_id" in scan for scan in scans] == [False, True]


def test_salted_join_replicates_dimension_rows_only_for_hot_keys(
    spark, limit_broadcasts
):
    limit_broadcasts(-1)
    dimension_df = spark.range(1000).toDF("key")
    uniform_df = spark.range(5000).selectExpr("id % 1000 AS key")
    assert "Generate" not in plan_of(join_dimension(uniform_df, dimension_df, ["key"]))
    skewed_df = uniform_df.selectExpr("if(key < 400, 0, key) AS key")
    replication_pattern = r"explode\(sequence\(0, CASE WHEN \(xxhash64\(key#\w+, 42\) = -?\d+\) THEN \d+ ELSE 0"
    assert re.search(
        replication_pattern, plan_of(join_dimension(skewed_df, dimension_df, ["key"]))
    )
