"""Test dimension seeding, feed upserts, migration and retries of blocked intervals."""

from datetime import date

import pytest

from celltally import Warehouse, schemas
from celltally.plans import maintenance
from celltally.queries import upkeep, upkeep_sql
from celltally.sources.tables import read_table
from tests.support import (
    LONG_AGO,
    assert_same_rows,
    at,
    event_id,
    make_fact,
    make_df,
    make_log_rows,
    make_log_df,
    collect_sorted_rows,
    run_sql,
)

MERGES = {
    upkeep.subscriber_dimension_upsert: upkeep_sql.SUBSCRIBER_DIMENSION_UPSERT_KNOWN_KEYS,
    upkeep.tower_dimension_upsert: upkeep_sql.TOWER_DIMENSION_UPSERT_KNOWN_KEYS,
    upkeep.subscriber_dimension_seed: upkeep_sql.SUBSCRIBER_DIMENSION_SEED_KNOWN_KEYS,
    upkeep.tower_dimension_seed: upkeep_sql.TOWER_DIMENSION_SEED_KNOWN_KEYS,
}
RUN = (at(0), 10, 1, 0.1, 9, LONG_AGO)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
@pytest.mark.parametrize("query", MERGES)
def test_upsert_preserves_surrogate_keys_and_assigns_higher_keys_to_new_ids(
    spark, request, query, tables
):
    folder = request.getfixturevalue(tables)
    expected_dtypes, expected = run_sql(folder, MERGES[query])
    merged_df = query(spark, folder)
    rows = collect_sorted_rows(merged_df)
    max_existing_key = max(key for _, key, *_ in expected if key is not None)

    assert merged_df.dtypes == expected_dtypes
    assert len({key for _, key, *_ in rows}) == len(rows)
    masked_rows = [
        (id_, key if key <= max_existing_key else None, *rest)
        for id_, key, *rest in rows
    ]
    assert_same_rows(masked_rows, expected)


def test_merge_feed_is_idempotent_and_rejects_rows_with_nulls(spark, odd_tables):
    warehouse = Warehouse.scratch(spark, odd_tables)
    feed_df = read_table(spark, odd_tables, schemas.SUBSCRIBER_FEED)
    first_df, second_df = (
        maintenance.merge_feed(warehouse, schemas.SUBSCRIBER_FEED, feed_df)
        for _ in "12"
    )
    assert collect_sorted_rows(first_df.drop("change_kind")) == collect_sorted_rows(
        second_df.drop("change_kind")
    )
    assert set(collect_sorted_rows(second_df, "change_kind")) == {
        ("kept",),
        ("updated",),
    }
    rejected_df = warehouse.rejected_rows(schemas.SUBSCRIBER_FEED).read()
    assert collect_sorted_rows(rejected_df, "feed_seq") == [(3,), (7,)]


@pytest.mark.parametrize(
    "name, size",
    [(schemas.SUBSCRIBERS, 5000), (schemas.TOWERS, 200), (schemas.CALENDAR, 1095)],
)
def test_seeding_creates_dimension_and_is_idempotent(spark, name, size):
    warehouse = Warehouse.scratch(spark)
    (first_df, first_count), (second_df, second_count) = (
        maintenance.seed_dimension(warehouse, name) for _ in "12"
    )
    assert first_count == second_count == warehouse.read(name).count() == size
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)


def test_migration_imports_legacy_metrics_once_and_creates_missing_tables(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.table(schemas.LEGACY_METRICS).write(
        make_df(spark, schemas.LEGACY_METRICS, [RUN])
    )
    tables = [
        warehouse.table(name) for name in (*maintenance.SEEDS, schemas.RUN_METRICS)
    ]
    maintenance.migrate(warehouse)
    locations = [table.location() for table in tables]
    maintenance.migrate(warehouse)

    assert all(locations) and locations == [table.location() for table in tables]
    assert all(table.read_as_stored().dtypes == table.read().dtypes for table in tables)
    assert collect_sorted_rows(warehouse.read(schemas.RUN_METRICS)) == [RUN]


def test_migration_preserves_existing_interval_metrics(make_warehouse):
    legacy_row = (at(60), *RUN[1:])
    warehouse = make_warehouse(
        etl_interval_metrics=[RUN], etl_hourly_metrics=[legacy_row]
    )
    maintenance.migrate(warehouse)
    assert collect_sorted_rows(warehouse.read(schemas.RUN_METRICS)) == [RUN]


def test_migration_upgrades_table_with_legacy_column(spark):
    warehouse = Warehouse.scratch(spark)
    warehouse.table(schemas.RUN_METRICS).write(
        make_df(spark, schemas.LEGACY_METRICS, [RUN])
    )
    maintenance.migrate(warehouse)
    assert collect_sorted_rows(warehouse.read(schemas.RUN_METRICS)) == [RUN]


def test_retry_loads_only_intervals_unblocked_by_feeds(spark, make_warehouse):
    warehouse = make_warehouse(
        fact_usage_events=[make_fact(n, at(10 * n)) for n in range(3)]
    )
    lines = [
        *make_log_rows(0, 10, subscriber_id="SUB-000003"),
        *make_log_rows(10, 11, subscriber_id="SUB-000003"),
        *make_log_rows(10, 12, subscriber_id="SUB-000004"),
        *make_log_rows(20, 13),
    ]
    new_subscriber = (1, "SUB-000003", "prepaid", "Velmora", date(2024, 1, 1), True)
    feeds = {
        schemas.SUBSCRIBER_FEED: make_df(
            spark, schemas.SUBSCRIBER_FEED, [new_subscriber]
        )
    }
    report_df = maintenance.retry_blocked(warehouse, make_log_df(spark, lines), feeds)
    assert collect_sorted_rows(report_df) == [
        (at(0), 1, 1, 0, True, "loaded"),
        (at(10), 2, 2, 1, False, "dimension_miss"),
    ]
    assert collect_sorted_rows(warehouse.facts.read(), "event_id") == [
        (event_id(n),) for n in (1, 2, 10)
    ]
