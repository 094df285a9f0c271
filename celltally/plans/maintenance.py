"""Warehouse setup and dimension maintenance jobs. All of them are idempotent."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from celltally import schemas
from celltally.functions.frames import empty, intervals_of
from celltally.operators import dimensions, keys, validation
from celltally.operators.verdicts import DIMENSION_MISS
from celltally.plans.load import LoadJob
from celltally.session import run_concurrently
from celltally.sources import files
from celltally.sources.scratch import checkpointed
from celltally.sources.warehouse import Warehouse

SEEDS = {
    schemas.SUBSCRIBERS: dimensions.seed_subscribers,
    schemas.TOWERS: dimensions.seed_towers,
    schemas.CALENDAR: dimensions.calendar_days,
}
FEED_TO_DIMENSION = {
    schemas.SUBSCRIBER_FEED: schemas.SUBSCRIBERS,
    schemas.TOWER_FEED: schemas.TOWERS,
}

_NON_FACT_TABLES = (*SEEDS, schemas.RUN_METRICS)
_NATURAL_KEYS = {
    schemas.SUBSCRIBERS: "subscriber_id",
    schemas.TOWERS: "cell_tower_id",
    schemas.CALENDAR: "date_key",
}
_SURROGATE_KEYS = {schemas.SUBSCRIBERS: "subscriber_key", schemas.TOWERS: "tower_key"}

log = logging.getLogger(__name__)


def migrate(warehouse: Warehouse) -> None:
    """Migrate the warehouse to the current schema, preserving all existing rows.

    Legacy hourly metrics populate the interval metrics table if it doesn't exist yet. Any tables
    still missing are then created empty.
    """
    metrics = warehouse.table(schemas.RUN_METRICS)
    legacy = warehouse.table(schemas.LEGACY_METRICS)
    source = metrics if metrics.exists() else legacy
    if source.exists():
        runs = source.read_as_stored()
        if "run_hour" in runs.columns and "run_start" not in runs.columns:
            metrics.write(runs.withColumnRenamed("run_hour", "run_start"))
        elif source is legacy:
            metrics.write(runs)

    files.make_folder(warehouse.spark, warehouse.facts.path)
    tables = map(warehouse.table, _NON_FACT_TABLES)
    run_concurrently(warehouse.spark, (table.create_if_absent for table in tables))


def copy_base_tables(warehouse: Warehouse) -> None:
    """Copy in all data the warehouse still reads from its base, then remove that dependency."""
    tables = map(warehouse.table, _NON_FACT_TABLES)
    inherited_tables = (
        table for table in tables if table.initial and table.location() == table.initial
    )
    copy_tasks = [partial(table.write, table.read()) for table in inherited_tables]
    run_concurrently(warehouse.spark, [warehouse.facts.absorb_history, *copy_tasks])
    warehouse.release_base()


def merge_dimension(warehouse: Warehouse, name: str, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into a dimension table, creating it if it doesn't exist.

    Returns the merged dimension with its natural key first and each row's `change_kind`.
    """
    table = warehouse.table(name)
    natural_key = _NATURAL_KEYS[name]
    existing = table.read()
    if name in _SURROGATE_KEYS:
        surrogate_key = _SURROGATE_KEYS[name]
        table.write(
            dimensions.upsert_dimension(existing, changes, natural_key, surrogate_key)
        )
    else:
        table.write(dimensions.upsert(existing, changes, [natural_key]))
    merged = table.read_with_changes()
    return merged.select(natural_key, *merged.drop(natural_key).columns)


def seed_dimension(warehouse: Warehouse, name: str) -> tuple[DataFrame, int]:
    """Merge seed data into a dimension. Returns the dimension and the number of rows seeded."""
    merged = merge_dimension(warehouse, name, SEEDS[name](warehouse.spark))
    seeded_count = merged.filter("change_kind != 'kept'").count()
    log.info("seeded %d rows into %s", seeded_count, name)
    return merged.drop("change_kind"), seeded_count


def merge_feed(warehouse: Warehouse, feed_name: str, feed: DataFrame) -> DataFrame:
    """Merge a subscriber or tower feed into its dimension, storing rows with nulls as rejects."""
    name = FEED_TO_DIMENSION[feed_name]
    changes = dimensions.get_latest_feed_rows(feed, _NATURAL_KEYS[name])
    write_tasks = [
        partial(merge_dimension, warehouse, name, changes),
        partial(
            warehouse.rejected_rows(feed_name).write,
            dimensions.get_incomplete_feed_rows(feed),
        ),
    ]
    merged, _ = run_concurrently(warehouse.spark, write_tasks)
    return merged


def retry_blocked(
    warehouse: Warehouse, lines: DataFrame, feeds: Mapping[str, DataFrame]
) -> DataFrame:
    """Merge the feeds, then load the intervals in `lines` whose failed lookups now resolve.

    Returns every interval that had unresolved lines, with their count before and after the merge
    and its `status` after the retry. An interval whose keys now resolve may still fail to load.
    """
    resolved = keys.resolve_keys(validation.check_lines(lines), warehouse.star())
    pending = checkpointed(keys.pending_lookups(resolved))
    run_concurrently(
        warehouse.spark,
        (partial(merge_feed, warehouse, *feed) for feed in feeds.items()),
    )

    report = checkpointed(keys.retry_lookups(pending, warehouse.star()))
    load_statuses = empty(warehouse.spark, "run_start timestamp, status string")
    if unblocked_intervals := intervals_of(report.filter("now_resolves")):
        load_statuses = (
            LoadJob(warehouse, lines=lines)
            .run(unblocked_intervals)
            .select(*load_statuses.columns)
        )
    return report.join(load_statuses, "run_start", "left").fillna(
        DIMENSION_MISS, "status"
    )
