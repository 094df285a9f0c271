"""Seed, upsert and migrate tables in a scratch warehouse initialized from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from celltally import schemas
from celltally.plans import maintenance
from celltally.sources.tables import read_table, table_path
from celltally.sources.warehouse import Warehouse


def _run_feed_merge(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark, folder)
    return maintenance.merge_feed(warehouse, feed, read_table(spark, folder, feed))


def _run_dimension_seed(spark: SparkSession, folder: str, dimension: str) -> DataFrame:
    dimension_df, _ = maintenance.seed_dimension(
        Warehouse.scratch(spark, folder), dimension
    )
    return dimension_df


def subscriber_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the subscriber feed, preserving existing surrogate keys, and return the dimension."""
    return _run_feed_merge(spark, folder, schemas.SUBSCRIBER_FEED)


def tower_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the tower feed, preserving existing surrogate keys, and return the dimension."""
    return _run_feed_merge(spark, folder, schemas.TOWER_FEED)


def subscriber_dimension_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the 5,000 seed subscribers and return the dimension."""
    return _run_dimension_seed(spark, folder, schemas.SUBSCRIBERS)


def tower_dimension_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the 200 seed towers and return the dimension."""
    return _run_dimension_seed(spark, folder, schemas.TOWERS)


def calendar_dimension_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every date from 2025 through 2027 and return the calendar dimension."""
    return _run_dimension_seed(spark, folder, schemas.CALENDAR)


def metrics_table_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate a warehouse that has only legacy hourly metrics and return its interval metrics."""
    warehouse = Warehouse.scratch(spark)
    legacy_df = spark.read.parquet(table_path(folder, schemas.LEGACY_METRICS))
    warehouse.table(schemas.LEGACY_METRICS).write(legacy_df)
    maintenance.migrate(warehouse)
    return warehouse.table(schemas.RUN_METRICS).read_as_stored()


def blocked_interval_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the dimensions from their feeds and retry intervals with failed key lookups."""
    feeds = {
        name: read_table(spark, folder, name) for name in maintenance.FEED_TO_DIMENSION
    }
    lines_df = read_table(spark, folder, schemas.LOG_LINES)
    return maintenance.retry_blocked(
        Warehouse.scratch(spark, folder), lines_df, feeds
    ).drop("status")
