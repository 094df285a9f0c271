"""Build and merge dimension rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celltally.functions import clock
from celltally.functions.frames import any_of

# Seed data defaults: row counts, dates, and attribute values assigned round-robin.
SEED_SUBSCRIBERS = 5000
SEED_TOWERS = 200
SEED_FIRST_ACTIVATION = date(2020, 1, 1)
SEED_FIRST_DAY = date(2025, 1, 1)
SEED_LAST_DAY = date(2027, 12, 31)
SEED_PLANS = ("prepaid", "postpaid", "business")
SEED_CITIES = ("Cairo", "Alexandria", "Giza", "Mansoura", "Aswan")
SEED_REGIONS = ("North", "South", "East", "West", "Central")

_SURROGATE_KEY_BUCKETS = 1024


def _round_robin(values: Sequence[str], index: Column) -> Column:
    return F.get(F.lit(list(values)), (index % len(values)).cast("int"))


def seed_subscribers(spark: SparkSession, count: int = SEED_SUBSCRIBERS) -> DataFrame:
    """Generate subscribers 1 to `count` across plans, cities and five years of activation dates."""
    row_id = F.col("id")
    activation_date = F.date_add(
        F.lit(SEED_FIRST_ACTIVATION), (row_id * 37 % 1825).cast("int")
    )
    return spark.range(1, count + 1).select(
        F.format_string("SUB-%06d", row_id).alias("subscriber_id"),
        _round_robin(SEED_PLANS, row_id).alias("plan_type"),
        _round_robin(SEED_CITIES, row_id).alias("city"),
        activation_date.alias("activation_date"),
        (row_id % 20 != 0).alias("is_active"),
    )


def seed_towers(spark: SparkSession, count: int = SEED_TOWERS) -> DataFrame:
    """Generate towers 1 to `count`, distributed across regions and coordinates."""
    row_id = F.col("id")
    return spark.range(1, count + 1).select(
        F.format_string("TWR-%04d", row_id).alias("cell_tower_id"),
        _round_robin(SEED_REGIONS, row_id).alias("region"),
        (22 + row_id * 73 % 900 / 100).alias("latitude"),
        (25 + row_id * 47 % 1000 / 100).alias("longitude"),
    )


def calendar_days(
    spark: SparkSession,
    first_day: date = SEED_FIRST_DAY,
    last_day: date = SEED_LAST_DAY,
) -> DataFrame:
    """Generate one date dimension row per day from `first_day` to `last_day`, inclusive."""
    day = F.date_add(F.lit(first_day), F.col("id").cast("int"))
    return spark.range((last_day - first_day).days + 1).select(
        (F.year(day) * 10000 + F.month(day) * 100 + F.day(day))
        .cast("long")
        .alias("date_key"),
        day.alias("full_date"),
        F.year(day).alias("year_num"),
        F.month(day).alias("month_num"),
        F.day(day).alias("day_num"),
        clock.iso_weekday(day).alias("day_of_week"),
        clock.is_weekend(day).alias("is_weekend"),
    )


def _has_null(feed: DataFrame) -> Column:
    return any_of(map(F.isnull, feed.columns))


def get_incomplete_feed_rows(feed: DataFrame) -> DataFrame:
    """Return the feed rows that cannot be merged because they contain a null."""
    return feed.filter(_has_null(feed))


def get_latest_feed_rows(feed: DataFrame, natural_key: str) -> DataFrame:
    """Drop rows with nulls, then deduplicate on the natural key, keeping the highest `feed_seq`."""
    attributes = [
        column for column in feed.columns if column not in ("feed_seq", natural_key)
    ]
    latest = F.max_by(F.struct(*attributes), "feed_seq").alias("latest")
    complete_rows = feed.filter(~_has_null(feed))
    return (
        complete_rows.groupBy(natural_key).agg(latest).select(natural_key, "latest.*")
    )


def upsert(existing: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge `changes` into `existing`, adding a `change_kind` of inserted, updated or kept.

    `changes` must have one row per key. Columns missing from it keep their existing values and are
    null in inserted rows.
    """
    update_cols = [column for column in changes.columns if column not in keys]
    target = existing.withColumn("is_stored", F.lit(True))
    source = changes.select(*keys, F.struct(*update_cols).alias("change"))
    change = F.col("change")
    in_source = F.isnotnull("change")
    values = {
        name: F.when(in_source, change[name]).otherwise(F.col(name))
        for name in update_cols
    }
    action = (
        F.when(F.isnull("is_stored"), "inserted")
        .when(in_source, "updated")
        .otherwise("kept")
    )
    merged = target.join(source, list(keys), "full").withColumns(values)
    return merged.select(*existing.columns, action.alias("change_kind"))


def upsert_dimension(
    existing: DataFrame, changes: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Upsert on the natural key. Existing rows keep their surrogate key; new rows get higher keys.

    New IDs are hashed into `n` buckets, and bucket `i` assigns the offsets `i`, `i + n`, and so on.
    This avoids a global sort and keeps key assignment deterministic across task retries.
    """
    bucket = F.pmod(F.xxhash64(natural_key), F.lit(_SURROGATE_KEY_BUCKETS))
    window = Window.partitionBy(bucket).orderBy(
        F.asc_nulls_first(surrogate_key), natural_key
    )
    index = F.row_number().over(window).cast("long") - 1
    next_key = existing.select(F.zeroifnull(F.max(surrogate_key)) + 1).scalar()
    merged = upsert(existing, changes, [natural_key])
    return merged.withColumn(
        surrogate_key,
        F.coalesce(surrogate_key, next_key + index * _SURROGATE_KEY_BUCKETS + bucket),
    )
