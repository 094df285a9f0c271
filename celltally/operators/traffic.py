"""Compute traffic trends from `usage.hourly_usage` and `usage.daily_usage`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltally.functions import clock, measures
from celltally.functions.frames import (
    create_literal_df,
    explode_key_values,
    sum_by_keys,
)
from celltally.selection import validate_choice


def _day_type() -> Column:
    return F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday").alias("day_type")


def traffic_by_type(hourly_usage: DataFrame) -> DataFrame:
    """Return event counts by hour and event type, omitting combinations with no traffic."""
    return hourly_usage.select("hour_utc", "event_type", "event_count")


def dense_trend(hourly_usage: DataFrame, grain: str = "hour") -> DataFrame:
    """Return a dense time series per event type over the hours or days that have any traffic."""
    validate_choice("grain", grain, clock.GRAIN_SECONDS)
    period = clock.floor_timestamp("hour_utc", clock.GRAIN_SECONDS[grain]).alias(
        f"{grain}_utc"
    )
    count_columns = {
        name: F.col(column) for name, column in measures.TYPE_COUNT_COLUMNS.items()
    }
    period_counts = hourly_usage.groupBy(period).agg(*measures.type_counts())
    return period_counts.select(
        f"{grain}_utc", explode_key_values(count_columns, "event_type", "event_count")
    )


def service_mix(totals: DataFrame) -> DataFrame:
    """Compute each event type's count and percentage share from any aggregate with `event_type`."""
    type_counts = sum_by_keys(
        ["event_type"], totals.select("event_type", "event_count")
    )
    total_events = F.sum("event_count").over(Window.partitionBy())
    return type_counts.withColumn(
        "share_pct", measures.percent(F.col("event_count"), total_events, 1)
    )


def heatmap(hourly_usage: DataFrame) -> DataFrame:
    """Return all 168 weekday-by-hour cells, with intensity relative to the maximum event count."""
    grid = hourly_usage.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24) + 1 AS day_of_week", "int(id % 24) AS hour_of_day"
    )
    traffic = hourly_usage.select(
        clock.iso_weekday(clock.utc_date("hour_utc")).alias("day_of_week"),
        clock.hour_of_day("hour_utc").alias("hour_of_day"),
        "event_count",
    )
    max_count = F.max("event_count").over(Window.partitionBy())
    cells = sum_by_keys(["day_of_week", "hour_of_day"], grid, traffic)
    return cells.withColumn(
        "intensity", F.zeroifnull(F.try_divide("event_count", max_count))
    )


def day_type_usage(daily_usage: DataFrame) -> DataFrame:
    """Aggregate usage volumes by day type (weekday or weekend) and event type."""
    totals = daily_usage.groupBy(_day_type(), "event_type").agg(*measures.sums())
    return totals.select(
        "day_type", "event_type", "event_count", *measures.volumes_gb(places=3)
    )


def day_type_grid(daily_usage: DataFrame) -> DataFrame:
    """Pivot event counts by event type, always returning both a weekday and a weekend row."""
    day_types = create_literal_df(
        daily_usage.sparkSession, "is_weekend boolean", [(False,), (True,)]
    )
    counts = daily_usage.select("is_weekend", "event_type", "event_count")
    padded_counts = counts.unionByName(day_types, allowMissingColumns=True)
    return padded_counts.groupBy(_day_type()).agg(*measures.type_counts())
