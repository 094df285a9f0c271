"""Compute network, region and tower metrics.

`towers` is the output of `usage.tower_usage`. It has at most one row per tower regardless of fact
volume, so it is safe to rank and scale in an unpartitioned window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltally.functions import measures
from celltally.functions.frames import rank_rows

TOP_TOWERS = 10
PIVOT_REGIONS = ("North", "South", "East", "West", "Central")
MIN_MAP_RANGE = 0.001

_LOCATION_COLUMNS = ("cell_tower_id", "region", "latitude", "longitude")


def _event_count_order(tiebreaker: str) -> list[Column | str]:
    return [F.desc("event_count"), tiebreaker]


def network_kpis(totals: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select KPIs from `usage.usage_with_distinct_counts`; no facts gives 0 counts and null totals."""
    return totals.select(
        *extra_columns,
        F.zeroifnull("event_count").alias("total_events"),
        *measures.volumes_gb(),
        F.zeroifnull("active_towers").alias("active_towers"),
        F.zeroifnull("unique_subscribers").alias("subscribers_with_traffic"),
    )


def _aggregate_by_region(towers: DataFrame) -> DataFrame:
    totals = towers.groupBy("region").agg(
        *measures.sums(), F.count("*").alias("active_towers")
    )
    return totals.select(
        "region", "event_count", *measures.volumes_gb(), "active_towers"
    )


def regional_performance(towers: DataFrame) -> DataFrame:
    """Return usage volumes and active tower counts per region, ranked by event count."""
    return rank_rows(_aggregate_by_region(towers), _event_count_order("region"))


def regions_by_data(towers: DataFrame) -> DataFrame:
    """Rank regions by their displayed `data_gb` value."""
    regions = _aggregate_by_region(towers).drop("voice_minutes", "sms_messages")
    return rank_rows(regions, [F.desc("data_gb"), *_event_count_order("region")])


def top_towers(towers: DataFrame, limit: int = TOP_TOWERS) -> DataFrame:
    """Return the top `limit` towers by event count, with their usage volumes."""
    metrics = towers.select(
        "cell_tower_id", "region", "event_count", *measures.volumes_mb()
    )
    return rank_rows(metrics, _event_count_order("cell_tower_id"), limit)


def tower_table(towers: DataFrame) -> DataFrame:
    """Return each tower's location, usage and distinct subscriber count, ranked by event count."""
    metrics = towers.select(
        *_LOCATION_COLUMNS, "event_count", "unique_subscribers", *measures.volumes_mb()
    )
    return rank_rows(metrics, _event_count_order("cell_tower_id"))


def tower_detail(towers: DataFrame) -> DataFrame:
    """Return detailed metrics per tower, including its first and last event timestamps."""
    return towers.select(
        *_LOCATION_COLUMNS,
        "event_count",
        "unique_subscribers",
        *measures.volumes_gb(places=3),
        F.col("first_event").alias("first_event_utc"),
        F.col("last_event").alias("last_event_utc"),
    )


def coverage_map(towers: DataFrame) -> DataFrame:
    """Scale coordinates and event counts to [0, 1] across the given towers."""
    global_window = Window.partitionBy()

    def min_max_scale(column: str) -> Column:
        min_value = F.min(column).over(global_window)
        max_value = F.max(column).over(global_window)
        return (F.col(column) - min_value) / F.greatest(
            max_value - min_value, F.lit(MIN_MAP_RANGE)
        )

    return towers.select(
        *_LOCATION_COLUMNS,
        "event_count",
        measures.data_mb(),
        min_max_scale("longitude").alias("x_scaled"),
        min_max_scale("latitude").alias("y_scaled"),
        (F.col("event_count") / F.max("event_count").over(global_window)).alias(
            "intensity"
        ),
    )


def region_pivot(
    towers: DataFrame, regions: Sequence[str] = PIVOT_REGIONS
) -> DataFrame:
    """Pivot event counts by region. Each tower has one region, so no aggregation is needed."""
    region = F.col("region")
    event_count = F.col("event_count")
    pivot_columns = (
        F.when(region == name, event_count).alias(name.lower()) for name in regions
    )
    return towers.select("cell_tower_id", *pivot_columns)
