"""Approximate metrics with fixed-size sketches where exact results would need a large shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions import clock
from celltally.functions.frames import explode_key_values
from celltally.functions.joins import join_dimension
from celltally.operators import usage
from celltally.selection import UNFILTERED, Selection
from celltally.sources.star import Star

# HyperLogLog precision (log2 of the bucket count): standard errors of about 1.2% and 0.8%.
TOWER_SKETCH_BITS = 13
REGION_SKETCH_BITS = 14
ALL_REGIONS = "All"

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
PERCENTILE_RANK_ERROR = 0.001


def weekly_tower_subscribers(star: Star) -> DataFrame:
    """Count events and estimate distinct subscribers per tower and week (starting Monday)."""
    week_start = F.trunc(clock.utc_date("event_ts"), "week").alias("week_start")
    sketch = F.hll_sketch_agg("subscriber_key", TOWER_SKETCH_BITS)
    weekly_counts = star.facts.groupBy("tower_key", week_start).agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_estimate(sketch).alias("approx_subscribers"),
    )
    return weekly_counts.join(star.towers, "tower_key").select(
        "cell_tower_id", "week_start", "event_count", "approx_subscribers"
    )


def daily_sketches(star: Star, period: Selection = UNFILTERED) -> DataFrame:
    """Compute the event count and an HLL sketch of subscribers per region and day in `period`."""
    rows = usage.usage_rows(
        star, period.only(), "event_date", "region", "subscriber_key"
    )
    return rows.groupBy("event_date", "region").agg(
        F.sum("event_count").alias("event_count"),
        F.hll_sketch_agg("subscriber_key", REGION_SKETCH_BITS).alias("subscribers"),
    )


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.zeroifnull(F.sum("event_count")).alias("event_count"),
        F.hll_sketch_estimate(F.hll_union_agg("subscribers")).alias(
            "approx_subscribers"
        ),
    )


def period_subscribers(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to subscriber estimates per day, week and month, by region and overall."""
    day = F.col("event_date")
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
    }
    periods = sketches.select(
        "*", explode_key_values(period_starts, "grain", "period_start")
    )
    regions = periods.withColumn(
        "region", F.explode(F.array("region", F.lit(ALL_REGIONS)))
    )
    return _merge_sketches(regions, "grain", "period_start", "region")


def selection_subscribers(sketches: DataFrame, selection: Selection) -> DataFrame:
    """Merge daily sketches into one subscriber estimate for the selected dates and regions."""
    midnight = F.timestamp_seconds(
        F.unix_date("event_date").cast("long") * clock.DAY_SECONDS
    )
    period_sketches = selection.keep_period(
        sketches.withColumn("day_utc", midnight), "day_utc"
    )
    return _merge_sketches(selection.keep(period_sketches, "region"))


def heavy_subscribers(star: Star, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: subscribers with at least `min_share` of a region's events.

    A frequent-items sketch per region replaces exact per-subscriber counts. It is sized for an error
    below `min_share / 4`, so a threshold of `0.75 * min_share` includes every heavy hitter and
    excludes every subscriber below `min_share / 2`.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError("the share must lie between 0.001 and 1")
    top_k = F.lit(round(2 / min_share))
    max_items_tracked = F.lit(round(20 / min_share))
    facts = join_dimension(
        star.facts, star.towers.select("tower_key", "region"), ["tower_key"]
    )
    regions = facts.groupBy("region").agg(
        F.count("*").alias("region_events"),
        F.call_function(
            "approx_top_k", F.col("subscriber_key"), top_k, max_items_tracked
        ).alias("frequent"),
    )
    candidates = regions.select(
        "*", F.inline("frequent").alias("subscriber_key", "approx_events")
    )
    heavy_hitters = candidates.filter(
        F.col("approx_events") >= 0.75 * min_share * F.col("region_events")
    )
    return heavy_hitters.join(star.subscribers, "subscriber_key").select(
        "region", "subscriber_id", "approx_events", "region_events"
    )


def size_percentiles(star: Star) -> DataFrame:
    """Estimate event size percentiles (seconds, messages or bytes) by plan and event type."""
    event_type = F.col("event_type")
    size = (
        F.when(event_type == "voice", F.zeroifnull("duration_sec"))
        .when(event_type == "sms", F.zeroifnull("sms_count"))
        .otherwise(F.zeroifnull("bytes_up") + F.zeroifnull("bytes_down"))
    )
    percentiles = F.percentile_approx(
        size, list(PERCENTILES.values()), round(1 / PERCENTILE_RANK_ERROR)
    )
    plans = star.subscribers.select("subscriber_key", "plan_type")
    grouped = join_dimension(star.facts, plans, ["subscriber_key"]).groupBy(
        "plan_type", "event_type"
    )
    return grouped.agg(
        F.count("*").alias("event_count"),
        *(percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
        F.max(size).alias("max_size"),
    )
