"""Compute headline metrics and compare a pinned selection (A) with the current one (B)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions import measures
from celltally.functions.frames import (
    explode_key_values,
    combine_single_rows,
    sum_by_keys,
)
from celltally.operators import customers, network, runs, usage
from celltally.schemas import EVENT_TYPES
from celltally.selection import UNFILTERED, Selection
from celltally.sources.star import Star

COMPARED_METRICS = (
    "total_events",
    "data_gb",
    "voice_minutes",
    "sms_messages",
    "active_subscribers",
    "quarantine_rate_pct",
)
# A relative change of at most 1/2000 (0.05%) is reported as flat.
FLAT_TOLERANCE_DENOMINATOR = 2000


def headline_figures(star: Star, selection: Selection = UNFILTERED) -> DataFrame:
    """Return the network and customer headline metrics in one row. Unused ones aren't computed.

    `active_subscribers` counts accounts flagged active. `subscribers_with_traffic` counts those
    that appear in the selected facts, and is the denominator of the averages.
    """
    averages = measures.averages("unique_subscribers", "unique_subscribers")
    return combine_single_rows(
        network.network_kpis(
            usage.usage_with_distinct_counts(star, selection), *averages
        ),
        runs.latest_quality(star.run_metrics, selection),
        customers.count_subscribers(usage.selected_subscribers(star, selection)),
    )


def compare_metrics(pinned: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two headline rows, returning the percent change from A to B, one row per metric."""
    metrics = {name: F.col(name).cast("double") for name in COMPARED_METRICS}
    values = sum_by_keys(
        ["metric"],
        pinned.select(explode_key_values(metrics, "metric", "value_a")),
        current.select(explode_key_values(metrics, "metric", "value_b")),
    )
    a, b = F.col("value_a"), F.col("value_b")
    delta_pct = F.when(a != 0, 100 * (b - a) / a).when(b != 0, 100.0).otherwise(0.0)
    # Metrics have two decimal places. Use decimals to avoid floating-point error at the threshold.
    decimal_a, decimal_b = (value.cast("decimal(24, 2)") for value in (a, b))
    is_flat = F.abs(decimal_b - decimal_a) * FLAT_TOLERANCE_DENOMINATOR <= F.abs(
        decimal_a
    )
    direction = F.when(is_flat, "flat").when(delta_pct > 0, "up")
    return values.withColumns(
        {"delta_pct": delta_pct, "direction": direction.otherwise("down")}
    )


def compare_trend(pinned_hourly: DataFrame, current_hourly: DataFrame) -> DataFrame:
    """Return B's hourly event counts by type alongside A's total for the same hours."""
    events = F.col("event_count")
    event_type = F.col("event_type")
    by_type = (
        F.when(event_type == name, events).alias(f"b_{name}") for name in EVENT_TYPES
    )
    hourly_totals = sum_by_keys(
        ["hour_utc"],
        current_hourly.select("hour_utc", events.alias("b_total"), *by_type),
        pinned_hourly.select("hour_utc", events.alias("a_total")),
    )
    return hourly_totals.filter("b_total > 0").drop("b_total")
