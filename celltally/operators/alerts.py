"""Threshold alerts on headline metrics. An alert fires when its condition becomes true."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltally.functions import clock, measures
from celltally.functions.frames import explode_key_values
from celltally.operators import runs, usage
from celltally.selection import UNFILTERED, Selection
from celltally.sources.star import Star

TRAFFIC_METRICS = (
    "total_events",
    "data_gb",
    "voice_minutes",
    "sms_messages",
    "active_towers",
)
HEADLINE_METRICS = (*TRAFFIC_METRICS, "active_subscribers", "quarantine_rate_pct")

_UNKNOWN_METRIC = "unknown"


def traffic_metrics(totals: DataFrame, period_col: str) -> DataFrame:
    """Select `period_col` and `TRAFFIC_METRICS` from usage totals that include `active_towers`."""
    events = F.col("event_count").alias("total_events")
    return totals.select(period_col, events, *measures.volumes_gb(), "active_towers")


def hourly_metrics(star: Star, selection: Selection = UNFILTERED) -> DataFrame:
    """Compute all metrics available to alert rules for each hour with traffic."""
    facts = usage.usage_rows(star, selection, "hour_utc", "tower_key")
    totals = facts.groupBy("hour_utc").agg(*measures.sums(), measures.active_towers())
    rates = (
        runs.quarantine_trend(star.run_metrics, selection)
        .groupBy(clock.hour_start("interval_start").alias("hour_utc"))
        .agg(
            F.max_by("quarantine_rate_pct", "interval_start").alias(
                "quarantine_rate_pct"
            )
        )
    )
    active = (
        usage.selected_subscribers(star, selection)
        .select(F.count_if("is_active"))
        .scalar()
    )
    metrics = traffic_metrics(totals, "hour_utc").join(rates, "hour_utc", "left")
    return metrics.withColumn("active_subscribers", active)


def evaluate_rules(metrics: DataFrame, rules: DataFrame, key_col: str) -> DataFrame:
    """Evaluate each rule against each metrics row, treating missing or unknown metrics as 0."""
    names = [name for name in HEADLINE_METRICS if name in metrics.columns]
    values = {name: F.zeroifnull(name).cast("double") for name in names}
    values[_UNKNOWN_METRIC] = F.lit(0.0)
    unpivoted = metrics.select(
        key_col, explode_key_values(values, "figure", "observed")
    )
    rule_metric = F.when(F.col("metric").isin(names), F.col("metric")).otherwise(
        _UNKNOWN_METRIC
    )

    value = F.col("observed")
    threshold = F.col("threshold")
    triggered = F.when(F.col("comparator") == ">", value > threshold).otherwise(
        value < threshold
    )
    return unpivoted.join(rules.withColumn("figure", rule_metric), "figure").select(
        "rule_id", key_col, value, triggered.alias("triggered")
    )


def flag_fired_rules(
    metrics: DataFrame, rules: DataFrame, period_col: str
) -> DataFrame:
    """Evaluate each rule in each period and set `fired` where its condition becomes true.

    Each rule's window partition has one row per period, regardless of the number of facts.
    """
    rule_window = Window.partitionBy("rule_id").orderBy(period_col)
    fired = F.col("triggered") & ~F.lag("triggered", default=False).over(rule_window)
    return evaluate_rules(metrics, rules, period_col).withColumn("fired", fired)


def raised_alerts(metrics: DataFrame, rules: DataFrame, period_col: str) -> DataFrame:
    """Return the periods in which a rule on one of the `TRAFFIC_METRICS` fires."""
    df = flag_fired_rules(
        metrics, rules.filter(F.col("metric").isin(*TRAFFIC_METRICS)), period_col
    )
    return df.filter("fired").select("rule_id", period_col, "observed")
