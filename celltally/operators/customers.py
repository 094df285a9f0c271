"""Customer metrics.

`subscribers` holds rows of the subscriber dimension. `usage` is the output of
`usage.subscriber_usage`, which includes only subscribers with traffic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions import measures
from celltally.functions.frames import rank_rows, combine_single_rows, sum_by_keys

TOP_SUBSCRIBERS = 15
SUBSCRIBER_TABLE_ROWS = 50

_CUSTOMER_COLUMNS = ("subscriber_id", "plan_type", "city")
_PLAN_BYTE_COLUMNS = ("plan_type", "whole_kib", "spare_bytes")


def count_subscribers(subscribers: DataFrame) -> DataFrame:
    """Count all subscribers and those flagged active, regardless of traffic."""
    return subscribers.agg(
        F.count("*").alias("total_subscribers"),
        F.count_if("is_active").alias("active_subscribers"),
    )


def usage_averages(usage: DataFrame) -> DataFrame:
    """Compute average data and voice usage per subscriber with any traffic."""
    totals = usage.agg(*measures.sums(), F.count("*").alias("unique_subscribers"))
    return totals.select(*measures.averages("unique_subscribers", "unique_subscribers"))


def dashboard_kpis(subscribers: DataFrame, usage: DataFrame, dated: bool) -> DataFrame:
    """Compute the four dashboard KPIs.

    Without a date filter, averages are over all subscribers. With one (`dated`), they are over the
    subscribers who used that service in the period.
    """
    totals = usage.agg(
        *measures.sums(),
        F.count_if(F.col("data_events") > 0).alias("data_users"),
        F.count_if(F.col("voice_events") > 0).alias("voice_users"),
    )
    divisors = (
        ("data_users", "voice_users")
        if dated
        else ("total_subscribers", "total_subscribers")
    )
    metrics = combine_single_rows(count_subscribers(subscribers), totals).fillna(0)
    return metrics.select(
        "total_subscribers", "active_subscribers", *measures.averages(*divisors)
    )


def plan_usage(usage: DataFrame) -> DataFrame:
    """Aggregate event count, subscribers with traffic and data volume by plan."""
    totals = usage.groupBy("plan_type").agg(
        *measures.sums(), F.count("*").alias("active_users")
    )
    return totals.select("plan_type", "event_count", "active_users", measures.data_gb())


def _aggregate_plan_usage(*dfs: DataFrame) -> DataFrame:
    return sum_by_keys(["plan_type"], *dfs).select(
        "plan_type",
        measures.data_mb_per("subscriber_count").alias("avg_mb_per_subscriber"),
        measures.data_mb().alias("total_data_mb"),
        "subscriber_count",
    )


def plan_usage_all_subscribers(
    subscribers: DataFrame, data_usage: DataFrame
) -> DataFrame:
    """Average each plan's data usage over all its subscribers. `data_usage` needs `plan_type`."""
    subscriber_counts = subscribers.select(
        "plan_type", F.lit(1).alias("subscriber_count")
    )
    return _aggregate_plan_usage(
        subscriber_counts, data_usage.select(*_PLAN_BYTE_COLUMNS)
    )


def plan_usage_card(subscribers: DataFrame, usage: DataFrame, dated: bool) -> DataFrame:
    """Average each plan's data usage over data users if `dated`, otherwise over all subscribers."""
    data_users = usage.filter("data_events > 0")
    if not dated:
        return plan_usage_all_subscribers(subscribers, data_users)
    return _aggregate_plan_usage(
        data_users.select(*_PLAN_BYTE_COLUMNS, F.lit(1).alias("subscriber_count"))
    )


def count_subscribers_by_city(subscribers: DataFrame) -> DataFrame:
    """Compute subscriber counts and the active rate per city, ranked by descending count."""
    total = F.count("*")
    active = F.count_if("is_active")
    city_counts = subscribers.groupBy("city").agg(
        total.alias("subscriber_count"),
        active.alias("active_subscribers"),
        measures.percent(active, total, 2).alias("active_rate_pct"),
    )
    return rank_rows(city_counts, [F.desc("subscriber_count"), "city"])


def subscriber_table(usage: DataFrame, limit: int = SUBSCRIBER_TABLE_ROWS) -> DataFrame:
    """Return the top subscribers by event count, with their volumes and last activity."""
    return rank_rows(usage, [F.desc("event_count"), "subscriber_id"], limit).select(
        "rank_no",
        *_CUSTOMER_COLUMNS,
        "event_count",
        *measures.volumes_mb(),
        F.col("last_event").alias("last_activity"),
    )


def top_subscribers(usage: DataFrame, limit: int = TOP_SUBSCRIBERS) -> DataFrame:
    """Return the dashboard's top subscribers, with `event_count` renamed to `usage_score`."""
    ranked = subscriber_table(usage, limit)
    return ranked.withColumnRenamed("event_count", "usage_score").drop("last_activity")


def subscriber_detail(usage: DataFrame) -> DataFrame:
    """Return each subscriber's account details, usage by type, volumes and last activity."""
    return usage.select(
        *_CUSTOMER_COLUMNS,
        "activation_date",
        "is_active",
        "event_count",
        *measures.TYPE_COUNT_COLUMNS.values(),
        *measures.volumes_mb(),
        F.col("last_event").alias("last_activity_utc"),
    )
