"""Customer analytics queries by plan, city and subscriber."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.functions.frames import union_all
from celltally.operators import customers, search, traffic, usage
from celltally.plans import reports
from celltally.queries import presets
from celltally.selection import UNFILTERED, Selection
from celltally.session import run_concurrently
from celltally.sources.outputs import export_csv, publish_sections
from celltally.sources.scratch import new_scratch_path
from celltally.sources.star import Star


def _load_subscriber_usage(
    spark: SparkSession, folder: str, selection: Selection = UNFILTERED
) -> DataFrame:
    return usage.subscriber_usage(Star.from_folder(spark, folder), selection)


def customer_dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write all nine customer cards with and without the date filter; return both headline rows."""
    star = Star.from_folder(spark, folder)
    output_path = new_scratch_path(spark, "customer-dashboard")
    periods = {
        "all_time": replace(presets.FOCUS_CUSTOMERS, date_from=None, date_to=None),
        "dated": presets.FOCUS_CUSTOMERS,
    }

    def refresh_period(name: str) -> DataFrame:
        cards = publish_sections(
            reports.customer_dashboard(star, periods[name]), f"{output_path}/{name}"
        )
        return cards["headline"].select(F.lit(name).alias("period_name"), "*")

    return union_all(
        run_concurrently(spark, (partial(refresh_period, name) for name in periods))
    )


def customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report for focus customers on the core network and return its headline row."""
    sections = reports.customer_report(
        Star.from_folder(spark, folder), presets.FOCUS_ON_CORE
    )
    return publish_sections(sections, new_scratch_path(spark, "customer-report"))[
        "headline"
    ]


def plan_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event count, number of subscribers with traffic and data volume per plan."""
    return customers.plan_usage(_load_subscriber_usage(spark, folder))


def plan_data_all_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Average the reporting period's data usage per plan, including subscribers with no usage."""
    return reports.plan_data(Star.from_folder(spark, folder), presets.REPORTING_PERIOD)


def plan_data_of_data_users(spark: SparkSession, folder: str) -> DataFrame:
    """Average the reporting period's data usage per plan over subscribers with a data session."""
    star = Star.from_folder(spark, folder)
    data_selection = replace(presets.REPORTING_PERIOD, event_type="data")
    usage_df = usage.subscriber_usage(star, data_selection)
    return customers.plan_usage_card(
        star.subscribers, usage_df, data_selection.is_dated
    )


def subscribers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subscriber count and percentage of active subscribers per city."""
    return customers.count_subscribers_by_city(
        Star.from_folder(spark, folder).subscribers
    )


def weekday_weekend_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekday and weekend usage volumes per event type."""
    return traffic.day_type_usage(usage.daily_usage(Star.from_folder(spark, folder)))


def weekday_weekend_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot a segment's weekday and weekend event counts by event type, filling gaps with zero."""
    segment = Selection(
        event_type=("data", "sms"),
        region=presets.CORE_REGIONS,
        plan=presets.FOCUS_PLANS,
    )
    return traffic.day_type_grid(
        usage.daily_usage(Star.from_folder(spark, folder), segment)
    )


def top_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 focus customers by event count, for retention and customer care."""
    return customers.top_subscribers(
        _load_subscriber_usage(spark, folder, presets.FOCUS_CUSTOMERS)
    )


def subscriber_usage_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return each subscriber's event counts by type, usage volumes and last activity time."""
    return customers.subscriber_detail(_load_subscriber_usage(spark, folder))


def top_subscriber_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the top 50 subscribers by event count to CSV and read the file back."""
    top_subscribers_df = customers.subscriber_table(
        _load_subscriber_usage(spark, folder)
    )
    return export_csv(top_subscribers_df, new_scratch_path(spark, "subscribers"))


def subscriber_table_search(spark: SparkSession, folder: str) -> DataFrame:
    """Search the top 50 subscribers for "PAID" and sort the matches by plan."""
    top_subscribers_df = customers.subscriber_table(
        _load_subscriber_usage(spark, folder)
    )
    return search.search_subscriber_table(top_subscribers_df, "PAID", "plan_type")
