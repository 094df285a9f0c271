"""Queries for sketch-based approximations, tower service areas and ML models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.operators import (
    forecast,
    service_areas,
    sketches,
    subscriber_models,
    usage,
)
from celltally.plans.summaries import DailySummaries
from celltally.sources.scratch import new_scratch_path
from celltally.sources.star import Star


def approx_tower_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct subscriber count per tower and week."""
    return sketches.weekly_tower_subscribers(Star.from_folder(spark, folder))


def approx_period_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily regional sketches and merge them into day, week and month subscriber estimates."""
    summaries = DailySummaries(spark, new_scratch_path(spark, "daily-summaries"))
    summaries.refresh(Star.from_folder(spark, folder))
    return sketches.period_subscribers(summaries.read())


def approx_heavy_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: subscribers with roughly 1% or more of a region's traffic."""
    return sketches.heavy_subscribers(Star.from_folder(spark, folder))


def approx_usage_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of call duration, message count and session size per plan."""
    return sketches.size_percentiles(Star.from_folder(spark, folder))


def tower_service_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Group towers by subscriber movement into service areas, a level between region and tower."""
    star = Star.from_folder(spark, folder)
    return service_areas.service_areas(star.facts, star.towers)


def hourly_traffic_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast one week of hourly traffic per region from the preceding three weeks."""
    training_period = ("2024-02-02T00:00:00Z", "2024-02-23T00:00:00Z")
    hourly_counts_df = forecast.regional_hourly_counts(
        Star.from_folder(spark, folder), *training_period
    )
    return forecast.forecast_hours(hourly_counts_df, *training_period)


def subscriber_usage_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster subscribers into four segments by data, voice and SMS usage."""
    return subscriber_models.usage_segments(
        usage.subscriber_usage(Star.from_folder(spark, folder))
    )


def subscriber_inactivity_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict inactivity risk for subscribers whose ID ends in 0, 1 or 2, training on the rest."""
    star = Star.from_folder(spark, folder)
    profiles_df = subscriber_models.activity_profiles(star.facts, star.subscribers)
    is_holdout = F.substring("subscriber_id", -1, 1).isin("0", "1", "2")
    return subscriber_models.inactivity_risk(profiles_df, is_holdout)
