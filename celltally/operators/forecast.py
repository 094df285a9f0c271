"""Forecast each region's hourly traffic for capacity planning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltally.functions import clock
from celltally.intervals import HOUR, Instant, parse_aligned_utc
from celltally.operators.usage import usage_by
from celltally.selection import Selection
from celltally.sources.scratch import checkpointed
from celltally.sources.star import Star

WEEK_HOURS = 168

# Smoothing prior: the expected event count above which regional seasonality outweighs the network's.
_REGIONAL_PRIOR_EVENTS = 50


def _window_mean(*keys: str) -> Column:
    return F.avg("seen").over(Window.partitionBy(*keys))


def _ratio_or_one(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(1.0))


def _smoothed_regional_total(column: str) -> Column:
    training_value = F.when(F.isnotnull("seen"), F.col(column))
    total = F.sum(training_value).over(Window.partitionBy("region", "weekend", "hour"))
    return F.zeroifnull(total) + _REGIONAL_PRIOR_EVENTS


def regional_hourly_counts(
    star: Star, train_start: Instant, start: Instant, hours: int = WEEK_HOURS
) -> DataFrame:
    """Aggregate usage by region and hour for `forecast_hours`, reading only the required days."""
    first_hour = parse_aligned_utc(train_start, HOUR)
    last_hour = parse_aligned_utc(start, HOUR) + (hours - 1) * HOUR
    return usage_by(
        star, Selection(first_hour.date(), last_hour.date()), "region", "hour_utc"
    )


def forecast_hours(
    hourly_counts: DataFrame,
    train_start: Instant,
    start: Instant,
    hours: int = WEEK_HOURS,
) -> DataFrame:
    """Train on [train_start, start) and return forecasts and actuals for the next `hours`.

    `hourly_counts` has one `event_count` per `region` and `hour_utc`, so it stays small regardless
    of traffic volume. The forecast is the product of the regional mean, the network-wide day-of-week
    factor, the network-wide hour-of-day factor for weekdays or weekends, and a regional factor for
    that hour. The regional factor is shrunk towards 1, so low-traffic regions fall back to
    network-wide seasonality instead of overfitting.
    """
    train_start = parse_aligned_utc(train_start, HOUR)
    start = parse_aligned_utc(start, HOUR)
    if train_start >= start or hours < 1:
        raise ValueError(
            "a forecast needs at least one hour to learn from and one to predict"
        )
    first_hour = clock.timestamp_literal(train_start)
    last_hour = clock.timestamp_literal(start + (hours - 1) * HOUR)
    hour_utc = F.col("hour_utc")
    day = clock.utc_date("hour_utc")
    is_training = hour_utc < clock.timestamp_literal(start)

    counts = checkpointed(
        hourly_counts.filter(hour_utc.between(first_hour, last_hour)).select(
            "region", hour_utc, "event_count"
        )
    )
    regions = counts.filter(is_training).select("region").distinct()
    grid = regions.withColumn(
        "hour_utc", F.explode(F.sequence(first_hour, last_hour, F.lit(HOUR)))
    )
    series = grid.join(counts, ["region", "hour_utc"], "left").withColumns(
        {
            "actual_events": F.zeroifnull("event_count"),
            "seen": F.when(is_training, F.zeroifnull("event_count")),
            "weekday": clock.iso_weekday(day),
            "weekend": clock.is_weekend(day),
            "hour": clock.hour_of_day(hour_utc),
        }
    )

    weekday_factor = _ratio_or_one(_window_mean("weekday"), _window_mean())
    hour_factor = _ratio_or_one(
        _window_mean("weekend", "hour"), _window_mean("weekend")
    )
    seasonal = series.withColumn("baseline_events", _window_mean("region")).withColumn(
        "expected", F.col("baseline_events") * weekday_factor * hour_factor
    )
    regional_factor = _smoothed_regional_total("seen") / _smoothed_regional_total(
        "expected"
    )
    predictions = seasonal.withColumn(
        "forecast_events", F.col("expected") * regional_factor
    )
    return predictions.filter(~is_training).select(
        "region", "hour_utc", "actual_events", "baseline_events", "forecast_events"
    )
