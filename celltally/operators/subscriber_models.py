"""MLlib segmentation and inactivity models trained on per-subscriber usage aggregates."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.functions import clock, measures
from celltally.sources.scratch import checkpointed

SEGMENTS = 4
RECENT_DAYS = 7

_SEED = 7
_MIN_TASKS = 4
_POINTS_PER_TASK = 100_000
_SEGMENT_INPUTS = ("data_mb", "voice_minutes", "sms_messages")


def _vector(*features: Column) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>"))


def _mean_and_deviation(value: Column) -> Column:
    """Return the mean and stddev, rounded because floating-point sums vary with task order."""
    return F.struct(F.round(F.avg(value), 9), F.round(F.stddev_pop(value), 9))


def _standardised(value: Column, mean: float, stddev: float) -> Column:
    return (value - mean) / stddev if stddev else F.lit(0.0)


def usage_segments(
    subscriber_usage: DataFrame, num_segments: int = SEGMENTS
) -> DataFrame:
    """Cluster subscribers by log-transformed, standardised data, voice and SMS usage.

    `subscriber_usage` is the output of `usage.subscriber_usage`. K-means initialisation depends on
    row order, so the input is partitioned and sorted by subscriber id for reproducibility.
    """
    volumes = checkpointed(
        subscriber_usage.select(
            "subscriber_id",
            (measures.total_bytes().cast("double") / measures.MEGABYTE).alias(
                "data_mb"
            ),
            (F.col("voice_seconds") / 60).alias("voice_minutes"),
            "sms_messages",
        )
    )
    log_features = [F.log1p(name) for name in _SEGMENT_INPUTS]
    count, *feature_stats = volumes.agg(
        F.count("*"), *map(_mean_and_deviation, log_features)
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        # K-means needs at least two distinct points.
        return volumes.withColumn("segment_no", F.lit(0))

    z_scores = (
        _standardised(value, *stats)
        for value, stats in zip(log_features, feature_stats)
    )
    points = volumes.withColumn("features", _vector(*z_scores))
    partitioned = points.repartition(
        _MIN_TASKS + count // _POINTS_PER_TASK, "subscriber_id"
    )
    kmeans = KMeans(
        k=num_segments, seed=_SEED, maxIter=100, tol=1e-3, predictionCol="segment_no"
    )
    model = kmeans.fit(partitioned.sortWithinPartitions("subscriber_id"))
    return model.transform(points).drop("features")


def activity_profiles(facts: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Build a `features` vector of event volume, frequency and recency for every subscriber.

    Recency is relative to the last date in the facts. Subscribers with no events are treated as
    last active on the day before the first date.
    """
    day = F.unix_date(clock.utc_date("event_ts"))
    first_day, last_day = facts.agg(
        F.zeroifnull(F.min(day)), F.zeroifnull(F.max(day))
    ).first()
    age_days = last_day - day
    span_days = last_day - first_day + 1
    activity = facts.groupBy("subscriber_key").agg(
        F.count("*").alias("event_count"),
        F.count_if(age_days < RECENT_DAYS).alias("recent_events"),
        F.min(age_days).alias("quiet_days"),
        (F.avg(age_days) / span_days).alias("mean_age"),
    )
    fill_values = {
        "event_count": 0,
        "recent_events": 0,
        "quiet_days": span_days,
        "mean_age": 1.0,
    }
    features = _vector(
        F.log1p("event_count"),
        F.log1p("recent_events"),
        F.log1p("quiet_days"),
        F.col("mean_age"),
        F.col("recent_events") / (F.col("event_count") + 1),
    )
    profiles = subscribers.join(activity, "subscriber_key", "left").fillna(fill_values)
    return profiles.select(
        "subscriber_id", "is_active", "event_count", features.alias("features")
    )


def inactivity_risk(profiles: DataFrame, is_holdout: Column) -> DataFrame:
    """Score holdout profiles with a logistic regression trained on the remaining profiles.

    If the training set has fewer than two classes, no model is fitted and every holdout profile
    gets the Laplace-smoothed inactivity rate.
    """
    profiles = checkpointed(profiles)
    is_inactive = ~F.col("is_active")
    training = profiles.filter(~is_holdout).withColumn(
        "label", is_inactive.cast("double")
    )
    holdout = profiles.filter(is_holdout)
    training_count, inactive_count = training.agg(
        F.count("*"), F.count_if(is_inactive)
    ).first()
    if 0 < inactive_count < training_count:
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(training)
        holdout = model.transform(holdout).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        holdout = holdout.withColumn(
            "risk", F.lit((inactive_count + 1) / (training_count + 2))
        )
    return holdout.select("subscriber_id", "is_active", "event_count", "risk")
