"""Reassign records from hourly files to their ten-minute intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions import clock


def resplit_hours(parsed: DataFrame) -> DataFrame:
    """Recompute `run_start` for each parsed record and set `moved` if it changed.

    Hourly files land in the minute-00 directory, where the load would reject five of their six
    intervals. Only records in that directory are reassigned, and only later within the same hour.
    """
    source_interval = F.col("run_start")
    is_in_source_hour = clock.hour_start("event_ts") == source_interval
    target_interval = F.when(
        is_in_source_hour, clock.interval_start("event_ts")
    ).otherwise(source_interval)
    return parsed.withColumn("moved", target_interval != source_interval).withColumn(
        "run_start", target_interval
    )
