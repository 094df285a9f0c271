"""Report stored data quality metrics for past runs, without rescanning facts or raw records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions import measures
from celltally.selection import UNFILTERED, Selection


def quarantine_trend(
    run_metrics: DataFrame, selection: Selection = UNFILTERED
) -> DataFrame:
    """Return the row counts and quarantine rate of each run in the selected date range."""
    return selection.keep_period(run_metrics, "run_start").select(
        F.col("run_start").alias("interval_start"),
        "raw_rows",
        "fact_rows",
        "quarantine_rows",
        measures.rate_percent("quarantine_rate").alias("quarantine_rate_pct"),
    )


def latest_quality(
    run_metrics: DataFrame, selection: Selection = UNFILTERED
) -> DataFrame:
    """Return the latest run's metrics in the selected date range, or no rows if there is none."""
    latest = (
        quarantine_trend(run_metrics, selection)
        .orderBy(F.desc("interval_start"))
        .limit(1)
    )
    return latest.selectExpr(
        "quarantine_rate_pct",
        "raw_rows",
        "fact_rows",
        "interval_start AS latest_interval",
    )
