"""Spark session defaults, per-query configuration and concurrent execution of actions."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

# These settings are tuned for the workload and do not affect query results.
RUNTIME_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Large enough to broadcast one million subscribers, the most the ID format allows.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Unlike the INT96 default, this type carries the statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
STARTUP_SETTINGS = {
    # Recording the call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A report has more stages than fit in Spark's default codegen cache of 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    `settings` take precedence over all other configuration. Otherwise, the master and any
    `RUNTIME_DEFAULTS` keys already set by spark-submit or the cluster are preserved.
    """
    builder = SparkSession.builder.appName("celltally")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the same configuration as `spark`, overridden by `settings`."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # Application-level settings cannot be changed per session and do not need to be copied.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    new_session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return new_session


def rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a batch or streaming DataFrame to another session in the same application."""
    view_name = f"handed_over_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        df.sparkSession.catalog.dropGlobalTempView(view_name)


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind a batch or streaming DataFrame to a cloned session so `settings` apply only to it."""
    return rebind_to_session(df, clone_session(df.sparkSession, settings))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so small jobs share the cluster instead of queueing.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
