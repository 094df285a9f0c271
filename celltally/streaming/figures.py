"""Metrics tables maintained by streaming queries. No watermark is set, so late rows always count.

`start` aggregates an append-only stream. `follow` tracks changes to a warehouse, whose loads can
also overwrite or clear intervals. Use a table's folder with only one of the two. In both modes, a
micro-batch rewrites only the affected daily partitions.
"""

from bisect import bisect, bisect_left
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from celltally import intervals
from celltally.functions import clock, measures
from celltally.functions.frames import intervals_of
from celltally.functions.joins import join_dimension
from celltally.operators import alerts, audits, usage, validation
from celltally.sources.tables import DailyTable
from celltally.sources.warehouse import Warehouse
from celltally.streaming.journal import JOURNAL_SETTINGS, Journal
from celltally.streaming.runner import ROCKSDB_STATE_SETTINGS, start

# State holds a few rows per interval regardless of traffic volume. Scans and partial aggregation
# still use the whole cluster; more state stores would only add files to commit in every batch.
STATE_PARTITIONS = 8

# A load may overwrite an interval mid-read; its change notification then triggers a recompute.
_WHILE_LOADS_RUN = {"spark.sql.files.ignoreMissingFiles": "true"}


def _with_usage_measures(facts: DataFrame) -> DataFrame:
    return facts.select("*", *measures.fact_usage())


def _with_regions(df: DataFrame, towers: DataFrame) -> DataFrame:
    return join_dimension(df, towers.select("tower_key", "region"), ["tower_key"])


def _additive_measures() -> tuple:
    total_bytes = measures.total_bytes().cast("long").alias("total_bytes")
    return "event_count", total_bytes, "voice_seconds", "sms_messages"


class LiveTable:
    """A persisted table with one current row per key. The first key column is the time period.

    `state_partitions` applies only when a query first starts; the checkpoint pins it after that.
    """

    schema: str
    keys: Sequence[str]
    state_settings: dict[str, str] = {}

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int = STATE_PARTITIONS
    ):
        self.spark = spark
        self.folder = folder
        self.table = DailyTable(
            spark, f"{folder}/table", self.schema, time=self.keys[0]
        )
        shuffle_settings = {"spark.sql.shuffle.partitions": str(state_partitions)}
        self._settings = self.state_settings | shuffle_settings

    def read(self) -> DataFrame:
        return self.table.read()

    def _merge(self, updates: DataFrame, batch_id: int) -> list[date]:
        return self.table.merge(updates, self.keys)


class FactMetrics(LiveTable):
    """Fact aggregates over periods of length `step`, which can be recomputed at any time."""

    step = intervals.INTERVAL

    def follow(self, warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
        """Aggregate the warehouse's facts, then recompute the periods that each load changes."""
        recompute = partial(self._recount, warehouse.root)
        return start(
            warehouse.facts.changes(), self.folder, recompute, every, _WHILE_LOADS_RUN
        )

    def _figures(self, facts: DataFrame, towers: DataFrame | None) -> DataFrame:
        raise NotImplementedError

    def _recount(self, root: str, changes: DataFrame, batch_id: int) -> list[date]:
        """Recompute the affected periods (all in batch 0) and return the overwritten days."""
        warehouse = Warehouse(changes.sparkSession, root)
        towers = warehouse.star().towers
        if batch_id == 0:
            return self.table.replace(self._figures(warehouse.facts.read(), towers))
        periods = intervals.expand_to_periods(intervals_of(changes.dropna()), self.step)
        return self.table.replace(
            self._figures(warehouse.facts.read(periods), towers), periods
        )


class TenMinuteCounts(FactMetrics):
    """Event counts and volumes per ten-minute window and usage type."""

    schema = (
        "window_start timestamp, window_end timestamp, event_type string, event_count bigint, "
        "total_bytes bigint, voice_seconds bigint, sms_messages bigint"
    )
    keys = ("window_start", "event_type")

    def start(self, facts: DataFrame, every: str | None = None) -> StreamingQuery:
        return start(
            self._figures(facts), self.folder, self._merge, every, self._settings
        )

    def _figures(self, facts: DataFrame, towers: DataFrame | None = None) -> DataFrame:
        window = F.window("event_ts", f"{intervals.INTERVAL_SECONDS} seconds")
        totals = (
            _with_usage_measures(facts)
            .groupBy(window, "event_type")
            .agg(*measures.sums())
        )
        bounds = (
            F.col("window")[bound].alias(f"window_{bound}")
            for bound in ("start", "end")
        )
        return totals.select(*bounds, "event_type", *_additive_measures())


class IntervalQuality(LiveTable):
    """Rejected and late line counts per landing interval, and whether it has reached the limit."""

    schema = (
        "run_start timestamp, raw_rows bigint, valid_rows bigint, quarantine_rows bigint, "
        "outside_rows bigint, malformed_rows bigint, quarantine_rate double, over_limit boolean"
    )
    keys = ("run_start",)

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        counts = audits.interval_quality(validation.check_lines(lines))
        return start(counts, self.folder, self._merge, every, self._settings)


class HourlyTraffic(FactMetrics):
    """Warehouse traffic per hour, region and usage type, for the network dashboard."""

    schema = (
        "hour_utc timestamp, region string, event_type string, event_count bigint, "
        "total_bytes bigint, voice_seconds bigint, sms_messages bigint, active_towers bigint"
    )
    keys = ("hour_utc", "region", "event_type")
    step = intervals.HOUR

    def _figures(self, facts: DataFrame, towers: DataFrame) -> DataFrame:
        hour = clock.hour_start("event_ts").alias("hour_utc")
        per_tower = (
            _with_usage_measures(facts)
            .groupBy(hour, "tower_key", "event_type")
            .agg(*measures.sums())
        )
        grouped = _with_regions(per_tower, towers).groupBy(*self.keys)
        totals = grouped.agg(*measures.sums(), F.count("*").alias("active_towers"))
        return totals.select(*self.keys, *_additive_measures(), "active_towers")


class RegionMetrics(FactMetrics):
    """Hourly metrics per region, with exact distinct counts.

    An hour has too many subscribers for one state row. Instead, each batch is pre-aggregated by
    hour, tower and subscriber and written to a journal, and the affected hours are recomputed.
    """

    schema = (
        "hour_utc timestamp, region string, event_count bigint, data_mb double, "
        "voice_minutes double, sms_messages bigint, active_towers bigint, unique_subscribers bigint"
    )
    keys = ("hour_utc", "region")
    step = intervals.HOUR

    def start(
        self, facts: DataFrame, towers: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        journal = Journal(self.spark, f"{self.folder}/journal")

        def recompute_hours(batch_df: DataFrame, batch_id: int) -> None:
            grouped = batch_df.groupBy("run_start", "tower_key", "subscriber_key")
            _, totals = journal.add(grouped.agg(*measures.sums()), batch_id)
            self._merge(self._per_region(totals, towers), batch_id)

        return start(
            self._by_hour(facts), self.folder, recompute_hours, every, JOURNAL_SETTINGS
        )

    def _figures(self, facts: DataFrame, towers: DataFrame) -> DataFrame:
        return self._per_region(self._by_hour(facts), towers)

    def _by_hour(self, facts: DataFrame) -> DataFrame:
        hour = clock.hour_start("event_ts").alias("run_start")
        return _with_usage_measures(facts).select(
            hour, *usage.BY_TOWER, *measures.ADDITIVE_COLUMNS
        )

    def _per_region(self, df: DataFrame, towers: DataFrame) -> DataFrame:
        return usage.aggregate_with_distinct_counts(
            _with_regions(df, towers), "run_start", "region"
        ).select(
            F.col("run_start").alias("hour_utc"),
            "region",
            "event_count",
            *measures.volumes_mb(),
            "active_towers",
            "unique_subscribers",
        )


class TrafficAlerts(FactMetrics):
    """Metrics per ten-minute interval, and the rule-based alerts they trigger.

    An interval's state holds its sums and its distinct towers, bounded by the size of the network.
    A late fact can raise or retract an alert for its own interval and for the next one, which may
    fall on the next day with data. Alerts are recomputed only for those days.
    """

    schema = (
        "run_start timestamp, total_events bigint, data_gb double, voice_minutes double, "
        "sms_messages bigint, active_towers bigint"
    )
    keys = ("run_start",)
    state_settings = ROCKSDB_STATE_SETTINGS

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int = STATE_PARTITIONS
    ):
        super().__init__(spark, folder, state_partitions)
        schema = "rule_id bigint, run_start timestamp, observed double"
        self.alerts = DailyTable(spark, f"{folder}/alerts", schema)

    def start(
        self, facts: DataFrame, rules: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        def upsert_and_refresh_alerts(updates: DataFrame, batch_id: int) -> None:
            self._revise_alerts(self._merge(updates, batch_id), rules)

        return start(
            self._figures(facts),
            self.folder,
            upsert_and_refresh_alerts,
            every,
            self._settings,
        )

    def follow(
        self, warehouse: Warehouse, rules: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        def recompute_and_refresh_alerts(changes: DataFrame, batch_id: int) -> None:
            self._revise_alerts(self._recount(warehouse.root, changes, batch_id), rules)

        changes = warehouse.facts.changes()
        return start(
            changes, self.folder, recompute_and_refresh_alerts, every, _WHILE_LOADS_RUN
        )

    def _figures(self, facts: DataFrame, towers: DataFrame | None = None) -> DataFrame:
        active_towers = (
            F.size(F.collect_set("tower_key")).cast("long").alias("active_towers")
        )
        grouped = _with_usage_measures(facts).groupBy(
            clock.interval_start("event_ts").alias("run_start")
        )
        return alerts.traffic_metrics(
            grouped.agg(*measures.sums(), active_towers), "run_start"
        )

    def _revise_alerts(self, changed_days: list[date], rules: DataFrame) -> None:
        days = self.table.days()
        affected_days = {
            *changed_days,
            *(day for d in changed_days for day in days[bisect(days, d) :][:1]),
        }
        lookback_days = {
            day for d in affected_days for day in days[: bisect_left(days, d)][-1:]
        }
        alerts_df = alerts.raised_alerts(
            self.table.read_days(affected_days | lookback_days), rules, "run_start"
        )
        self.alerts.write_days(alerts_df, affected_days)
