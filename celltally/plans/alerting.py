"""Evaluate alert rules against a selection's headline metrics and persist their state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltally.operators import alerts, compare
from celltally.selection import UNFILTERED, Selection
from celltally.sources.star import Star
from celltally.sources.tables import VersionedTable

_SCHEMA = (
    "rule_id bigint, selection string, observed double, triggered boolean, fired boolean, "
    "checked_at timestamp"
)


class AlertMonitor:
    """Persists each rule's latest value and state in `folder` to avoid duplicate alerts."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, _SCHEMA)

    def check(
        self, star: Star, rules: DataFrame, selection: Selection = UNFILTERED
    ) -> DataFrame:
        """Evaluate all rules and return those newly triggered since the previous check."""
        metrics = compare.headline_figures(star, selection).select(
            F.lit(selection.describe()).alias("selection"), *alerts.HEADLINE_METRICS
        )
        previous_states = self.states().selectExpr(
            "rule_id", "triggered AS held_before"
        )
        checks = alerts.evaluate_rules(metrics, rules, "selection").join(
            previous_states, "rule_id", "left"
        )
        fired = F.col("triggered") & ~F.col("held_before").eqNullSafe(True)
        checks = checks.withColumns(
            {"fired": fired, "checked_at": F.current_timestamp()}
        )
        self._table.write(checks.drop("held_before"))
        return self.states().filter("fired")

    def states(self) -> DataFrame:
        """Return the state of every rule as of the latest check."""
        return self._table.read()
