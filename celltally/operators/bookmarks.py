"""Evaluate a table of saved selections in a single fact table scan.

Filters are evaluated on the dimensions rather than the facts. Each selection ID maps to one bit in
a 64-bit block, and each tower, subscriber and date interval gets a bitmask of the selections it
matches. A fact row matches the selections whose bit is set in all three of its masks.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions import clock, measures
from celltally.functions.frames import grouping_sets, explode_key_values
from celltally.functions.joins import join_dimension
from celltally.operators import network, runs, usage
from celltally.schemas import EVENT_TYPES
from celltally.selection import UNFILTERED
from celltally.session import run_concurrently
from celltally.sources.scratch import staged
from celltally.sources.star import Star

# Maps each filter list of a saved selection to the dimension column it filters.
_FILTER_LIST_COLUMNS = {
    "regions": "region",
    "towers": "cell_tower_id",
    "plans": "plan_type",
    "cities": "city",
    "subscribers": "subscriber_id",
}
_FIRST_DAY, _LAST_DAY = -(2**31), 2**31 - 1


class SavedSelections:
    """Saved selections with precomputed bitmasks for querying a star schema."""

    def __init__(self, star: Star, selections: DataFrame):
        self.star = star
        self.selections = selections
        indexed = selections.selectExpr(
            "*",
            "shiftright(selection_id, 6) AS block",
            "shiftleft(1L, int(selection_id & 63)) AS bit",
        )
        accepted = staged(_accepted_values(indexed), "accepted-values")
        self._stretches, self._towers, self._subscribers = run_concurrently(
            selections.sparkSession,
            [
                partial(_stretches, indexed),
                partial(_build_selection_masks, accepted, star.towers, "tower_key"),
                partial(
                    _build_selection_masks, accepted, star.subscribers, "subscriber_key"
                ),
            ],
        )

    def network_kpis(self) -> DataFrame:
        """Compute the network KPIs for every selection.

        Facts are aggregated by combined bitmask, so only the totals are exploded per selection.
        """
        df = self._with_day_masks(usage.usage_rows(self.star, UNFILTERED))
        for masks, key in (
            (self._towers, "tower_key"),
            (self._subscribers, "subscriber_key"),
        ):
            df = join_dimension(
                df, masks.withColumnRenamed("mask", "accepted_by"), [key, "block"]
            )
            df = df.withColumn("mask", F.expr("mask & accepted_by")).drop("accepted_by")
        groupings = [
            ["block", "mask", "tower_key"],
            ["block", "mask", "subscriber_key"],
        ]
        totals = _explode_selection_mask(
            grouping_sets(df, groupings).agg(*measures.sums())
        )
        counts = usage.distinct_counts_from_totals(totals, "selection_id")
        all_selections = self.selections.select("selection_id").join(
            counts, "selection_id", "left"
        )
        return network.network_kpis(all_selections, "selection_id")

    def headline_figures(self) -> DataFrame:
        """Return `network_kpis` plus active subscribers and the latest in-range quarantine rate."""
        active = self.star.subscribers.filter("is_active").join(
            self._subscribers, "subscriber_key"
        )
        active = _explode_selection_mask(active.groupBy("block", "mask").count())
        active = active.groupBy("selection_id").agg(
            F.sum("count").alias("active_subscribers")
        )

        trend = runs.quarantine_trend(self.star.run_metrics)
        latest_rate = F.max_by("quarantine_rate_pct", "interval_start").alias("rate")
        daily = trend.groupBy(clock.utc_date("interval_start").alias("day")).agg(
            latest_rate
        )
        # One entry for each recorded day, latest first.
        daily = daily.agg(
            F.sort_array(F.collect_list(F.struct("day", "rate")), asc=False)
        ).scalar()
        in_range = (
            "d -> d.day BETWEEN coalesce(date_from, d.day) AND coalesce(date_to, d.day)"
        )
        rates = self.selections.withColumn("days", daily).selectExpr(
            "selection_id",
            f"get(filter(days, {in_range}), 0).rate AS quarantine_rate_pct",
        )
        metrics = self.network_kpis().join(active, "selection_id", "left")
        return metrics.join(rates, "selection_id", "left")

    def _with_day_masks(self, df: DataFrame) -> DataFrame:
        """Replicate each row per `block` and add the `mask` for its event type and date.

        The date interval is found by binary search, unrolled so that it supports code generation.
        """
        df = join_dimension(df, self._stretches, ["event_type"])
        df = df.withColumns(
            {"day_no": F.unix_date(clock.utc_date("event_ts")), "at": F.lit(0)}
        )
        for step in (128, 64, 32, 16, 8, 4, 2, 1):
            has_started = F.get("starts", F.col("at") + step) <= F.col("day_no")
            df = df.withColumn(
                "at", F.col("at") + F.when(has_started, step).otherwise(0)
            )
        return df.withColumn("mask", F.get("masks", "at")).drop(
            "starts", "masks", "day_no", "at"
        )


def _explode_selection_mask(df: DataFrame) -> DataFrame:
    """Explode each row into one row per set bit of its mask, adding the `selection_id`."""
    return (
        df.withColumn("bit_no", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .filter("bit_get(mask, bit_no) = 1")
        .withColumn("selection_id", F.expr("block * 64 + bit_no"))
    )


def _stretches(selections: DataFrame) -> DataFrame:
    """Compute the start day and bitmask of each date interval, per block and event type.

    The date ranges of 64 selections split the timeline into at most 129 intervals.
    """
    is_unfiltered = F.zeroifnull(F.array_size("event_types")) == 0
    matches_type = is_unfiltered | F.array_contains("event_types", F.col("event_type"))
    period = F.struct(
        F.coalesce(F.unix_date("date_from"), F.lit(_FIRST_DAY)).alias("first"),
        F.coalesce(F.unix_date("date_to") + 1, F.lit(_LAST_DAY)).alias("after"),
        F.when(matches_type, F.col("bit")).otherwise(0).alias("bit"),
    )
    boundaries = F.concat(F.array(F.lit(_FIRST_DAY)), "periods.first", "periods.after")
    masks_sql = """transform(starts, day -> aggregate(periods, 0L,
        (mask, p) -> mask | if(p.first <= day AND day < p.after, p.bit, 0)))"""
    intervals = (
        selections.withColumn("event_type", F.explode(F.lit(list(EVENT_TYPES))))
        .groupBy("block", "event_type")
        .agg(F.collect_list(period).alias("periods"))
        .withColumn("starts", F.array_sort(F.array_distinct(boundaries)))
        .withColumn("masks", F.expr(masks_sql))
    )
    return staged(intervals.drop("periods"), "stretches")


def _accepted_values(selections: DataFrame) -> DataFrame:
    """Build a bitmap index from each filter value (`offer`, e.g. "city=Giza") to selection `bits`.

    Selections that don't filter on a column are indexed under the bare column name.
    """
    filters = {column: F.col(name) for name, column in _FILTER_LIST_COLUMNS.items()}
    return (
        selections.select(
            "block", "bit", explode_key_values(filters, "restricted", "listed")
        )
        .withColumn("value", F.explode_outer("listed"))
        .groupBy(
            "block",
            "restricted",
            F.concat_ws("=", "restricted", "value").alias("offer"),
        )
        .agg(F.bit_or("bit").alias("bits"))
    )


def _build_selection_masks(
    accepted: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Build a bitmask, per `dimension` row and block, of the selections matching on all columns."""
    columns = [
        column
        for column in _FILTER_LIST_COLUMNS.values()
        if column in dimension.columns
    ]
    value_keys = (F.concat(F.lit(f"{column}="), column) for column in columns)
    join_key = F.explode(F.array(*map(F.lit, columns), *value_keys)).alias("offer")
    matches = join_dimension(dimension.select(key, join_key), accepted, ["offer"])
    col_masks = (
        F.bit_or(F.when(F.col("restricted") == name, F.col("bits"))) for name in columns
    )
    mask = reduce(lambda a, b: a.bitwiseAND(b), col_masks).alias("mask")
    return staged(matches.groupBy(key, "block").agg(mask).filter("mask != 0"), "masks")
