"""Filter the facts by a selection and aggregate them.

These are the only dashboard and report steps that read the fact table. Everything displayed is
derived from their much smaller aggregates.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.functions import clock, measures
from celltally.functions.frames import grouping_sets
from celltally.functions.sizes import fits_broadcast
from celltally.selection import (
    CUSTOMER_FIELDS,
    UNFILTERED,
    FIELD_COLUMNS,
    TOWER_FIELDS,
    Selection,
)
from celltally.sources.scratch import checkpointed
from celltally.sources.star import Star

TIME_COLUMNS = {"hour_utc": clock.hour_start, "event_date": clock.utc_date}
DATA_ONLY = Selection(event_type="data")

# Aggregation grains supported by `Rollup`.
BY_TOWER = ("tower_key", "subscriber_key")
BY_HOUR = ("hour_utc", "date_key", "event_type")
BY_SUBSCRIBER = ("subscriber_key", "event_type")

# Each dimension's filter fields and natural key, indexed by its surrogate key in the fact table.
_FIELDS = {"tower_key": TOWER_FIELDS, "subscriber_key": CUSTOMER_FIELDS}
_ID_COLUMNS = {"tower_key": "cell_tower_id", "subscriber_key": "subscriber_id"}


class Grouping(NamedTuple):
    """An aggregation spec: the selection to filter facts by and the columns to group them by."""

    selection: Selection
    columns: Sequence[str]

    def totals(self, star: Star) -> DataFrame:
        return usage_by(star, self.selection, *self.columns)


def selected_facts(star: Star, selection: Selection) -> DataFrame:
    """Return the facts that match the selection's date range and event types."""
    facts = star.facts_covering(selection.date_from, selection.date_to)
    return selection.keep(selection.keep_period(facts, "event_ts"), "event_type")


def selected_subscribers(star: Star, selection: Selection) -> DataFrame:
    return selection.keep(star.subscribers, *CUSTOMER_FIELDS)


def _get_dimension_columns(key: str, columns: Sequence[str]) -> list[str]:
    """Return the subset of `columns` that belongs to the dimension joined on `key`."""
    return [
        column for column in map(FIELD_COLUMNS.get, _FIELDS[key]) if column in columns
    ]


def _get_required_dimensions(
    star: Star, selection: Selection, columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the dimensions used by `selection` or `columns`, filtered and pruned, by join key."""
    dimensions = {}
    for key, fields in _FIELDS.items():
        dim_columns = _get_dimension_columns(key, columns)
        if dim_columns or selection.restricts(*fields):
            dimensions[key] = selection.keep(star.dimension(key), *fields).select(
                key, *dim_columns
            )
    return dimensions


def usage_rows(star: Star, selection: Selection, *columns: str) -> DataFrame:
    """Return the selected facts as usage rows (see `measures`), ready to group by `columns`.

    `columns` may include fact columns, `TIME_COLUMNS` or the column of any filter field. If a
    dimension is too large to broadcast, the facts are pre-aggregated by its join key to shrink the
    join and reduce skew from hot keys. One row may therefore represent many facts.
    """
    time_exprs = (
        truncate("event_ts").alias(name)
        for name, truncate in TIME_COLUMNS.items()
        if name in columns
    )
    df = selected_facts(star, selection).select(
        "*", *time_exprs, *measures.fact_usage()
    )
    dimensions = _get_required_dimensions(star, selection, columns)
    pending_keys = set(dimensions)
    for key, dimension in dimensions.items():
        if fits_broadcast(dimension):
            df = df.join(F.broadcast(dimension), key)
        else:
            group_keys = [
                column
                for column in df.columns
                if column in columns or column in pending_keys
            ]
            df = df.groupBy(*group_keys).agg(*measures.totals()).join(dimension, key)
        pending_keys.remove(key)
    return df


def usage_by(star: Star, selection: Selection, *columns: str) -> DataFrame:
    """Sum the selected facts by `columns`.

    If `columns` already identify individual towers or subscribers, the facts are grouped by the
    narrow surrogate key and the dimension attributes are joined after aggregation.
    """
    deferred_columns_by_key = {
        key: _get_dimension_columns(key, columns)
        for key, id_column in _ID_COLUMNS.items()
        if key in columns or id_column in columns
    }
    deferred_columns = set().union(*deferred_columns_by_key.values())
    keys = dict.fromkeys(
        [
            *deferred_columns_by_key,
            *(column for column in columns if column not in deferred_columns),
        ]
    )
    totals = usage_rows(star, selection, *keys).groupBy(*keys).agg(*measures.sums())
    for key, dim_columns in deferred_columns_by_key.items():
        if dim_columns:
            totals = totals.join(star.dimension(key).select(key, *dim_columns), key)
    return totals.drop(*(key for key in deferred_columns_by_key if key not in columns))


def usage_with_distinct_counts(
    star: Star, selection: Selection, *columns: str
) -> DataFrame:
    """Aggregate like `usage_by`, adding exact `active_towers` and `unique_subscribers` counts."""
    df = usage_rows(star, selection, *columns, "tower_key", "subscriber_key")
    return aggregate_with_distinct_counts(df, *columns)


def aggregate_with_distinct_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Sum usage rows by `columns`, counting their distinct towers and subscribers."""
    distinct_counts = (measures.active_towers(), measures.unique_subscribers())
    return df.groupBy(*columns).agg(*measures.sums(), *distinct_counts)


def distinct_counts_from_totals(totals: DataFrame, *columns: str) -> DataFrame:
    """Apply `aggregate_with_distinct_counts` to per-tower and per-subscriber grouping sets.

    Both sets cover the same facts, so only tower rows are summed to avoid double counting.
    """
    is_tower_row = F.isnotnull("tower_key")
    tower_measures = {
        name: F.when(is_tower_row, F.col(name)) for name in measures.ADDITIVE_COLUMNS
    }
    return aggregate_with_distinct_counts(totals.withColumns(tower_measures), *columns)


def hourly_usage(star: Star, selection: Selection = UNFILTERED) -> DataFrame:
    """Return totals per `hour_utc` and `event_type`."""
    return usage_by(star, selection, "hour_utc", "event_type")


def daily_usage(star: Star, selection: Selection = UNFILTERED) -> DataFrame:
    """Return totals per `date_key` and `event_type`, joined to the calendar dimension."""
    return usage_by(star, selection, "date_key", "event_type").join(
        star.calendar, "date_key"
    )


def tower_usage(star: Star, selection: Selection = UNFILTERED) -> DataFrame:
    """Return totals, `unique_subscribers` and dimension attributes for each tower with traffic."""
    df = usage_rows(star, selection, *BY_TOWER)
    totals = df.groupBy("tower_key").agg(
        *measures.totals(), measures.unique_subscribers()
    )
    return totals.join(star.towers, "tower_key")


def subscriber_usage(star: Star, selection: Selection = UNFILTERED) -> DataFrame:
    """Return totals, counts by type and dimension attributes for each subscriber with traffic."""
    return _aggregate_by_subscriber(star, usage_rows(star, selection, *BY_SUBSCRIBER))


def _aggregate_by_subscriber(star: Star, df: DataFrame) -> DataFrame:
    totals = df.groupBy("subscriber_key").agg(
        *measures.totals(), *measures.type_counts()
    )
    return totals.join(star.subscribers, "subscriber_key")


class Rollup:
    """The selected facts aggregated at several grains in one scan, for reuse across a report.

    The totals are computed eagerly and checkpointed. Each method requires the grain named in its
    docstring. The same scan can also compute `extras`: aggregations with their own grouping columns
    and selections over the same date range.
    """

    def __init__(
        self,
        star: Star,
        selection: Selection,
        *grains: Sequence[str],
        extras: Mapping[str, Grouping] | None = None,
    ):
        self.star = star
        self.selection = selection
        self._extras = extras or {}
        keys = list(dict.fromkeys(key for grain in grains for key in grain))
        key_sets = [*grains, *map(self._columns_of, self._extras)]
        df = self._rows_for_all(keys) if extras else usage_rows(star, selection, *keys)
        keys = list(dict.fromkeys(key for columns in key_sets for key in columns))
        totals = grouping_sets(df, key_sets).agg(*measures.totals())
        if BY_TOWER in grains:
            # Aggregate the (tower, subscriber) rows to one row per tower with a subscriber count.
            masked_subscriber_key = F.when(
                F.isnull("tower_key"), F.col("subscriber_key")
            )
            totals = (
                totals.withColumn("subscriber_key", masked_subscriber_key)
                .groupBy(*keys)
                .agg(*measures.totals(), F.count("*").alias("unique_subscribers"))
            )
        self._totals = checkpointed(totals)

    def _columns_of(self, extra: str) -> list[str]:
        return [f"{extra}_{column}" for column in self._extras[extra].columns]

    def _rows_for_all(self, keys: Sequence[str]) -> DataFrame:
        """Return all usage in the date range, nulling a grouping's keys outside its selection."""
        primary = Grouping(self.selection, keys)
        masked_columns = {}
        groupings = [
            (keys, primary),
            *((self._columns_of(name), extra) for name, extra in self._extras.items()),
        ]
        for aliases, (selection, source_columns) in groupings:
            predicate = selection.holds(*FIELD_COLUMNS)
            masked_columns |= {
                alias: F.when(predicate, F.col(source))
                for alias, source in zip(aliases, source_columns)
            }
        required_columns = {
            name
            for _, (selection, names) in groupings
            for name in (*names, *selection.columns())
        }
        return usage_rows(
            self.star, self.selection.only(), *required_columns
        ).withColumns(masked_columns)

    def extra(self, name: str) -> DataFrame:
        """Return the equivalent of `usage_by` for one of the `extras`."""
        columns = self._columns_of(name)
        totals = self._totals.select(*columns, *measures.ADDITIVE_COLUMNS).dropna(
            subset=columns
        )
        return totals.toDF(*self._extras[name].columns, *measures.ADDITIVE_COLUMNS)

    def towers(self) -> DataFrame:
        """Return the equivalent of `tower_usage`. Requires `BY_TOWER`."""
        return self._totals.join(self.star.towers, "tower_key")

    def hours(self) -> DataFrame:
        """Return the equivalent of `hourly_usage`. Requires `BY_HOUR`."""
        return self._totals.filter("hour_utc IS NOT NULL")

    def days(self, types: Selection = UNFILTERED) -> DataFrame:
        """Return totals for the selected event `types` with calendar columns. Requires `BY_HOUR`."""
        return types.keep(self.hours(), "event_type").join(
            self.star.calendar, "date_key"
        )

    def users(self, types: Selection = UNFILTERED) -> DataFrame:
        """Return `subscriber_usage` for the selected event `types`. Requires `BY_SUBSCRIBER`."""
        return _aggregate_by_subscriber(
            self.star, types.keep(self._totals, "event_type")
        )

    def overall(self) -> DataFrame:
        """Return the grand total row of `usage_with_distinct_counts`.

        Requires `BY_TOWER`, plus `BY_SUBSCRIBER` for the subscriber count.
        """
        return distinct_counts_from_totals(self._totals)
