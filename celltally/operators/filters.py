"""Compute filter panel values and their event counts for a selection.

Each field's counts ignore the filter on that field, so its other values remain selectable.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celltally.functions.frames import (
    any_of,
    grouping_sets,
    create_literal_df,
    explode_key_values,
    sum_by_keys,
)
from celltally.operators.usage import Grouping, usage_rows
from celltally.schemas import EVENT_TYPES
from celltally.selection import CUSTOMER_FIELDS, FIELD_COLUMNS, TOWER_FIELDS, Selection
from celltally.sources.star import Star

LISTED_FIELDS = ("event_type", "region", "plan", "city")


def _is_value_selected(selection: Selection) -> Column:
    name = F.col("field_name")
    value = F.col("field_value")
    return any_of(
        (name == field) & value.isin(*selection.values(field))
        for field in LISTED_FIELDS
        if selection.values(field)
    )


def _distinct_field_values(star: Star, fields: Sequence[str]) -> list[DataFrame]:
    """Return DataFrames of all available values for `fields`, without deduplicating them."""
    event_types = create_literal_df(
        star.towers.sparkSession, "event_type string", zip(EVENT_TYPES)
    )
    columns = {field: FIELD_COLUMNS[field] for field in fields}
    frames = []
    for table in (event_types, star.towers, star.subscribers):
        if field_cols := {
            field: F.col(name)
            for field, name in columns.items()
            if name in table.columns
        }:
            values = explode_key_values(field_cols, "field_name", "field_value")
            frames.append(table.select(values, F.lit(1).alias("offers")))
    return frames


def _sum_events_by_value(
    star: Star, totals: DataFrame, count_exprs: Mapping[str, Column]
) -> DataFrame:
    """Sum event counts by field and value, keeping zero-count values for `LISTED_FIELDS`."""
    field_structs = (
        F.struct(
            F.lit(field).alias("field_name"),
            F.col(FIELD_COLUMNS[field]).alias("field_value"),
            count.alias("event_count"),
        )
        for field, count in count_exprs.items()
    )
    counts = sum_by_keys(
        ["field_name", "field_value"],
        totals.select(F.inline(F.array(*field_structs))),
        *_distinct_field_values(
            star, [field for field in count_exprs if field in LISTED_FIELDS]
        ),
    )
    is_listed = F.col("field_name").isin(*LISTED_FIELDS)
    is_visible = F.when(is_listed, F.col("offers")).otherwise(F.col("event_count")) > 0
    return counts.filter(is_visible & F.isnotnull("field_value")).drop("offers")


def build_filter_cube(
    selection: Selection, fields: Sequence[str] = LISTED_FIELDS
) -> Grouping:
    """Define the low-cardinality cube over `fields` used to compute their value counts."""
    return Grouping(
        selection.without(*fields), [FIELD_COLUMNS[field] for field in fields]
    )


def value_counts(
    star: Star,
    selection: Selection,
    fields: Sequence[str] = LISTED_FIELDS,
    cube: DataFrame | None = None,
) -> DataFrame:
    """Count events per value of the listed `fields` under all other filters, defaulting to 0.

    Facts are scanned once to aggregate `build_filter_cube`, unless a precomputed `cube` is given.
    A cube row contributes to a field's counts if it matches the filters on the other fields.
    """
    cube = build_filter_cube(selection, fields).totals(star) if cube is None else cube
    predicates = {field: selection.without(field).holds(*fields) for field in fields}
    return _sum_events_by_value(
        star, cube, {f: F.when(predicates[f], F.col("event_count")) for f in fields}
    )


def all_value_counts(star: Star, selection: Selection) -> DataFrame:
    """Compute `value_counts`, plus counts for towers and subscribers with traffic, in one scan.

    A cube over both tower and subscriber ids would be too large. Instead, grouping sets aggregate
    network fields under the customer filters, and customer fields under the network filters.
    """
    field_groups = {
        "network": ("event_type", *TOWER_FIELDS),
        "customer": CUSTOMER_FIELDS,
    }
    key_sets = [["event_type", "tower_key"], ["subscriber_key"]]
    rows = usage_rows(
        star, selection.only(), *key_sets[0], *key_sets[1], *selection.columns()
    )
    for group, fields in field_groups.items():
        matches_other_filters = selection.without(*fields).holds(*FIELD_COLUMNS)
        rows = rows.withColumn(
            group, F.when(matches_other_filters, F.col("event_count"))
        )
    totals = grouping_sets(rows, key_sets).agg(
        *(F.sum(group).alias(group) for group in field_groups)
    )
    for key in ("tower_key", "subscriber_key"):
        totals = totals.join(star.dimension(key), key, "left")
    count_exprs = {
        field: F.when(selection.without(field).holds(*fields), F.col(group))
        for group, fields in field_groups.items()
        for field in fields
    }
    return _sum_events_by_value(star, totals, count_exprs)


def value_states(
    star: Star, selection: Selection, cube: DataFrame | None = None
) -> DataFrame:
    """Return each listed value's event count and state: selected, possible or excluded."""
    is_selected = _is_value_selected(selection)
    is_possible = F.col("event_count") > 0
    state = (
        F.when(is_selected, "selected")
        .when(is_possible, "possible")
        .otherwise("excluded")
    )
    return value_counts(star, selection, cube=cube).withColumns(
        {"selected": is_selected, "possible": is_possible, "value_state": state}
    )


def selection_bars(star: Star, selection: Selection) -> DataFrame:
    """Return events by region and plan, and subscribers by city, scaled to each field's maximum."""
    event_counts = value_counts(star, selection, ("region", "plan"))
    city_counts = star.subscribers.groupBy(
        F.lit("city").alias("field_name"), F.col("city").alias("field_value")
    ).agg(F.count_if(selection.holds("plan", "subscriber")).alias("bar_value"))
    bars = event_counts.withColumnRenamed("event_count", "bar_value").unionByName(
        city_counts
    )
    max_value = F.max("bar_value").over(Window.partitionBy("field_name"))
    width = F.zeroifnull(F.try_divide(100 * F.col("bar_value"), max_value))
    return bars.withColumns(
        {"width_pct": width, "selected": _is_value_selected(selection)}
    )
