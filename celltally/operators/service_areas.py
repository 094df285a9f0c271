"""Group towers into service areas based on subscriber transitions between them."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from celltally.functions.frames import sum_by_keys
from celltally.functions.joins import join_dimension
from celltally.sources.scratch import staged

MAX_MOVE_SECONDS = 3600
BUSY_SUBSCRIBER_EVENTS = 20_000

_SLICE_SECONDS = 60
_JUMPS_PER_PASS = 5
# Enough to converge on a chain of billions of towers.
_MAX_PASSES = 14


def _salt_skewed_subscribers(facts: DataFrame, skew_threshold: int) -> DataFrame:
    """Salt events with a `slice` column: the event minute for skewed subscribers, otherwise null."""
    event_counts = facts.groupBy("subscriber_key").count()
    skewed_keys = staged(
        event_counts.filter(F.col("count") > skew_threshold), "busy-subscribers"
    )
    events = facts.select("subscriber_key", "event_ts", "event_id", "tower_key")
    minute = F.floor(F.unix_seconds("event_ts") / _SLICE_SECONDS)
    return join_dimension(events, skewed_keys, ["subscriber_key"], "left").select(
        *events.columns, F.when(F.isnotnull("count"), minute).alias("slice")
    )


def _transition_tower_pair(window: WindowSpec) -> list[Column]:
    """Return the previous and current tower keys, sorted, or nulls if there is no transition."""
    micros = F.unix_micros("event_ts")
    prev_tower = F.lag("tower_key").over(window)
    within_max_gap = micros - F.lag(micros).over(window) <= MAX_MOVE_SECONDS * 1_000_000
    is_transition = within_max_gap & (prev_tower != F.col("tower_key"))
    endpoints = {"tower_a": F.least, "tower_b": F.greatest}
    return [
        F.when(is_transition, func("tower_key", prev_tower)).alias(name)
        for name, func in endpoints.items()
    ]


def count_tower_transitions(
    facts: DataFrame, skew_threshold: int = BUSY_SUBSCRIBER_EVENTS
) -> DataFrame:
    """Count transitions between each pair of towers, in either direction.

    A transition is two consecutive events of a subscriber on different towers, at most an hour
    apart. A single pass counts transitions within each time slice and captures its first and last
    events. These boundary events are then used to count transitions across slices.
    """
    slice_window = Window.partitionBy("subscriber_key", "slice").orderBy(
        "event_ts", "event_id"
    )
    is_first, is_last = (
        func("event_ts").over(slice_window).isNull() for func in (F.lag, F.lead)
    )
    event = F.struct(
        "subscriber_key", "slice", is_first.alias("opens"), "event_ts", "tower_key"
    )
    boundary = F.when(F.isnotnull("slice") & (is_first | is_last), event).alias("edge")
    transitions = _salt_skewed_subscribers(facts, skew_threshold).select(
        *_transition_tower_pair(slice_window), boundary
    )
    partial_counts = staged(
        transitions.groupBy(*transitions.columns).agg(F.count("*").alias("moves")),
        "moves",
    )

    boundary_window = Window.partitionBy("subscriber_key").orderBy(
        "slice", F.desc("opens")
    )
    boundary_events = partial_counts.filter("edge IS NOT NULL").select("edge.*")
    cross_slice = boundary_events.select(
        *_transition_tower_pair(boundary_window),
        F.col("opens").cast("long").alias("moves"),
    )
    totals = sum_by_keys(
        ["tower_a", "tower_b"], partial_counts.drop("edge"), cross_slice
    )
    return totals.filter("tower_a IS NOT NULL AND moves > 0")


def main_neighbors(transitions: DataFrame, towers: DataFrame) -> DataFrame:
    """Find each tower's neighbor with the most transitions, breaking ties by smallest id."""
    directed_edges = transitions.selectExpr(
        "stack(2, tower_a, tower_b, tower_b, tower_a) AS (tower_key, other_key)",
        "moves",
    )
    neighbor_ids = towers.selectExpr(
        "tower_key AS other_key", "cell_tower_id AS other_id"
    )
    top_neighbors = (
        directed_edges.join(neighbor_ids, "other_key")
        .groupBy("tower_key")
        .agg(
            F.min_by("other_id", F.struct(-F.col("moves"), "other_id")).alias(
                "main_neighbor"
            ),
            F.max("moves").alias("moves"),
        )
    )
    return towers.join(top_neighbors, "tower_key", "left").select(
        "cell_tower_id", "main_neighbor", F.zeroifnull("moves").alias("neighbor_moves")
    )


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Run one pointer-jumping pass, setting `arrived` on rows that have converged to a root."""
    next_hops = pointers.selectExpr("cell_tower_id AS target", "target AS beyond")
    for _ in range(_JUMPS_PER_PASS):
        pointers = pointers.join(next_hops, "target").withColumns(
            {"arrived": F.col("beyond") == F.col("target"), "target": F.col("beyond")}
        )
        pointers = pointers.drop("beyond")
    return staged(pointers, "area-pointers")


def _resolve_roots(pointers: DataFrame) -> DataFrame:
    """Resolve every `target` to its root. The distance covered grows exponentially with each pass."""
    for _ in range(_MAX_PASSES):
        pointers = _jump_pointers(pointers)
        if pointers.filter("NOT arrived").isEmpty():
            return pointers
    raise ValueError(
        "the links run in a circle, so they aren't those of main neighbors"
    )


def label_connected_components(neighbors: DataFrame) -> DataFrame:
    """Add `area_id` and `area_towers` for each connected component of the main-neighbor graph.

    Transition counts are symmetric and ties are broken by id, so every path ends at a pair of mutual
    neighbors or an isolated tower. The smaller id in such a pair becomes the root and points to
    itself. All other towers find their root by pointer jumping.
    """
    edges = staged(neighbors, "main-neighbors")
    second_hops = edges.selectExpr(
        "cell_tower_id AS main_neighbor", "main_neighbor AS answer"
    )
    tower = F.col("cell_tower_id")
    neighbor = F.col("main_neighbor")
    is_root = neighbor.isNull() | ((F.col("answer") == tower) & (tower < neighbor))
    pointers = edges.join(second_hops, "main_neighbor", "left").select(
        *edges.columns, F.when(is_root, tower).otherwise(neighbor).alias("target")
    )
    component_window = Window.partitionBy("target")
    return _resolve_roots(pointers).select(
        *edges.columns,
        F.min(tower).over(component_window).alias("area_id"),
        F.count("*").over(component_window).alias("area_towers"),
    )


def service_areas(facts: DataFrame, towers: DataFrame) -> DataFrame:
    """Return one row per tower with its main neighbor and service area."""
    return label_connected_components(
        main_neighbors(count_tower_transitions(facts), towers)
    )
