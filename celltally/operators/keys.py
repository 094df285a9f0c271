"""Resolve dimension keys for events, and detect unresolved keys and duplicate event ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltally.functions import clock
from celltally.functions.frames import any_of, names_where, rank_rows
from celltally.functions.joins import join_dimension, apply_bloom_filter
from celltally.functions.sizes import fits_broadcast, scale_shuffle_partitions
from celltally.schemas import FACT_COLUMNS, FACT_KEYS
from celltally.sources.scratch import staged
from celltally.sources.star import Star

DIMENSION_KEYS = {
    "subscriber": "subscriber_key",
    "tower": "tower_key",
    "date": "date_key",
}


def has_missing_key() -> Column:
    return any_of(map(F.isnull, FACT_KEYS))


def is_unresolved() -> Column:
    """Match valid records whose subscriber, tower or date is missing from its dimension."""
    return F.col("is_valid") & has_missing_key()


def _with_dimension_keys(events: DataFrame, star: Star) -> DataFrame:
    dimensions = {
        "cell_tower_id": star.towers.select("cell_tower_id", "tower_key"),
        "full_date": star.calendar.select("full_date", "date_key"),
        "subscriber_id": star.subscribers.select("subscriber_id", "subscriber_key"),
    }
    events = events.withColumn("full_date", clock.utc_date("event_ts"))
    for natural_key, dimension in dimensions.items():
        events = join_dimension(events, dimension, [natural_key], "left")
    return events.drop("full_date")


def resolve_keys(validated: DataFrame, star: Star) -> DataFrame:
    """Add the dimension surrogate keys and a lowercased `fact_id` to validated records.

    A surrogate key is null if its dimension has no matching row.
    """
    return _with_dimension_keys(validated, star).withColumn(
        "fact_id", F.lower("event_id")
    )


def as_facts(resolved: DataFrame) -> DataFrame:
    """Project valid records to the fact table schema, plus `run_start`."""
    facts = resolved.filter("is_valid").withColumn("event_id", F.col("fact_id"))
    return facts.select("run_start", *FACT_COLUMNS)


def one_fact_per_id(resolved: DataFrame) -> DataFrame:
    """Deduplicate resolved facts by interval and id, keeping the lowest `raw_record` by code point."""
    matched = resolved.filter(F.col("is_valid") & ~has_missing_key())
    return as_facts(
        rank_rows(matched, ["raw_record"], limit=1, within=["run_start", "fact_id"])
    )


def dimension_miss_counts(resolved: DataFrame) -> DataFrame:
    """Count valid records with a failed lookup, per interval and dimension."""
    is_valid = F.col("is_valid")
    return resolved.groupBy("run_start").agg(
        F.count_if(is_valid).alias("valid_rows"),
        *(
            F.count_if(is_valid & F.isnull(key)).alias(f"{name}_misses")
            for name, key in DIMENSION_KEYS.items()
        ),
        F.bool_or(is_unresolved()).alias("blocks_load"),
    )


def pending_lookups(resolved: DataFrame) -> DataFrame:
    """Count valid records by interval, also grouping unresolved ones by subscriber and tower id."""
    ids = (
        F.when(has_missing_key(), F.col(key)).alias(key)
        for key in ("subscriber_id", "cell_tower_id")
    )
    grouped = resolved.filter("is_valid").groupBy("run_start", *ids)
    return grouped.agg(F.count("*").alias("lines"), F.min("event_ts").alias("event_ts"))


def retry_lookups(pending: DataFrame, star: Star) -> DataFrame:
    """Retry `pending_lookups`, returning before and after unresolved counts per blocked interval."""

    def count_records_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("lines")).otherwise(0))

    was_unresolved = F.isnotnull("subscriber_id")
    by_interval = _with_dimension_keys(pending, star).groupBy("run_start")
    counts = by_interval.agg(
        F.sum("lines").alias("valid_rows"),
        count_records_if(was_unresolved).alias("unresolved_before"),
        count_records_if(was_unresolved & has_missing_key()).alias("unresolved_after"),
    )
    blocked = counts.filter("unresolved_before > 0")
    return blocked.withColumn("now_resolves", F.col("unresolved_after") == 0)


def unresolved_events(resolved: DataFrame) -> DataFrame:
    """Return valid records with unresolved keys, listing the dimensions that had no match."""
    missing = names_where({name: F.isnull(key) for name, key in DIMENSION_KEYS.items()})
    return resolved.filter(is_unresolved()).select(
        "run_start",
        "event_id",
        "subscriber_id",
        "cell_tower_id",
        "event_ts",
        missing.alias("missing_dimensions"),
        "raw_record",
    )


def candidate_event_ids(resolved: DataFrame) -> DataFrame:
    """Return the normalized `event_id` and the `run_start` of each valid record."""
    return resolved.filter("is_valid").selectExpr("fact_id AS event_id", "run_start")


def _stored_ids(facts: DataFrame) -> DataFrame:
    run_start = clock.interval_start("event_ts").alias("run_start")
    return facts.select(F.lower("event_id").alias("event_id"), run_start)


def contested_ids(resolved: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Find ids that would violate the fact primary key if valid records overwrote their intervals.

    An id conflicts if it occurs in multiple incoming records or is already stored in a different
    interval. A stored row in the same interval is not a conflict because it will be overwritten.

    Stored ids are Bloom-filtered during the scan to avoid shuffling the full history. The remaining
    ids and the incoming ones share a single aggregation, where map-side partial aggregation
    collapses hot keys. `resolved` is read twice.
    """
    incoming_ids = candidate_event_ids(resolved)
    existing_ids = _stored_ids(stored_facts)
    combined_ids = incoming_ids.withColumn("is_new", F.lit(True)).unionByName(
        apply_bloom_filter(existing_ids, incoming_ids, "event_id").withColumn(
            "is_new", F.lit(False)
        )
    )
    id_stats = combined_ids.groupBy("event_id").agg(
        F.count_if("is_new").alias("line_count"),
        F.count_if(~F.col("is_new")).alias("stored_count"),
        F.min("run_start").alias("first_interval"),
        F.max("run_start").alias("last_interval"),
    )
    return id_stats.filter(
        "line_count > 1 OR (line_count = 1 AND first_interval < last_interval)"
    )


def find_intervals_with_duplicate_ids(
    resolved: DataFrame, stored_facts: DataFrame, row_count: int = 0
) -> DataFrame:
    """Return the `run_start` of each interval with a conflicting id. May contain duplicates.

    Pass the `row_count` of `resolved` to scale shuffle partitions and keep task size bounded.
    """
    conflicts = contested_ids(resolved, stored_facts).select("event_id")
    duplicate_ids = staged(
        scale_shuffle_partitions(conflicts, row_count), "contested-ids"
    )
    incoming_ids = candidate_event_ids(resolved)
    if fits_broadcast(duplicate_ids):
        return incoming_ids.join(
            F.broadcast(duplicate_ids), "event_id", "left_semi"
        ).select("run_start")
    return (
        incoming_ids.distinct()
        .join(duplicate_ids, "event_id", "left_semi")
        .select("run_start")
    )


def winning_lines(valid_records: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Return the `line_no` to keep per id, preferring the earliest interval, then lowest `raw_record`.

    Records whose id is already stored in a different interval are excluded.
    """
    existing_ids = apply_bloom_filter(
        _stored_ids(stored_facts), candidate_event_ids(valid_records), "event_id"
    )
    interval_bounds = existing_ids.groupBy(F.col("event_id").alias("fact_id"))
    interval_bounds = interval_bounds.agg(
        F.min("run_start").alias("first_home"), F.max("run_start").alias("last_home")
    )
    candidates = join_dimension(
        valid_records, staged(interval_bounds, "stored-ids"), ["fact_id"], "left"
    ).filter("first_home IS NULL OR (first_home = run_start AND last_home = run_start)")
    first_record = F.min(F.struct("run_start", "raw_record", "line_no"))
    return (
        candidates.groupBy("fact_id")
        .agg(first_record["line_no"].alias("line_no"))
        .select("line_no")
    )
