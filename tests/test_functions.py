"""Test measures, UTC arithmetic and skew-safe joins."""

import math
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from celltally.functions import clock, measures
from celltally.functions.joins import join_dimension, apply_bloom_filter
from celltally.functions.sizes import repartition_if_small
from celltally.schemas import FACTS
from tests.support import (
    assert_same_frames,
    at,
    make_fact,
    make_df,
    collect_sorted_rows,
)


def test_ratios_round_half_up_exactly(spark):
    pairs = [
        (n, d)
        for n in (0, 1, 201, 1005, 2675, 10**14 + 5)
        for d in (3, 8, 60, 200, 1000)
    ]
    pairs.append((5 * 10**15 - 1, 10**18))
    ratio = measures.rounded_ratio(F.col("n"), F.col("d"), 2)
    actual = collect_sorted_rows(
        make_df(spark, "n bigint, d bigint", [*pairs, (7, 0)]), "n", "d", ratio
    )
    expected = [
        (n, d, math.floor(Fraction(100 * n, d) + Fraction(1, 2)) / 100)
        for n, d in pairs
    ]
    assert set(actual) == {*expected, (7, 0, None)}


def test_rate_percent_uses_decimal_rounding(spark):
    expected = [
        (0.0, 0.0),
        (0.00005, 0.01),
        (0.01005, 1.01),
        (0.01875, 1.88),
        (1 / 3, 33.33),
    ]
    rates_df = make_df(spark, "rate double", [(rate,) for rate, _ in expected])
    assert (
        collect_sorted_rows(rates_df, "rate", measures.rate_percent("rate")) == expected
    )


def test_byte_totals_may_exceed_64_bits(spark):
    facts_df = make_df(
        spark, FACTS, [make_fact(n, kind="data", size=2**62) for n in range(16)]
    )
    totals_df = facts_df.select(*measures.fact_usage()).agg(*measures.sums())
    assert collect_sorted_rows(
        totals_df, measures.total_bytes(), measures.data_gb()
    ) == [(5 * 2**64, 5 * 2**34)]


def test_pre_epoch_timestamps_are_truncated_in_utc(spark):
    timestamps_df = make_df(
        spark, "ts timestamp", [(datetime(1969, 12, 28, 23, 59, 59, 5, tzinfo=UTC),)]
    )
    truncated_df = timestamps_df.withColumn("run_start", clock.interval_start("ts"))
    day = clock.utc_date("ts")
    time_columns = (day, clock.iso_weekday(day), clock.hour_of_day("ts"))
    assert collect_sorted_rows(
        truncated_df, *time_columns, clock.partition_path("100%s", "run_start")
    ) == [(date(1969, 12, 28), 7, 23, "100%s/date=1969-12-28/hour=23/minute=50/")]


def test_within_intervals_handles_non_contiguous_intervals(spark):
    timestamps = [
        at(minutes, seconds) for minutes in range(0, 400, 10) for seconds in (0, 599)
    ]
    interval_starts = [at(minutes) for minutes in range(10, 400, 20)]
    timestamps_df = make_df(spark, "ts timestamp", zip(timestamps))
    actual = collect_sorted_rows(
        timestamps_df.filter(clock.within_intervals("ts", interval_starts))
    )
    assert actual == [(ts,) for index, ts in enumerate(timestamps) if index // 2 % 2]


@pytest.fixture
def skewed_rows(spark):
    """Return a DataFrame where a third of the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 1 THEN id % 500 END AS key"
    return spark.range(6000, numPartitions=32).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed_rows, limit_broadcasts, how):
    limit_broadcasts(-1)
    dimension_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    expected_df = skewed_rows.join(dimension_df, "key", how)
    assert_same_frames(
        join_dimension(skewed_rows, dimension_df, ["key"], how), expected_df
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed_rows, limit_broadcasts
):
    limit_broadcasts(-1)
    joined_df = join_dimension(skewed_rows, spark.range(500).toDF("key"), ["key"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_ids = [
            partition_id
            for key, partition_id in collect_sorted_rows(
                joined_df, "key", F.spark_partition_id()
            )
            if key == 0
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


@pytest.mark.parametrize(
    "limit, most_strays", [(24, 99_000), (24_000, 100), (-1, 99_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, limit_broadcasts, limit, most_strays
):
    limit_broadcasts(limit)
    df = spark.range(100_000).selectExpr("id", "md5(string(id)) AS key")
    filtered_df = apply_bloom_filter(df, df.filter("id < 1000"), "key")
    [(true_positives, false_positives)] = collect_sorted_rows(
        filtered_df.selectExpr("count_if(id < 1000)", "count_if(id >= 1000)")
    )
    assert true_positives == 1000 and false_positives <= most_strays


def test_only_small_inputs_are_repartitioned_to_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    small_df = spark.range(100_000 * parallelism, numPartitions=1)
    large_df = spark.range(10**12)
    assert repartition_if_small(small_df).rdd.getNumPartitions() == parallelism
    assert repartition_if_small(large_df) is large_df
