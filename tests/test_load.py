"""Test the ten-minute load, its recovery and the quality gate. Corrupt records are synthetic."""

import pytest
from pyspark.sql import functions as F

from celltally import Warehouse
from celltally.functions.sizes import MEBIBYTE
from celltally.operators import keys
from celltally.plans import schedule
from celltally.schemas import FACT_COLUMNS, FACTS, RUN_METRICS
from celltally.sources.facts import FactTable
from tests.support import (
    LONG_AGO,
    TOWERS,
    at,
    event_id,
    make_fact,
    make_df,
    make_log_rows,
    make_log_df,
    collect_sorted_rows,
)

STORED_FACTS = [
    make_fact(1, at(1)),
    make_fact(2, at(2)),
    make_fact(3, at(11)),
    make_fact(4, at(21)),
    make_fact(5, at(61)),
]
LINES = [
    *make_log_rows(0, 1, 10, duration_sec=7),
    (at(0), "garbage"),
    (at(10), ""),
    *make_log_rows(20, 20),
    *make_log_rows(20, 21, subscriber_id="SUB-999999"),
    (at(20), "more garbage"),
    *make_log_rows(30, 30),
    *make_log_rows(30, 30, event_id=event_id(30).upper()),
    *make_log_rows(40, 2),
    *make_log_rows(50, 50),
]
ALL_RUN_STARTS = [at(minutes) for minutes in range(0, 70, 10)]
EXPECTED_FACTS = [
    (event_id(1), 7),
    (event_id(4), 60),
    (event_id(5), 60),
    (event_id(10), 7),
    (event_id(50), 60),
]
EXPECTED_QUARANTINE = [(at(0), "garbage"), (at(10), ""), (at(20), "more garbage")]


@pytest.fixture
def warehouse(spark, make_warehouse):
    warehouse = make_warehouse(fact_usage_events=STORED_FACTS)
    warehouse.raw.land(make_log_df(spark, LINES))
    return warehouse


def assert_fully_loaded(warehouse, *extra_facts):
    facts = collect_sorted_rows(warehouse.facts.read(), "event_id", "duration_sec")
    assert facts == sorted([*EXPECTED_FACTS, *extra_facts])
    assert (
        collect_sorted_rows(warehouse.quarantine.read(), "run_start", "raw_record")
        == EXPECTED_QUARANTINE
    )


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


@pytest.fixture
def gated(spark, make_warehouse):
    existing_metrics = [(at(minutes), 1, 0, 0.0, 1, LONG_AGO) for minutes in (0, 10)]
    null_key_fact = (event_id(7), None, *make_fact(7, at(60))[2:])
    warehouse = make_warehouse(
        etl_interval_metrics=existing_metrics, fact_usage_events=[null_key_fact]
    )
    rows = [
        *make_log_rows(0, *range(100, 121)),
        (at(0), " "),
        *make_log_rows(10, *range(200, 219)),
        (at(10), "garbage"),
        (at(20), ""),
        *make_log_rows(30, 1, cell_tower_id="TWR-9999"),
        *make_log_rows(50, 2),
    ]
    warehouse.raw.land(make_log_df(spark, rows))
    return warehouse


def test_scheduled_load_is_idempotent_and_records_only_passing_runs(gated):
    for _ in range(2):
        assert collect_sorted_rows(
            schedule.load_and_gate(gated, ALL_RUN_STARTS[:6])
        ) == [
            (at(0), "passed", 21, 1, 21, 1 / 21),
            (at(10), "rate_too_high", 20, 1, 19, 0.05),
            (at(20), "no_facts", 0, 1, 0, 1.0),
            (at(30), "load_failed", 1, 0, 0, 0.0),
            (at(40), "no_input", 0, 0, 0, 1.0),
            (at(50), "passed", 1, 0, 1, 0.0),
        ]
        is_fresh = F.col("load_ts") > LONG_AGO
        metrics = collect_sorted_rows(
            gated.read(RUN_METRICS), "run_start", "fact_rows", is_fresh
        )
        assert metrics == [(at(0), 21, True), (at(10), 1, False), (at(50), 1, True)]
        assert gated.facts.read(ALL_RUN_STARTS[:6]).count() == 41


def test_large_scheduled_load_limits_bytes_parsed_per_task(
    bulky_warehouse, parsed_task_bytes
):
    run_starts = [at(minutes) for minutes in range(0, 130, 10)]
    outcomes_df = schedule.load_and_gate(bulky_warehouse, run_starts)
    expected = [("no_input", 0, 0)] + [("passed", 200, 200)] * 12
    assert (
        collect_sorted_rows(outcomes_df, "outcome", "raw_rows", "fact_rows") == expected
    )
    assert max(parsed_task_bytes) <= 16 * MEBIBYTE


def test_landing_limits_file_size_for_hot_interval_with_long_lines(
    spark, make_warehouse
):
    # Generate synthetic 10 kB lines totalling 50 MB per core.
    count = 5000 * spark.sparkContext.defaultParallelism
    raw_record = F.rpad(F.col("id").cast("string"), 10_000, "x" * 100).alias(
        "raw_record"
    )
    raw = make_warehouse().raw
    raw.land(spark.range(count).select(F.lit(at(0)).alias("run_start"), raw_record))
    file_counts_df = raw.read().groupBy(F.col("_metadata.file_path")).count()
    line_counts = [line_count for _, line_count in file_counts_df.collect()]
    assert sum(line_counts) == count
    assert max(line_counts) * 10_000 <= 36 * MEBIBYTE


def test_large_fact_write_limits_rows_per_file(spark, tmp_path):
    count = 600_000 * spark.sparkContext.defaultParallelism
    template_df = (
        make_df(spark, FACTS, [make_fact()])
        .drop("event_id")
        .withColumn("run_start", F.lit(at(0)))
    )
    ids_df = spark.range(count).select(F.col("id").cast("string").alias("event_id"))
    fact_table = FactTable(spark, str(tmp_path / "facts"))
    fact_table.replace_counted(
        ids_df.crossJoin(F.broadcast(template_df)), {at(0): count}
    )
    file_counts_df = fact_table.read().groupBy(F.col("_metadata.file_path")).count()
    row_counts = [row_count for _, row_count in file_counts_df.collect()]
    assert sum(row_counts) == count
    assert max(row_counts) <= 510_000
