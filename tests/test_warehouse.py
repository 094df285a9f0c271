"""Tests that load and query I/O stays bounded as the warehouse grows. Log lines are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from celltally import intervals
from celltally.functions import clock
from celltally.plans import repair, schedule
from celltally.schemas import RUN_METRICS
from celltally.sources import event_ids
from celltally.sources.tables import DailyTable
from tests.support import (
    LONG_AGO,
    at,
    get_data_file_mtimes,
    event_id,
    make_fact,
    make_df,
    make_log_rows,
    make_log_df,
    plan_of,
    collect_sorted_rows,
)

MONTHS_AGO, DAY = -200_000, 1440


def corrupt_data_files(directory):
    """Overwrite the directory's data files so that any attempt to read them fails."""
    for path in get_data_file_mtimes(directory):
        path.write_bytes(b"deliberately not Parquet")


def test_bucketed_id_index_is_not_shuffled_for_join(
    make_warehouse, monkeypatch, limit_broadcasts
):
    limit_broadcasts(-1)
    facts = make_warehouse(fact_usage_events=[make_fact(1)]).facts
    facts.ids.rebuild(facts.read(), buckets=3)
    monkeypatch.setattr(event_ids, "intervals_of", plan_of)
    plan = facts.ids.other_intervals(facts.read())
    plan_above_index_scan = plan.split("ShuffledHashJoin")[1].split(
        "Scan parquet spark_catalog"
    )[0]
    assert "Bucketed: true" in plan and "Exchange" not in plan_above_index_scan


def test_interval_predicate_merges_contiguous_ranges(spark):
    year_intervals = intervals.between(at(0), at(365 * DAY))
    gaps = year_intervals[7::2000]
    assert len(str(clock.within_intervals("ts", year_intervals))) < 200
    is_loaded = clock.within_intervals("ts", set(year_intervals).difference(gaps))
    assert len(str(is_loaded)) < 2000
    assert collect_sorted_rows(
        make_df(spark, "ts timestamp", zip(year_intervals)).filter(~is_loaded)
    ) == list(zip(gaps))


def test_recording_run_metrics_rewrites_only_affected_day_partition(
    spark, make_warehouse
):
    warehouse = make_warehouse(
        etl_interval_metrics=[(at(-DAY), 1, 0, 0.0, 1, LONG_AGO)]
    )
    warehouse.raw.land(
        make_log_df(spark, [*make_log_rows(0, 1), *make_log_rows(10, 2)])
    )
    metrics_path = warehouse.table(RUN_METRICS).path
    schedule.load_and_gate(warehouse, [at(0)])
    mtimes_before = get_data_file_mtimes(metrics_path)
    schedule.load_and_gate(warehouse, [at(10)])
    assert {
        path.parent.name
        for path in get_data_file_mtimes(metrics_path).keys() - mtimes_before
    } == {"day=2024-03-01"}
    assert collect_sorted_rows(warehouse.read(RUN_METRICS), "run_start") == [
        (at(-DAY),),
        (at(0),),
        (at(10),),
    ]


def test_daily_table_upserts_replaces_and_drops_empty_partitions(spark, tmp_path):
    schema = "run_start timestamp, n int"
    table = DailyTable(spark, str(tmp_path / "table"), schema)
    table.write(make_df(spark, schema, [(at(0), 1), (at(10), 2), (at(DAY), 3)]))
    assert table.merge(make_df(spark, schema, [(at(10), 4)]), ["run_start"]) == [
        date(2024, 3, 1)
    ]
    with pytest.raises(Exception, match="made up for the test"):
        failing_expr = F.col("n") + F.raise_error("made up for the test")
        table.write_days(table.read().withColumn("n", failing_expr), table.days())
    assert collect_sorted_rows(table.read()) == [(at(0), 1), (at(10), 4), (at(DAY), 3)]
    table.replace(make_df(spark, schema, []), [at(0), at(DAY)])
    assert collect_sorted_rows(table.read()) == [(at(10), 4)] and table.days() == [
        date(2024, 3, 1)
    ]


def test_repair_deduplicates_by_event_id_and_archives_duplicates(spark, make_warehouse):
    warehouse = make_warehouse(
        fact_usage_events=[
            make_fact(1, at(-DAY)),
            make_fact(2, at(10)),
            make_fact(9, at(20)),
        ]
    )
    rows = [
        *make_log_rows(0, 1, 2, 3, 3, 3),
        *make_log_rows(10, 2, 3, 4),
        *make_log_rows(20, 1),
        (at(20), "garbage"),
    ]
    warehouse.raw.land(
        make_log_df(spark, [*rows, *make_log_rows(30, 5, cell_tower_id="TWR-9999")])
    )
    with pytest.raises(ValueError, match="merge the dimension feeds first"):
        repair.repair_duplicates(warehouse, [at(0), at(30)])

    report_df = repair.repair_duplicates(warehouse, [at(0), at(10), at(20), at(-DAY)])
    assert collect_sorted_rows(report_df) == [
        (at(0), 5, 4, 0, 1),
        (at(10), 3, 1, 1, 2),
        (at(20), 1, 1, 1, 0),
    ]
    expected_facts = [(at(-DAY), 1), (at(0), 3), (at(10), 2), (at(10), 4)]
    assert collect_sorted_rows(warehouse.facts.read(), "run_start", "event_id") == [
        (run_start, event_id(number)) for run_start, number in expected_facts
    ]
    expected_duplicates = [
        *make_log_rows(0, 1, 2, 3, 3),
        *make_log_rows(10, 3),
        *make_log_rows(20, 1),
    ]
    assert collect_sorted_rows(
        warehouse.set_aside.read(), "run_start", "raw_record"
    ) == sorted(expected_duplicates)
