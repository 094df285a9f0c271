"""Tests that streams match batch results regardless of arrival order, batch size and restarts."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from celltally import Warehouse
from celltally.functions.sizes import MEBIBYTE
from celltally.queries import lines_sql, loading_sql, streams, streams_sql
from celltally.schemas import ALERT_RULES, FACTS, LOG_LINES, TOWERS
from celltally.sources.tables import read_table, stream_table
from celltally.streaming import dedupe, figures, ingest, runner
from tests import odd_network
from tests.support import (
    assert_matches_sql,
    at,
    get_data_file_mtimes,
    event_id,
    make_fact,
    make_df,
    make_log_rows,
    make_log_df,
    collect_sorted_rows,
    run_sql,
    write_file,
)


class FileStreamSource:
    """A file-based streaming source in which each delivered file becomes one micro-batch."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.folder = folder / "inbox"
        self.name = name
        self.files = 0

    def deliver(self, rows):
        self.files += 1
        path = self.folder / f"{self.name}.parquet/{self.files}.parquet"
        write_file(path, self.name, rows)
        return path

    def stream(self):
        return stream_table(
            self.spark, str(self.folder), self.name, maxBytesPerTrigger=1
        )


@pytest.fixture
def run_roughly(spark, tmp_path, monkeypatch):
    """Return a function that streams an edge-case table with restarts and an injected failure.

    Rows arrive in random order in three micro-batches, followed by an empty one. The stream stops
    after the first batch, then crashes after the second is written but before it is committed to
    the checkpoint, so that batch is replayed.
    """
    crashed_batch_ids = []

    def start_and_crash_once(stream, folder, handle_batch, *args):
        def handle_and_crash(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == 1 and not crashed_batch_ids:
                crashed_batch_ids.append(batch_id)
                raise OSError("a crash made up for the test")

        return runner.start(stream, folder, handle_and_crash, *args)

    for module in (dedupe, figures, ingest):
        monkeypatch.setattr(module, "start", start_and_crash_once)

    def run(name, start_query):
        source = FileStreamSource(spark, tmp_path, name)
        rows = odd_network.tables()[name]
        random.Random(3).shuffle(rows)
        source.deliver(rows[0::3])
        start_query(source.stream()).awaitTermination()
        source.deliver(rows[1::3])
        with pytest.raises(StreamingQueryException, match="made up"):
            start_query(source.stream()).awaitTermination()
        source.deliver(rows[2::3])
        source.deliver([])
        start_query(source.stream()).awaitTermination()

    return run


def test_ingest_writes_all_facts_quarantined_and_flagged_rows(
    spark, odd_tables, run_roughly
):
    warehouse = Warehouse.scratch(spark, odd_tables)
    run_roughly(LOG_LINES, lambda lines_df: ingest.ingest(lines_df, warehouse))

    facts_df = warehouse.facts.read_loaded().drop("load_ts")
    assert_matches_sql(facts_df, odd_tables, streams_sql.STREAM_USAGE_INGEST)
    rejected_df = warehouse.quarantine.read().select(
        "run_start_utc", "raw_record", "invalid_reasons"
    )
    assert_matches_sql(rejected_df, odd_tables, loading_sql.QUARANTINE_WRITE)
    flagged_df = warehouse.flagged.read().drop("raw_record")
    assert_matches_sql(flagged_df, odd_tables, lines_sql.UNRESOLVED_USAGE_EVENTS)

    affected_intervals = {run_start for run_start, _ in odd_network.tables()[LOG_LINES]}
    initial_rows = collect_sorted_rows(
        Warehouse.scratch(spark, odd_tables).facts.read(), "run_start", "event_id"
    )
    unaffected_rows = [row for row in initial_rows if row[0] not in affected_intervals]
    stored_rows = collect_sorted_rows(warehouse.facts.read(), "run_start", "event_id")
    assert stored_rows == sorted(
        unaffected_rows + collect_sorted_rows(facts_df, "run_start", "event_id")
    )


def test_ingest_detects_new_raw_files_and_rewrites_only_affected_intervals(
    spark, make_warehouse
):
    warehouse = make_warehouse()
    ingest.ingest_raw_logs(warehouse).awaitTermination()
    warehouse.raw.land(
        make_log_df(spark, [*make_log_rows(0, 1), *make_log_rows(10, 2)])
    )
    ingest.ingest_raw_logs(warehouse).awaitTermination()
    mtimes_before = get_data_file_mtimes(warehouse.facts.folder(at(10)))

    Path(warehouse.raw.folder(at(0)), "straggler.json").write_text(
        make_log_rows(0, 3)[0][1]
    )
    ingest.ingest_raw_logs(warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.facts.read(), "event_id") == [
        (event_id(n),) for n in (1, 2, 3)
    ]
    assert get_data_file_mtimes(warehouse.facts.folder(at(10))) == mtimes_before


def test_relanding_replaces_previously_ingested_lines(spark, make_warehouse):
    warehouse = make_warehouse()
    for rows in (make_log_rows(0, 1, 2), make_log_rows(0, 1, duration_sec=7)):
        warehouse.raw.land(make_log_df(spark, [*rows, (at(0), "garbage")]))
        ingest.ingest_raw_logs(warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.facts.read(), "event_id", "duration_sec") == [
        (event_id(1), 7)
    ]
    assert collect_sorted_rows(warehouse.quarantine.read(), "raw_record") == [
        ("garbage",)
    ]


def assert_one_intact_event_per_id(events_df, folder):
    expected_dtypes, candidates = run_sql(folder, streams_sql.DEDUPE_CANDIDATES)
    rows = collect_sorted_rows(events_df)
    assert events_df.dtypes == expected_dtypes and set(rows) <= set(candidates)
    assert [row[0] for row in rows] == sorted({row[0] for row in candidates})


def test_dedupe_state_persists_across_batches_and_restarts(
    spark, odd_tables, tmp_path, run_roughly
):
    events = dedupe.DeduplicatedEvents(spark, str(tmp_path / "events"))
    run_roughly(LOG_LINES, events.start)
    assert_one_intact_event_per_id(events.read(), odd_tables)


def test_dedupe_drops_redelivered_events(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, LOG_LINES)
    events = dedupe.DeduplicatedEvents(spark, str(tmp_path / "events"))
    for rows in (
        make_log_rows(100_000, 1, 1),
        [*make_log_rows(0, 1, duration_sec=9), *make_log_rows(0, 2)],
    ):
        source.deliver(rows)
        events.start(source.stream()).awaitTermination()
    actual = collect_sorted_rows(events.read(), "event_id", "duration_sec")
    assert actual == [(event_id(1), 60), (event_id(2), 60)]
    state_df = spark.read.format("statestore").load(f"{events.folder}/progress")
    assert state_df.schema["key"].dataType.names == ["event_id"]
    assert "subscriber_id" not in state_df.schema.simpleString()


def test_dedupe_on_sample_tables(spark, sample_tables):
    assert_one_intact_event_per_id(
        streams.stream_event_dedupe(spark, sample_tables), sample_tables
    )


def test_ten_minute_counts_include_each_fact_exactly_once(
    spark, odd_tables, tmp_path, run_roughly
):
    table = figures.TenMinuteCounts(spark, str(tmp_path / "counts"))
    run_roughly(FACTS, table.start)
    assert_matches_sql(table.read(), odd_tables, streams_sql.STREAM_TEN_MINUTE_COUNTS)


def test_stream_processes_files_regardless_of_age(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, FACTS)
    table = figures.TenMinuteCounts(spark, str(tmp_path / "counts"))
    source.deliver([make_fact(1)])
    table.start(source.stream()).awaitTermination()
    os.utime(source.deliver([make_fact(2)]), (1e9, 1e9))
    table.start(source.stream()).awaitTermination()
    assert collect_sorted_rows(table.read(), "event_count") == [(2,)]


def test_interval_quality_counts_each_line_exactly_once(
    spark, odd_tables, tmp_path, run_roughly
):
    table = figures.IntervalQuality(spark, str(tmp_path / "quality"))
    run_roughly(LOG_LINES, table.start)
    assert_matches_sql(table.read(), odd_tables, streams_sql.STREAM_INTERVAL_QUALITY)


def test_region_metrics_keep_exact_distinct_counts(
    spark, odd_tables, tmp_path, run_roughly
):
    table = figures.RegionMetrics(spark, str(tmp_path / "regions"))
    run_roughly(
        FACTS,
        lambda facts_df: table.start(facts_df, read_table(spark, odd_tables, TOWERS)),
    )
    assert_matches_sql(table.read(), odd_tables, streams_sql.STREAM_REGION_KPIS)


def test_alerts_are_raised_once(spark, odd_tables, tmp_path, run_roughly):
    monitor = figures.TrafficAlerts(spark, str(tmp_path / "alerts"))
    run_roughly(
        FACTS,
        lambda facts_df: monitor.start(
            facts_df, read_table(spark, odd_tables, ALERT_RULES)
        ),
    )
    assert_matches_sql(monitor.alerts.read(), odd_tables, streams_sql.STREAM_KPI_ALERTS)


def test_late_fact_moves_alert_to_earlier_interval(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, FACTS)
    monitor = figures.TrafficAlerts(spark, str(tmp_path / "a"))
    rules_df = make_df(spark, ALERT_RULES, [(1, "total_events", ">", 1.0)])

    source.deliver([make_fact(1, at(0)), make_fact(2, at(10)), make_fact(3, at(11))])
    monitor.start(source.stream(), rules_df).awaitTermination()
    assert collect_sorted_rows(monitor.alerts.read()) == [(1, at(10), 2.0)]

    source.deliver([make_fact(4, at(9, 59))])
    monitor.start(source.stream(), rules_df).awaitTermination()
    assert collect_sorted_rows(monitor.alerts.read()) == [(1, at(0), 2.0)]


def test_batch_rewrites_only_affected_day_and_next_day_alerts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, FACTS)
    folder = tmp_path / "watch"
    monitor = figures.TrafficAlerts(spark, str(folder), state_partitions=3)
    rules_df = make_df(spark, ALERT_RULES, [(1, "total_events", ">", 1.0)])
    source.deliver(
        [make_fact(n, at(1440 * day)) for n, day in enumerate((0, 1, 3, 3, 4, 5, 5))]
    )
    monitor.start(source.stream(), rules_df).awaitTermination()
    mtimes_before = get_data_file_mtimes(folder)

    source.deliver([make_fact(9, at(1440))])
    monitor.start(source.stream(), rules_df).awaitTermination()
    written_partitions = {
        (path.parts[-5], path.parent.name[-2:])
        for path in get_data_file_mtimes(folder).keys() - mtimes_before
    }
    assert (
        written_partitions == {("table", "02"), ("alerts", "02")}
        and mtimes_before.items() < get_data_file_mtimes(folder).items()
    )
    assert collect_sorted_rows(monitor.alerts.read(), "run_start") == [
        (at(1440),),
        (at(5 * 1440),),
    ]
    assert len(list(folder.glob("progress/state/0/[0-9]"))) == 3


def test_stream_does_not_modify_shared_session_config(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, FACTS)
    config_key = "spark.sql.shuffle.partitions"
    observed_configs = []
    source.deliver([make_fact()])

    def capture_config(batch_df, batch_id):
        batch_conf = batch_df.sparkSession.conf
        observed_configs.append(
            (
                batch_conf.get(config_key),
                spark.conf.get(config_key),
                batch_conf.get("spark.sql.session.timeZone"),
            )
        )

    runner.start(
        source.stream(), str(tmp_path), capture_config, None, {config_key: "3"}
    ).awaitTermination()
    assert observed_configs == [("3", "8", "Asia/Kathmandu")]


def test_large_batch_is_parsed_in_small_tasks(
    spark, tmp_path, make_warehouse, parsed_task_bytes
):
    warehouse = make_warehouse()
    source = FileStreamSource(spark, tmp_path, LOG_LINES)
    rng = random.Random(3)
    # Write 40 MB of poorly compressible random padding to a single file.
    source.deliver(
        [make_log_rows(0, n, padding=rng.randbytes(5000).hex())[0] for n in range(4000)]
    )
    ingest.ingest(source.stream(), warehouse).awaitTermination()
    assert collect_sorted_rows(warehouse.facts.read(), "event_id") == [
        (event_id(n),) for n in range(4000)
    ]
    assert max(parsed_task_bytes) <= 24 * MEBIBYTE


def test_ingest_scales_dedupe_shuffle_partitions_with_line_count(
    spark, tmp_path, make_warehouse, monkeypatch
):
    warehouse = make_warehouse()
    source = FileStreamSource(spark, tmp_path, LOG_LINES)
    partition_counts = []

    def spy_replace_counted(
        rows, sizes, original_replace=warehouse.facts.replace_counted
    ):
        partition_counts.append(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        original_replace(rows, sizes)

    monkeypatch.setattr(warehouse.facts, "replace_counted", spy_replace_counted)
    monkeypatch.setattr("celltally.functions.sizes._LINES_PER_SHUFFLE_TASK", 2)
    source.deliver(
        [*make_log_rows(0, *range(20)), *make_log_rows(0, *range(20), duration_sec=5)]
    )
    spark.sql("CREATE DATABASE elsewhere")
    spark.catalog.setCurrentDatabase("elsewhere")
    try:
        warehouse.facts.ensure_indexed()
        ingest.ingest(source.stream(), warehouse).awaitTermination()
    finally:
        spark.catalog.setCurrentDatabase("default")
        spark.sql("DROP DATABASE elsewhere")
    facts = collect_sorted_rows(warehouse.facts.read(), "event_id", "duration_sec")
    assert facts == [(event_id(n), 5) for n in range(20)]
    assert (
        partition_counts == ["20"]
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )
