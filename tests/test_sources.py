"""Tests for interval-partitioned storage, versioned tables, CSV exports and scratch space."""

import gzip
import json
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from celltally.functions import clock
from celltally.plans import landing
from celltally.sources.logs import Quarantine, RawLogs
from celltally.sources.outputs import export_csv
from celltally.sources.scratch import CHECKPOINT_SETTING, new_scratch_path, staged
from celltally.sources.tables import VersionedTable
from tests.support import (
    at,
    get_data_file_mtimes,
    make_df,
    make_log_rows,
    make_log_line,
    make_log_df,
    plan_of,
    collect_sorted_rows,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Synthetic lines that are easily altered by a write/read round trip.
EDGE_CASE_LINES = [
    "",
    "",
    "  padded ",
    'a,"b"\\',
    "é中😀",
    "cr\rinside",
    "cr last\r",
    "x" * 200_000,
]


@pytest.fixture
def raw(spark, tmp_path):
    return RawLogs(spark, str(tmp_path / "raw logs"))


def test_landed_lines_round_trip_unchanged(spark, raw):
    rows = [(at(0), line) for line in EDGE_CASE_LINES] + [(at(900), "")]
    for _ in range(2):
        assert raw.land(make_log_df(spark, rows)) == [at(0), at(900)]
        assert collect_sorted_rows(raw.read()) == sorted(rows)
    assert set(
        collect_sorted_rows(raw.read_with_folders(), "date", "hour", "minute")
    ) == {
        ("2024-03-01", "09", "00"),
        ("2024-03-02", "00", "00"),
    }


def test_preserves_leading_byte_order_marks(spark, raw):
    rows = [
        (at(0), f"{BYTE_ORDER_MARK}a"),
        (at(0), "b"),
        (at(10), BYTE_ORDER_MARK),
        (at(10), f"{BYTE_ORDER_MARK}{BYTE_ORDER_MARK}c"),
    ]
    for _ in range(2):
        assert raw.land(make_log_df(spark, rows)) == [at(0), at(10)]
        assert collect_sorted_rows(raw.read()) == sorted(rows)


def test_raw_files_are_plain_gzip_text(spark, raw):
    raw.land(make_log_df(spark, [(at(20), "é")]))
    [path] = get_data_file_mtimes(f"{raw.path}/date=2024-03-01/hour=09/minute=20")
    assert gzip.decompress(path.read_bytes()) == "é\n".encode()


def test_relanding_overwrites_only_target_interval(spark, raw):
    raw.land(make_log_df(spark, [(at(0), "old"), (at(10), "other")]))
    mtimes_before = get_data_file_mtimes(raw.folder(at(10)))
    raw.land(make_log_df(spark, [(at(0), "new")]))
    assert collect_sorted_rows(raw.read()) == [(at(0), "new"), (at(10), "other")]
    assert get_data_file_mtimes(raw.folder(at(10))) == mtimes_before


def test_read_scans_only_requested_intervals(spark, raw):
    raw.land(make_log_df(spark, [(at(0), "a"), (at(20), "c")]))
    Path(raw.folder(at(10))).mkdir()
    Path(raw.folder(at(10)), "part-0.gz").write_bytes(b"deliberately not gzip")
    assert collect_sorted_rows(raw.read([at(0), at(20), at(5000)])) == [
        (at(0), "a"),
        (at(20), "c"),
    ]
    assert raw.intervals(among=[at(10), at(30)]) == [at(10)]


def test_partition_without_files_reads_as_empty(raw):
    Path(raw.folder(at(0))).mkdir(parents=True)
    assert (
        collect_sorted_rows(raw.read())
        == collect_sorted_rows(raw.read([at(0)]))
        == raw.intervals()
        == []
    )


def test_skewed_interval_is_written_by_multiple_tasks(spark, raw):
    raw.rows_per_file = 10_000
    skewed_run_start = F.when(
        F.col("id") % 3 > 0, clock.timestamp_literal(at(0))
    ).otherwise(clock.timestamp_literal(at(10)))
    df = spark.range(60_000, numPartitions=24)
    raw.land(
        df.select(
            skewed_run_start.alias("run_start"),
            F.col("id").cast("string").alias("raw_record"),
        )
    )
    writer_task_ids = {
        path.name.split("-")[1] for path in get_data_file_mtimes(raw.folder(at(0)))
    }
    assert len(writer_task_ids) >= 4
    assert collect_sorted_rows(
        raw.read().agg(F.count_distinct("raw_record"), F.count("*"))
    ) == [(60_000,) * 2]


def test_large_gzip_file_is_repartitioned(raw, monkeypatch):
    monkeypatch.setattr("celltally.functions.sizes._SMALLEST_SCAN_TASK_BYTES", 1)
    lines = [f"{number**7:x}" for number in range(200_000)]
    for minutes, content in ((0, "\n".join(lines)), (10, "small")):
        Path(raw.folder(at(minutes))).mkdir(parents=True)
        Path(raw.folder(at(minutes)), "part-0.gz").write_bytes(
            gzip.compress(content.encode(), 1)
        )
    actual = collect_sorted_rows(
        raw.read_for_parsing(), "raw_record", F.spark_partition_id()
    )
    assert [line for line, _ in actual] == sorted([*lines, "small"])
    assert len({partition_id for _, partition_id in actual}) > 2


def test_evenly_sized_raw_files_are_not_shuffled(spark, raw, monkeypatch):
    monkeypatch.setattr("celltally.functions.sizes._SMALLEST_SCAN_TASK_BYTES", 1)
    raw_record = F.md5(F.col("id").cast("string")).alias("raw_record")
    raw.land(
        spark.range(20_000).select(
            clock.timestamp_literal(at(0)).alias("run_start"), raw_record
        )
    )
    assert "Exchange" not in plan_of(raw.read_for_parsing([at(0)]))


def test_quarantine_stores_json_records_with_reasons_and_timestamp(spark, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path / "bad"))
    started_at = datetime.now(UTC)
    late_line = make_log_line(when=at(-10))
    landing.write_quarantine(
        make_log_df(spark, [(at(0), late_line), *make_log_rows(0, 2)]), quarantine
    )
    [path] = get_data_file_mtimes(quarantine.folder(at(0)))
    record = json.loads(gzip.decompress(path.read_bytes()))
    assert datetime.fromisoformat(record.pop("quarantine_ts")) >= started_at
    assert record == {
        "raw_record": late_line,
        "invalid_reasons": ["event_ts_outside_run_interval"],
        "run_start_utc": "2024-03-01T09:00:00Z",
    }


def test_clean_rerun_clears_only_its_quarantine_partition(spark, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path / "bad"))
    initial_rows = [(at(0), "a"), (at(10), "b"), (at(20), ""), (at(20), "")]
    landing.write_quarantine(make_log_df(spark, initial_rows), quarantine)
    landing.write_quarantine(
        make_log_df(spark, [*make_log_rows(0, 1), (at(10), "c")]), quarantine
    )
    actual = collect_sorted_rows(quarantine.read(), "run_start", "raw_record")
    assert actual == [(at(10), "c"), (at(20), ""), (at(20), "")]


def test_resplit_moves_only_later_lines_within_same_hour(spark, raw, tmp_path):
    lines = [
        make_log_line(1, at(9)),
        make_log_line(2, at(25)),
        make_log_line(3, at(29), sms_count=1),
        make_log_line(4, at(60)),
        "?",
    ]
    raw.land(
        make_log_df(
            spark,
            [*((at(0), line) for line in lines), (at(10), make_log_line(5, at(30)))],
        )
    )
    mtimes_before = get_data_file_mtimes(raw.path)
    first_target, second_target = (
        RawLogs(spark, str(tmp_path / name)) for name in ("once", "twice")
    )

    counts_df = landing.resplit_hourly_files(raw.read(), first_target)
    assert collect_sorted_rows(counts_df) == [
        (at(0), 3, 0, 1),
        (at(10), 1, 0, 0),
        (at(20), 2, 2, 1),
    ]
    assert collect_sorted_rows(
        first_target.read(), "raw_record"
    ) == collect_sorted_rows(raw.read(), "raw_record")
    assert set(
        collect_sorted_rows(
            landing.resplit_hourly_files(first_target.read(), second_target), "moved_in"
        )
    ) == {(0,)}
    with pytest.raises(ValueError):
        landing.resplit_hourly_files(raw.read(), raw)
    assert get_data_file_mtimes(raw.path) == mtimes_before


def test_failed_write_leaves_versioned_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), "id bigint")
    assert not table.exists() and collect_sorted_rows(table.read()) == []
    table.write(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.write(
            spark.range(1).selectExpr("id + raise_error('made up for the test') AS id")
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.write(table.read().selectExpr("id + 5 AS id"))
    assert collect_sorted_rows(table.read()) == [(5,), (6,)]


def test_csv_export_quotes_all_fields_and_sorts_by_rank(spark, tmp_path):
    rows = [(2, 'say "hi", é', None), (1, " x ", 0.1 + 0.2)]
    export_csv(
        make_df(spark, "rank_no int, city string, mb double", rows),
        str(tmp_path / "csv"),
    )
    [path] = get_data_file_mtimes(tmp_path / "csv")
    assert path.read_text("utf-8").splitlines() == [
        '"rank_no","city","mb"',
        '"1"," x ","0.30000000000000004"',
        '"2","say ""hi"", é",""',
    ]


def test_csv_export_round_trips_unchanged(spark, tmp_path):
    values = [
        *EDGE_CASE_LINES,
        "two\nlines",
        "crlf\r\nline",
        '"',
        '""',
        "#hash",
        "null",
        "\\",
    ]
    rows = [
        (value, datetime(2024, 2, 2, 1, 2, 3, 456789, tzinfo=UTC)) for value in values
    ]
    exported_df = export_csv(
        make_df(spark, "city string, ts timestamp", rows), str(tmp_path / "csv")
    )
    assert collect_sorted_rows(exported_df) == sorted(rows)


def test_csv_export_raises_if_directory_exists(spark, tmp_path):
    with pytest.raises(AnalysisException):
        export_csv(spark.range(1), str(tmp_path))


def test_scratch_data_is_written_to_shared_checkpoint_directory(spark):
    [path] = staged(spark.range(1, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get(CHECKPOINT_SETTING) in path


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )
