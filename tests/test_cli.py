"""End-to-end CLI tests, from warehouse initialization to reports. The log files are synthetic."""

import gzip
import json
from datetime import UTC, date, datetime

import pytest

from celltally.cli import main
from celltally.schemas import SUBSCRIBER_FEED
from celltally.streaming.figures import HourlyTraffic, TrafficAlerts
from tests.support import at, get_data_file_mtimes, make_log_line, write_file

MORNING = datetime(2026, 7, 14, 9, 0, tzinfo=UTC)
FIRST = "2026-07-14T09:00:00Z"
SECOND = "2026-07-14T09:10:00Z"


@pytest.fixture
def run(spark, capsys):
    """Return a helper that runs a command, checks its exit status and parses its JSON output."""

    def run_command(*arguments, status=0):
        assert main([str(argument) for argument in arguments]) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_new_warehouse_end_to_end(spark, run, tmp_path):
    root = tmp_path / "warehouse"
    logs = tmp_path / "logs.json.gz"
    feed = tmp_path / "feed.parquet"
    lines = [
        make_log_line(1, MORNING),
        make_log_line(2, MORNING, subscriber_id="SUB-700000"),
    ]
    logs.write_bytes(gzip.compress("\n".join(lines).encode()))
    write_file(
        feed,
        SUBSCRIBER_FEED,
        [(1, "SUB-700000", "prepaid", "Giza", date.today(), True)],
    )
    run("init", root, "--seed")
    run("land", root, FIRST, logs)

    [blocked] = run("load", root, FIRST, "--job-id", "first-try", status=1)
    assert blocked["status"] == "dimension_miss"
    assert run("resume", root, "first-try") == []
    hours = [f"2026-07-14T{hour:02}:00:00Z" for hour in range(12)]
    assert len(run("gate", root, *hours, status=1)) == 3 * len(hours)
    run("audit", root, FIRST, SECOND, tmp_path / "audit")
    assert (
        spark.read.parquet(str(tmp_path / "audit/unresolved_events.parquet")).count()
        == 1
    )

    [retried] = run(
        "merge-feeds", root, "--subscriber-feed", feed, "--retry", FIRST, SECOND
    )
    assert retried["now_resolves"] and len(run("gate", root, FIRST)) == 3
    [reloaded] = run("backfill", root, "--last-hour", FIRST, "--hours", 1)
    assert reloaded["deleted_fact_rows"] == reloaded["inserted_fact_rows"] == 2
    assert [row["outcome"] for row in run("schedule", root, "--start", FIRST)] == [
        "passed"
    ]
    assert [row["outcome"] for row in run("schedule", root, status=1)] == ["no_input"]

    run("stream", root)
    run("reindex", root, "--buckets", 2)
    run("watch", "hourly-traffic", root, tmp_path / "live")
    assert HourlyTraffic(spark, str(tmp_path / "live")).read().first().event_count == 2
    assert [row["raw_rows"] for row in run("resplit", root, tmp_path / "resplit")] == [
        2
    ]
    [cross_row] = run(
        "cross", root, "--measure", "voice_minutes", "--from", "2026-07-14"
    )
    assert (cross_row["dimension_value"], cross_row["metric_value"]) == ("South", 2.0)
    run("summarize", root)
    assert run("reach", root, "--region", "South") == [
        {"event_count": 2, "approx_subscribers": 2}
    ]


def test_retry_reports_duplicate_id_and_repair_loads_interval(
    run, make_warehouse, tmp_path
):
    root = make_warehouse().root
    logs = tmp_path / "logs.json"
    feed = tmp_path / "feed.parquet"
    logs.write_text("\n".join([make_log_line(subscriber_id="SUB-700000")] * 2))
    write_file(
        feed,
        SUBSCRIBER_FEED,
        [(1, "SUB-700000", "prepaid", "Giza", date.today(), True)],
    )
    start, end = at(0).isoformat(), at(10).isoformat()
    run("land", root, start, logs)
    [retried] = run(
        "merge-feeds", root, "--subscriber-feed", feed, "--retry", start, end, status=1
    )
    assert (retried["now_resolves"], retried["status"]) == (True, "duplicate_id")
    [repaired] = run("repair", root, start)
    assert repaired["inserted_fact_rows"] == repaired["set_aside_rows"] == 1


def test_analysis_commands_on_existing_tables(spark, run, odd_tables, tmp_path):
    warehouse_args = (tmp_path / "warehouse", "--base", odd_tables)
    filter_args = ("--region", "North", "--region", "South", "--event-type", "sms")

    states = run("filters", *warehouse_args, *filter_args)
    assert {row["field_value"] for row in states if row["selected"]} == {
        "North",
        "South",
        "sms",
    }
    assert (
        run("drill", *warehouse_args, "service", *filter_args)[0]["dimension_value"]
        == "sms"
    )
    assert [hit["field_value"] for hit in run("search", *warehouse_args, "shore")] == [
        "Offshore"
    ]
    assert (
        len(
            run("search", *warehouse_args, "sub", "--field", "subscriber", "--limit", 2)
        )
        == 2
    )
    assert len(run("search", *warehouse_args, "sub", "--limit", 13)) == 13
    run("cross", *warehouse_args, "--split", "subscriber", "--csv", tmp_path / "cross")
    assert spark.read.csv(str(tmp_path / "cross"), header=True).first().row_no == "1"

    run(
        "report",
        *warehouse_args,
        "network",
        tmp_path / "report",
        "--grain",
        "day",
        *filter_args,
    )
    assert spark.read.parquet(str(tmp_path / "report/regions.parquet")).count() == 2
    run("export", *warehouse_args, "summary", tmp_path / "summary", *filter_args)
    [summary_path] = get_data_file_mtimes(tmp_path / "summary")
    assert '"event_type: sms; region: North, South"' in summary_path.read_text()
    run("query", "top_towers", odd_tables, tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_batch_and_streaming_alerts(spark, run, odd_tables, tmp_path):
    rules = f"{odd_tables}/alert_rules.parquet"
    batch_alerts = run(
        "alerts",
        tmp_path / "warehouse",
        rules,
        "--base",
        odd_tables,
        "--to",
        "2024-02-02",
    )
    assert [alert["rule_id"] for alert in batch_alerts].count(5) == 1
    stateful_args = (
        "alerts",
        tmp_path / "warehouse",
        rules,
        "--state",
        tmp_path / "states",
    )
    assert run(*stateful_args) and not run(*stateful_args)
    run("watch", "traffic-alerts", odd_tables, tmp_path / "watch")
    streaming_alerts_df = TrafficAlerts(spark, str(tmp_path / "watch")).alerts.read()
    assert streaming_alerts_df.filter("rule_id = 5").count() == 1


@pytest.mark.parametrize(
    "command, arguments",
    [
        ("load", ["2026-07-14T09:05:00Z"]),
        ("load", ["2026-07-14T09:00:00+02:00"]),
        ("cross", ["--split", "region"]),
        ("filters", ["--tower", "7"]),
        ("filters", ["--base", "/no/such/tables"]),
        ("report", ["full", "nowhere", "--pinned", '{"colour": "red"}']),
    ],
)
def test_invalid_arguments_exit_with_status_two(run, tmp_path, command, arguments):
    with pytest.raises(SystemExit) as exc_info:
        run(command, tmp_path, *arguments)
    assert exc_info.value.code == 2


def test_watch_rejects_folder_without_tables(run, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("watch", "ten-minute-counts", tmp_path, tmp_path / "live")
