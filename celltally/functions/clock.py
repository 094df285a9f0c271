"""Column expressions for UTC date and time arithmetic.

Spark's `date_trunc`, `hour` and `to_date` depend on the session time zone. These functions use
epoch seconds instead, so results are the same in any session.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from celltally.intervals import EPOCH, INTERVAL_SECONDS, merge_into_ranges, to_epoch

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
GRAIN_SECONDS = {"hour": HOUR_SECONDS, "day": DAY_SECONDS}

_MAX_SCAN_RANGES = 8


def timestamp_literal(dt: datetime) -> Column:
    return F.timestamp_seconds(F.lit(to_epoch(dt)))


def start_of_day(day: date, days_later: int = 0) -> Column:
    return F.timestamp_seconds(
        F.lit(((day - EPOCH.date()).days + days_later) * DAY_SECONDS)
    )


def _seconds_into_period(ts: Column | str, period_seconds: int) -> Column:
    return F.pmod(F.unix_seconds(ts), F.lit(period_seconds))


def floor_timestamp(ts: Column | str, period_seconds: int) -> Column:
    return F.timestamp_seconds(
        F.unix_seconds(ts) - _seconds_into_period(ts, period_seconds)
    )


def interval_start(ts: Column | str) -> Column:
    return floor_timestamp(ts, INTERVAL_SECONDS)


def hour_start(ts: Column | str) -> Column:
    return floor_timestamp(ts, HOUR_SECONDS)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY_SECONDS).cast("int"))


def hour_of_day(ts: Column | str) -> Column:
    return (_seconds_into_period(ts, DAY_SECONDS) / HOUR_SECONDS).cast("int")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    return iso_weekday(day) >= 6


def partition_values(run_start: str) -> dict[str, Column]:
    """Return an interval's zero-padded partition values, keyed by partition column."""
    minute = (_seconds_into_period(run_start, HOUR_SECONDS) / 60).cast("int")
    return {
        "date": utc_date(run_start).cast("string"),
        "hour": F.lpad(hour_of_day(run_start).cast("string"), 2, "0"),
        "minute": F.lpad(minute.cast("string"), 2, "0"),
    }


def partition_path(table: str, run_start: str) -> Column:
    """An interval's folder: `<table>/date=2024-03-01/hour=09/minute=20/`."""
    parts = partition_values(run_start).values()
    return F.format_string("%s/date=%s/hour=%s/minute=%s/", F.lit(table), *parts)


def format_run_start(run_start: str) -> Column:
    """An interval's start as `2024-03-01T09:20:00Z`."""
    return F.format_string("%sT%s:%s:00Z", *partition_values(run_start).values())


def within_days(ts: str, date_from: date | None, date_to: date | None) -> Column:
    """Test whether `ts` is in the inclusive UTC date range. Supports predicate pushdown."""
    lower_bound = (
        F.lit(True) if date_from is None else F.col(ts) >= start_of_day(date_from)
    )
    return (
        lower_bound
        if date_to is None
        else lower_bound & (F.col(ts) < start_of_day(date_to, days_later=1))
    )


def within_intervals(ts: str, run_starts: Collection[datetime]) -> Column:
    """Test whether the column `ts` falls in one of the given intervals.

    Adjacent intervals are merged into a few ranges, which Parquet can check against its statistics.
    If those ranges still contain gaps, an IN or NOT IN filter excludes them. It lists the intervals
    or the gaps, whichever are fewer, so the plan for years of regular loads is no larger than for
    one day. Both predicates are written as SQL because `isin` makes one JVM call per value.
    """
    if not run_starts:
        return F.lit(False)
    ranges = [
        tuple(map(to_epoch, bounds))
        for bounds in merge_into_ranges(run_starts, _MAX_SCAN_RANGES)
    ]
    range_sql = " OR ".join(
        f"{ts} >= timestamp_seconds({start}) AND {ts} < timestamp_seconds({end})"
        for start, end in ranges
    )
    requested_ids = {to_epoch(start) // INTERVAL_SECONDS for start in run_starts}
    id_ranges = [
        range(start // INTERVAL_SECONDS, end // INTERVAL_SECONDS)
        for start, end in ranges
    ]
    operator, filter_ids = "IN", requested_ids
    if sum(map(len, id_ranges)) < 2 * len(requested_ids):
        operator = "NOT IN"
        filter_ids = set().union(*id_ranges) - requested_ids
    if not filter_ids:
        return F.expr(range_sql)
    ids_sql = ", ".join(map(str, sorted(filter_ids)))
    return F.expr(
        f"({range_sql}) AND floor(unix_seconds({ts}) / {INTERVAL_SECONDS}) {operator} ({ids_sql})"
    )
