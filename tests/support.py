"""Builders of small tables, and comparisons of results. All rows here are made up for the tests."""

import gzip
import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from celltally.schemas import LOG_LINES, SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

START = datetime(2024, 3, 1, 9, 0, tzinfo=UTC)
LONG_AGO = datetime(2024, 1, 1, 0, 0, 0, 123456, tzinfo=UTC)


def at(minutes=0, seconds=0):
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(minutes=minutes, seconds=seconds)


def event_id(number):
    return f"abcdef00-0000-4000-8000-{number:012x}"


def date_key(day):
    return int(day.strftime("%Y%m%d"))


def calendar(start_date, days):
    dates = (start_date + timedelta(days=offset) for offset in range(days))
    return [
        (date_key(d), d, d.year, d.month, d.day, d.isoweekday(), d.isoweekday() > 5)
        for d in dates
    ]


SUBSCRIBERS = [
    (101, "SUB-000001", "prepaid", "Velmora", date(2020, 1, 1), True),
    (102, "SUB-000002", "business", "Tarnwyck", date(2021, 1, 1), False),
]
TOWERS = [(11, "TWR-0001", "North", 10.0, 20.0), (12, "TWR-0002", "South", 11.0, 21.0)]
CALENDAR = calendar(date(2024, 1, 25), 45)


def make_log_line(number=1, when=START, **overrides):
    """Build a valid JSON log line for a one-minute call, then apply any field `overrides`."""
    record = {
        "event_id": event_id(number),
        "subscriber_id": "SUB-000001",
        "event_type": "voice",
        "cell_tower_id": "TWR-0001",
        "event_ts": when.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "duration_sec": 60,
    }
    return json.dumps(record | overrides, ensure_ascii=False)


def make_log_rows(minutes, *numbers, **overrides):
    """Build one log row per event number, all in the interval `minutes` after `START`."""
    return [
        (at(minutes), make_log_line(number, at(minutes, 5), **overrides))
        for number in numbers
    ]


def make_fact(number=1, when=START, subscriber=101, tower=11, kind="voice", size=60):
    metrics = {
        "voice": (size, None, None, None),
        "sms": (None, size, None, None),
        "data": (None, None, size and size // 4, size),
    }
    keys = (subscriber, tower, date_key(when))
    return (event_id(number), *keys, when, kind, *metrics[kind], LONG_AGO)


def make_arrow_table(schema, rows):
    columns = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from `rows`; `schema` is a table name or a DDL string."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def make_log_df(spark, rows):
    return make_df(spark, LOG_LINES, rows)


def write_file(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)


def write_tables(folder, **tables):
    """Write every table to `folder` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        write_file(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_large_file(raw_logs, minutes):
    """Write a 2 MB gzip file of 200 valid, padded log lines for one interval."""
    rows = make_log_rows(
        minutes, *range(200 * minutes, 200 * minutes + 200), padding="x" * 10_000
    )
    path = Path(raw_logs.folder(at(minutes)), "part-0.gz")
    path.parent.mkdir(parents=True)
    path.write_bytes(gzip.compress("\n".join(line for _, line in rows).encode(), 0))


@contextmanager
def broadcast_limit(spark, limit):
    conf_key = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(conf_key)
    spark.conf.set(conf_key, str(limit))
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous)


def get_data_file_mtimes(folder):
    """Map each data file under `folder` to its modification time in nanoseconds."""
    paths = (path for path in Path(folder).rglob("part-*") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in paths}


def plan_of(result):
    sql_utils = result.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(result._jdf.queryExecution(), "formatted")


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return tuple(value) if isinstance(value, list) else value


def collect_sorted_rows(result, *columns):
    """Collect a DataFrame's rows as sorted tuples, with timestamps in UTC."""
    rows = result.select(*columns or "*").collect()
    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=nulls_first)


def nulls_first(row):
    return [(value is not None, value) for value in row]


def _spark_type(duckdb_type):
    name = str(duckdb_type).lower()
    return {"varchar": "string", "integer": "int", "varchar[]": "array<string>"}.get(
        name, name
    )


def run_sql(folder, statement):
    """Query the tables in `folder` with DuckDB; return (column, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        cursor = connection.execute(statement)
        columns = [
            (name, _spark_type(duckdb_type))
            for name, duckdb_type, *_ in cursor.description
        ]
        rows = cursor.fetchall()

    def localize_utc(value):
        return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value

    return columns, [
        tuple(_normalize_value(localize_utc(value)) for value in row) for row in rows
    ]


def assert_same_rows(actual, expected):
    """Compare rows as multisets, rounding floats since quotients may differ in the last digits."""

    def to_multiset(rows):
        return Counter(
            tuple(float(f"{v:.13g}") if isinstance(v, float) else v for v in row)
            for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"extra: {extra[:3]}\nmissing: {missing[:3]}"


def assert_matches_sql(result, folder, statement):
    columns, expected = run_sql(folder, statement)
    assert result.dtypes == columns, f"{result.dtypes} are not {columns}"
    assert_same_rows(collect_sorted_rows(result), expected)


def assert_same_frames(actual, expected):
    assert actual.dtypes == expected.dtypes
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))
