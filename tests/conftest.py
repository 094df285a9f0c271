"""Shared fixtures for the Spark session and test datasets."""

import os
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from celltally import Star, Warehouse, build_session
from celltally.operators import validation
from tests import odd_network
from tests.support import (
    CALENDAR,
    SUBSCRIBERS,
    TOWERS,
    broadcast_limit,
    write_large_file,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with one task retry to mimic a cluster, and a non-UTC zone to expose time bugs."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*, 2]",
        {
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def limit_broadcasts(spark):
    """A function that sets the broadcast threshold for the rest of the test."""
    with ExitStack() as stack:
        yield lambda limit: stack.enter_context(broadcast_limit(spark, limit))


def _get_test_data_path(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_tables():
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_network.tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def odd_star(spark, odd_tables):
    return Star.from_folder(spark, odd_tables)


@pytest.fixture
def make_warehouse(spark, tmp_path):
    """A factory that creates a warehouse from small default dimensions and the given tables."""

    def create_warehouse(**tables):
        dimensions = {
            "dim_subscriber": SUBSCRIBERS,
            "dim_tower": TOWERS,
            "dim_date": CALENDAR,
        }
        base_dir = write_tables(tmp_path / "base", **(dimensions | tables))
        return Warehouse(spark, str(tmp_path / "warehouse"), base_dir)

    return create_warehouse


@pytest.fixture
def bulky_warehouse(make_warehouse):
    """A warehouse with 24 MB of raw files: 200 lines per interval over two hours."""
    warehouse = make_warehouse()
    for minutes in range(0, 120, 10):
        write_large_file(warehouse.raw, minutes)
    return warehouse


@pytest.fixture
def parsed_task_bytes(spark, monkeypatch):
    """Record the bytes parsed per task, with files split as if the input saturated all cores."""
    task_bytes = []

    def check_lines_spy(lines, check_lines=validation.check_lines):
        by_task = lines.select(
            F.spark_partition_id().alias("task"), "raw_record"
        ).groupBy("task")
        task_bytes.extend(
            size
            for _, size in by_task.agg(F.sum(F.octet_length("raw_record"))).collect()
        )
        return check_lines(lines)

    monkeypatch.setattr(validation, "check_lines", check_lines_spy)
    monkeypatch.setattr("celltally.functions.sizes._SMALLEST_SCAN_TASK_BYTES", 1)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield task_bytes
    spark.conf.unset("spark.sql.files.minPartitionNum")
