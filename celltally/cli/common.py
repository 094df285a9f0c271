"""Shared helpers for CLI commands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from celltally.schemas import ALERT_RULES, SCHEMAS
from celltally.sources.outputs import row_to_json
from celltally.sources.warehouse import Warehouse

Command = Callable[[SparkSession, Namespace], int | None]


def add_command(
    subparsers, name: str, handler: Command, warehouse: bool = True
) -> ArgumentParser:
    """Register `handler` as a subcommand, using its docstring as the help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    if warehouse:
        parser.add_argument("warehouse", help="the warehouse's root folder")
        parser.add_argument(
            "--base", help="a folder of tables to start from; it is remembered"
        )
    return parser


def add_date_range_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--from", dest="date_from", help="the first UTC day, like 2024-02-05"
    )
    parser.add_argument("--to", dest="date_to", help="the last UTC day")


def add_trigger_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help='such as "10 minutes"; by default it stops when caught up'
    )


def open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.base)


def read_rules(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS[ALERT_RULES]).parquet(args.rules)


def print_rows(df: DataFrame) -> None:
    """Print a small result, such as one row per interval, as JSON lines."""
    for (json_line,) in df.select(row_to_json()).toLocalIterator():
        print(json_line)
