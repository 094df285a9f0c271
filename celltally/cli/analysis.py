"""Commands that run analytical queries on a warehouse, filtered by a selection."""

import json
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from celltally.cli.common import (
    Command,
    add_command,
    add_date_range_arguments,
    open_warehouse,
    print_rows,
    read_rules,
)
from celltally.functions.clock import GRAIN_SECONDS
from celltally.operators import (
    alerts,
    cross,
    customers,
    filters,
    network,
    search,
    sketches,
    usage,
)
from celltally.plans import reports
from celltally.plans.alerting import AlertMonitor
from celltally.plans.summaries import DailySummaries
from celltally.queries.catalog import QUERIES
from celltally.selection import FIELD_COLUMNS, Selection
from celltally.sources.outputs import export_csv, publish_sections
from celltally.sources.star import Star


def _build_tower_table(star: Star, selection: Selection) -> DataFrame:
    return network.tower_table(usage.tower_usage(star, selection))


def _build_subscriber_table(star: Star, selection: Selection) -> DataFrame:
    return customers.subscriber_table(usage.subscriber_usage(star, selection))


_REPORTS = {
    "network-dashboard": reports.network_dashboard,
    "customer-dashboard": reports.customer_dashboard,
    "network": reports.network_report,
    "customer": reports.customer_report,
    "full": reports.full_refresh,
}
_REPORT_OPTIONS = {"network": ("grain",), "full": ("grain", "pinned")}
_EXPORTS = {
    "summary": reports.executive_summary,
    "towers": _build_tower_table,
    "subscribers": _build_subscriber_table,
}


def json_selection(text: str) -> Selection:
    return Selection(**json.loads(text))


def _resolve_star_and_selection(
    spark: SparkSession, args: Namespace
) -> tuple[Star, Selection]:
    fields = {field: getattr(args, field) for field in FIELD_COLUMNS}
    return open_warehouse(spark, args).star(), Selection(
        args.date_from, args.date_to, **fields
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Write every section of a dashboard or report as Parquet, overwriting previous output."""
    options = {name: getattr(args, name) for name in _REPORT_OPTIONS.get(args.name, ())}
    publish_sections(
        _REPORTS[args.name](*_resolve_star_and_selection(spark, args), **options),
        args.output,
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the executive summary, all towers or the top subscribers as CSV."""
    export_csv(
        _EXPORTS[args.name](*_resolve_star_and_selection(spark, args)), args.output
    )


def cross_analysis(spark: SparkSession, args: Namespace) -> None:
    """Show or export a measure for the top values of one field, optionally split by another."""
    star, selection = _resolve_star_and_selection(spark, args)
    spec = cross.CrossAnalysisSpec(args.dimension, args.split, args.measure, args.limit)
    if args.csv:
        reports.export_cross_analysis(star, spec, selection, args.csv)
    elif spec.split == "subscriber":
        raise ValueError(
            "a split by subscriber is too long to print; name a folder with --csv"
        )
    else:
        print_rows(
            cross.cross_analysis(star, spec, selection).orderBy(
                "rank_no", "series_value"
            )
        )


def drill(spark: SparkSession, args: Namespace) -> None:
    """Drill down into the top value at each level of a drill path."""
    star, selection = _resolve_star_and_selection(spark, args)
    print_rows(
        cross.drill(star, args.path, args.measure, selection).orderBy(
            "level_no", "rank_no"
        )
    )


def filter_states(spark: SparkSession, args: Namespace) -> None:
    """Show which filter values are selected, possible or excluded."""
    print_rows(
        filters.value_states(*_resolve_star_and_selection(spark, args)).orderBy(
            "field_name", "field_value"
        )
    )


def find(spark: SparkSession, args: Namespace) -> None:
    """Search the values of all filter fields, or the ids of towers or subscribers."""
    star, selection = _resolve_star_and_selection(spark, args)
    options = {} if args.limit is None else {"limit": args.limit}
    if args.field:
        matches = search.search_values(
            star, args.field, args.text, selection, **options
        )
    else:
        matches = search.smart_search(star, [args.text], selection, **options)
    print_rows(matches.orderBy("rank_no"))


def check_alerts(spark: SparkSession, args: Namespace) -> None:
    """Evaluate alert rules per hour or over the whole selection, and show those that fired."""
    rules = read_rules(spark, args)
    if args.state:
        star, selection = _resolve_star_and_selection(spark, args)
        print_rows(
            AlertMonitor(spark, args.state)
            .check(star, rules, selection)
            .orderBy("rule_id")
        )
        return
    checks = alerts.flag_fired_rules(
        alerts.hourly_metrics(*_resolve_star_and_selection(spark, args)),
        rules,
        "hour_utc",
    )
    print_rows(
        checks.filter("fired").drop("triggered", "fired").orderBy("hour_utc", "rule_id")
    )


def reach(spark: SparkSession, args: Namespace) -> None:
    """Estimate distinct subscribers for a date range and regions, without a fact table scan."""
    summaries = DailySummaries(spark, open_warehouse(spark, args).summaries_path)
    selection = Selection(args.date_from, args.date_to, region=args.region)
    print_rows(sketches.selection_subscribers(summaries.read(), selection))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of tables and write its result as Parquet."""
    QUERIES[args.name](spark, args.tables).write.parquet(args.output)


def _add_selection_command(subparsers, name: str, handler: Command) -> ArgumentParser:
    parser = add_command(subparsers, name, handler)
    add_date_range_arguments(parser)
    for field in FIELD_COLUMNS:
        option = f"--{field.replace('_', '-')}"
        parser.add_argument(
            option, action="append", help="repeat it to select several values"
        )
    return parser


def add_commands(subparsers) -> None:
    parser = _add_selection_command(subparsers, "report", report)
    parser.add_argument("name", choices=_REPORTS)
    parser.add_argument("output", help="the folder for the sections")
    parser.add_argument(
        "--grain", choices=GRAIN_SECONDS, default="hour", help="of traffic trends"
    )
    parser.add_argument(
        "--pinned",
        type=json_selection,
        help='for full to compare with, like {"region": "North"}',
    )

    parser = _add_selection_command(subparsers, "export", export)
    parser.add_argument("name", choices=_EXPORTS)
    parser.add_argument("output", help="a folder that doesn't exist yet")

    parser = _add_selection_command(subparsers, "cross", cross_analysis)
    parser.add_argument("--dimension", choices=FIELD_COLUMNS, default="region")
    parser.add_argument("--split", choices=FIELD_COLUMNS)
    parser.add_argument("--measure", choices=cross.MEASURES, default="events")
    parser.add_argument("--limit", type=int, default=cross.DEFAULT_LIMIT)
    parser.add_argument("--csv", help="export to this new folder instead of printing")

    parser = _add_selection_command(subparsers, "drill", drill)
    parser.add_argument("path", choices=cross.DRILL_PATHS)
    parser.add_argument("--measure", choices=cross.MEASURES, default="events")

    _add_selection_command(subparsers, "filters", filter_states)

    parser = _add_selection_command(subparsers, "search", find)
    parser.add_argument("text")
    parser.add_argument("--field", choices=search.SEARCHED_FIELDS)
    parser.add_argument(
        "--limit", type=int, help="by default 12, or 30 within one field"
    )

    parser = _add_selection_command(subparsers, "alerts", check_alerts)
    parser.add_argument("rules", help="a Parquet file or folder of alert rules")
    parser.add_argument(
        "--state",
        help="check the whole selection, and keep the rules' states in this folder",
    )

    parser = add_command(subparsers, "reach", reach)
    add_date_range_arguments(parser)
    parser.add_argument(
        "--region", action="append", help="repeat it to select several values"
    )

    parser = add_command(subparsers, "query", query, warehouse=False)
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    parser.add_argument("tables", help="a folder of <name>.parquet tables")
    parser.add_argument("output", help="a folder that doesn't exist yet")
