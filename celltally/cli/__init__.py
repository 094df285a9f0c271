"""Load and analyse mobile-network usage with Spark.

Results are printed as JSON lines. The exit status is 0 on success, 1 if an interval failed to load
or to pass the quality gate, and 2 if the request was invalid.
"""

import argparse
import logging
from collections.abc import Sequence

from celltally.cli import analysis, jobs, monitoring
from celltally.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="celltally", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    jobs.add_commands(subparsers)
    monitoring.add_commands(subparsers)
    analysis.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("celltally").setLevel(logging.INFO)
    try:
        return args.run(build_session(args.master), args) or 0
    except ValueError as error:
        parser.error(str(error))
