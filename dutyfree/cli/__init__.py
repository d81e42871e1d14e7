"""Command-line interface with one subcommand per job. The caller handles scheduling and retries."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from dutyfree.cli.commands import COMMANDS
from dutyfree.cli.options import OPTIONS, Run
from dutyfree.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dutyfree", description="Spark jobs for flight records and shop visits."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, option_groups) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for group in option_groups:
            for flag, settings in OPTIONS[group].items():
                subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Streaming commands block until the query is stopped or its trigger completes."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dutyfree").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    result = handler(Run(build_session(f"dutyfree {args.command}"), args))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
