"""Run a corpus report on a data directory: python -m dutyfree.llm <report> --data <folder>."""

import argparse
from collections.abc import Sequence

from dutyfree.llm.queries import REPORTS
from dutyfree.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="dutyfree.llm", description="Reports on a corpus of training documents."
    )
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as <name>.parquet",
    )
    parser.add_argument(
        "--output",
        help="new Parquet folder for the result (default: print its first rows)",
    )
    args = parser.parse_args(argv)
    result = reports[args.report](build_session(f"dutyfree {args.report}"), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
