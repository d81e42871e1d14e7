"""CLI entry point for `python -m dutyfree` and spark-submit."""

from dutyfree.cli import main

main()
