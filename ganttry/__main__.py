"""CLI entry point for `python -m ganttry` and spark-submit."""

from ganttry.cli import main

main()
