"""CLI entry point for ``python -m pulsemart`` and ``spark-submit``."""

from pulsemart.cli import main

main()
