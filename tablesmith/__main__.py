"""CLI entry point for ``python -m tablesmith`` and ``spark-submit tablesmith/__main__.py``."""

from tablesmith.cli import main

main()
