"""CLI entry point: run ``python -m plantseries``, or pass this file to ``spark-submit``."""

from plantseries.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
