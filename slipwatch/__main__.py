"""CLI entry point for ``python -m slipwatch`` and ``spark-submit``."""

from slipwatch.cli import main

if __name__ == "__main__":
    main()
