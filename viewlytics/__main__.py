"""CLI entry point for ``python -m viewlytics`` and ``spark-submit``."""

from viewlytics.cli import main

if __name__ == "__main__":
    main()
