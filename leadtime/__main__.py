"""CLI entry point for ``python -m leadtime`` and ``spark-submit``."""

from leadtime.cli import main

if __name__ == "__main__":
    main()
