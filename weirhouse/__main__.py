"""CLI entry point for ``python -m weirhouse`` and ``spark-submit``."""

from weirhouse.cli import main

if __name__ == "__main__":
    main()
