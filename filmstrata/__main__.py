"""CLI entry point for ``python -m filmstrata`` and ``spark-submit``."""

from filmstrata.cli import main

if __name__ == "__main__":
    main()
