"""CLI entry point for ``python -m kiosklens`` and ``spark-submit``."""

from kiosklens.cli import main

if __name__ == "__main__":
    main()
