"""CLI entry point for `python -m lakescope` and `spark-submit lakescope/__main__.py`."""

from lakescope.cli import main

if __name__ == "__main__":
    main()
