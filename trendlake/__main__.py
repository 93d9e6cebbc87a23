"""CLI entry point for `python -m trendlake` and `spark-submit trendlake/__main__.py`."""

from trendlake.cli import main

if __name__ == "__main__":
    main()
