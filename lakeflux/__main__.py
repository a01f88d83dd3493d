"""CLI entry point for `python -m lakeflux` and `spark-submit`."""

from lakeflux.cli import main

if __name__ == "__main__":
    main()
