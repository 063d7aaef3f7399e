"""CLI entry point for `python -m shelfwork` and `spark-submit`."""

from shelfwork.cli import main

if __name__ == "__main__":
    main()
