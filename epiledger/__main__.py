"""CLI entry point for `python -m epiledger` and `spark-submit`."""

from epiledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
