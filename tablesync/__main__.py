"""CLI entry point. Run `python -m tablesync`, or pass this file to spark-submit."""

import sys

from tablesync.cli import main

if __name__ == "__main__":
    sys.exit(main())
