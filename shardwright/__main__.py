"""CLI entry point for `python -m shardwright` and `spark-submit`."""

import sys

from shardwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
