"""CLI entry point for `python -m keelsync` and `spark-submit`."""

import sys

from keelsync.cli import main

if __name__ == "__main__":
    sys.exit(main())
