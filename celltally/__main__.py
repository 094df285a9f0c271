"""CLI entry point, for `python -m celltally` or as the spark-submit application file."""

import sys

from celltally.cli import main

if __name__ == "__main__":
    sys.exit(main())
