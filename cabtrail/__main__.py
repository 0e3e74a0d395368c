"""CLI entry point for ``python -m cabtrail`` and ``spark-submit``."""

import sys

from cabtrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
