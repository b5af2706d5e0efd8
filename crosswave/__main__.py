"""CLI entry point for ``python -m crosswave`` and ``spark-submit``."""

import sys

from crosswave.cli import main

if __name__ == "__main__":
    sys.exit(main())
