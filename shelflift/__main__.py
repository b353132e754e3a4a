"""CLI entry point for ``python -m shelflift`` and ``spark-submit``."""

import sys

from shelflift.cli import main

if __name__ == "__main__":
    sys.exit(main())
