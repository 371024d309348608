"""CLI entry point for ``python -m accessgov`` and ``spark-submit``."""

import sys

from accessgov.cli import main

if __name__ == "__main__":
    sys.exit(main())
