"""CLI entry point for ``python -m cellstrata`` and ``spark-submit``."""

import sys

from cellstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
