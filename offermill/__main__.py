"""CLI entry point for ``python -m offermill`` and ``spark-submit``."""

import sys

from offermill.cli import main

if __name__ == "__main__":
    sys.exit(main())
