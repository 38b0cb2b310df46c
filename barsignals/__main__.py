"""Entry point for ``python -m barsignals`` and for ``spark-submit``."""

import sys

from barsignals.cli import main

if __name__ == "__main__":
    sys.exit(main())
