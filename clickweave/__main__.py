"""Entry point for ``python -m clickweave`` and for spark-submit."""

import sys

from clickweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
