"""Entry point for `python -m knockwatch` and for spark-submit."""

import sys

from knockwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
