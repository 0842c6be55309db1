"""CLI entry point for `python -m courtcast` and spark-submit."""

import sys

from courtcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
