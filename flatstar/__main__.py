"""CLI entry point for `python -m flatstar` and `spark-submit`."""

import sys

from flatstar.cli import main

if __name__ == "__main__":
    sys.exit(main())
