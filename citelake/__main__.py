"""CLI entry point for ``python -m citelake`` and spark-submit."""

import sys

from citelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
