"""CLI entry point. Run with ``python -m filingmill`` or pass this file to ``spark-submit``."""

import sys

from filingmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
