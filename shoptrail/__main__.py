"""CLI entry point. Run ``python -m shoptrail`` or pass this file to spark-submit."""

import sys

from shoptrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
