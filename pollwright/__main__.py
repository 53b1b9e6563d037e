"""CLI entry point for ``python -m pollwright``."""

import sys

from pollwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
