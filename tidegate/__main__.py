"""CLI entry point for ``python -m tidegate``."""

import sys

from tidegate.cli import main

if __name__ == "__main__":
    sys.exit(main())
