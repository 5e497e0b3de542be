"""CLI entry point for ``python -m tillsight`` and ``spark-submit tillsight/__main__.py``."""

import sys

from tillsight.cli import main

if __name__ == "__main__":
    sys.exit(main())
