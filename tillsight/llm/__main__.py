"""Command-line entry point for running the corpus jobs with ``python -m tillsight.llm``."""

import sys

from tillsight.cli import main
from tillsight.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
