"""Run a corpus query from the command line: ``python -m tallyhouse.llm --help``."""

import sys

from tallyhouse.cli import main
from tallyhouse.llm.queries import QUERIES

if __name__ == "__main__":
    sys.exit(main(functions=QUERIES))
