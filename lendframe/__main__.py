"""Entry point for ``python -m lendframe`` and ``spark-submit``."""

import sys

from lendframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
