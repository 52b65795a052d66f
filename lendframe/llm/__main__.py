"""Run a corpus job from the command line: ``python -m lendframe.llm JOB DATA_DIR [options]``."""

import sys

from lendframe.cli import main
from lendframe.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
