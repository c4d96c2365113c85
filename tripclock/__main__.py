"""Run ``python -m tripclock --help`` to list the commands. Also works with ``spark-submit``."""

import sys

from tripclock.cli import main

if __name__ == "__main__":
    sys.exit(main())
