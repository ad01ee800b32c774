"""Entry point for ``python -m echofall`` and ``spark-submit``."""

import sys

from echofall.cli import main

if __name__ == "__main__":
    sys.exit(main())
