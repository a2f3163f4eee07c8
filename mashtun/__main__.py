"""Entry point for `python -m mashtun` and `spark-submit`."""

import sys

from mashtun.cli import main

if __name__ == "__main__":
    sys.exit(main())
