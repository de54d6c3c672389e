"""Entry point for `python -m paystrata` and for spark-submit."""

import sys

from paystrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
