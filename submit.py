"""Entry point for ``spark-submit``. Takes the same arguments as ``python -m tallyhouse``."""

import sys

from tallyhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
