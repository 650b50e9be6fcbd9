"""Entry point for ``python -m tidewharf`` and ``spark-submit``."""

import sys

from tidewharf.cli import main

if __name__ == "__main__":
    sys.exit(main())
