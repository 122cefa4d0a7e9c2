"""Entry point for ``python -m haulsheet`` and ``spark-submit``."""

import sys

from haulsheet.cli import main

if __name__ == "__main__":
    sys.exit(main())
