"""Entry point for ``python -m fareline`` and ``spark-submit``."""

import sys

from fareline.cli import main

if __name__ == "__main__":
    sys.exit(main())
