"""Entry point for ``python -m flaresight`` and ``spark-submit``."""

import sys

from flaresight.cli import main

if __name__ == "__main__":
    sys.exit(main())
