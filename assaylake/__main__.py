"""Entry point for ``python -m assaylake`` and ``spark-submit``."""

import sys

from assaylake.cli import main

if __name__ == "__main__":
    sys.exit(main())
