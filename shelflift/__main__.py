"""Entry point for ``python -m shelflift``."""

import sys

from shelflift.cli import main

if __name__ == "__main__":
    sys.exit(main())
