"""Entry point for ``python -m trialweave``."""

import sys

from trialweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
