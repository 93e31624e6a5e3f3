"""Command-line entry point for `python -m forecourt`."""

import sys

from forecourt.cli import main

if __name__ == "__main__":
    sys.exit(main())
