"""Command-line entry point: ``python -m demandyard --help``."""

import sys

from demandyard.cli import main

sys.exit(main())
