"""CLI entry point. Also works with ``spark-submit``."""

import sys

from starloom.cli import main

sys.exit(main())
