"""CLI entry point for ``python -m quintal`` and ``spark-submit``."""

import sys

from quintal.cli import main

sys.exit(main())
