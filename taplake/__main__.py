"""CLI entry point for ``python -m taplake`` and ``spark-submit``."""

import sys

from taplake.cli import main

sys.exit(main())
