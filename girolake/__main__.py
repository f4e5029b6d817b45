"""Entry point for ``python -m girolake``; this file can also be passed to ``spark-submit``."""

import sys

from girolake.cli import main

sys.exit(main())
