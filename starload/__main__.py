"""Entry point for ``python -m starload`` and ``spark-submit``."""

import sys

from starload.cli import main

sys.exit(main())
