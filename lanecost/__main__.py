"""Entry point for ``python -m lanecost`` and ``spark-submit``."""

import sys

from lanecost.cli import main

sys.exit(main())
