"""Entry point for ``python -m tallybook`` and ``spark-submit``."""

import sys

from tallybook.cli import main

sys.exit(main())
