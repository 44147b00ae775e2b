"""CLI entry point for `python -m faregate` and `spark-submit faregate/__main__.py`."""

import sys

from faregate.cli import main

sys.exit(main())
