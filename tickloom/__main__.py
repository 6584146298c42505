"""Entry point for `python -m tickloom` and `spark-submit`."""

import sys

from tickloom.cli import main

sys.exit(main())
