"""Run the CLI with ``python -m tillflow`` or ``spark-submit tillflow/__main__.py``."""

import sys

from tillflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
