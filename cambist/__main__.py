"""Run the CLI with ``python -m cambist`` or ``spark-submit``."""

import sys

from cambist.cli import main

if __name__ == "__main__":
    sys.exit(main())
