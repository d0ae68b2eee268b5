"""Entry point for `python -m sensorlake` and for `spark-submit`."""

import sys

from sensorlake.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
