"""Entry point for ``python -m tieout``; see ``tieout.cli``."""

import sys

from tieout.cli import main

if __name__ == "__main__":
    sys.exit(main())
