"""Entry point for ``python -m skyledger``."""

import sys

from skyledger.cli import main

sys.exit(main())
