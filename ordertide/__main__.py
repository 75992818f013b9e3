"""``python -m ordertide``: run one job over a data folder."""

import sys

from .cli import main

sys.exit(main())
