"""``python -m storepulse``: see :mod:`storepulse.cli`."""

import sys

from storepulse.cli import main

sys.exit(main())
