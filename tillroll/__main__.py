"""`python -m tillroll <job> <folder>`: see tillroll.cli."""

import sys

from tillroll.cli import main

sys.exit(main())
