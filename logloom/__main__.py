"""``python -m logloom JOB --tables DIR``: run one job (see ``logloom.cli``)."""

import sys

from logloom.cli import main

sys.exit(main())
