"""Operators that prepare text corpora for training language models.

Task-side functions of this package are sent to the Python workers by value, so the
executors need no installed copy of it.
"""

import sys

from barlake.session import ship_to_workers

ship_to_workers(sys.modules[__name__])
