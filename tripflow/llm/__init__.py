"""Operators that turn a crawl into training data for language models.

Each module holds one operator with its own interface; ``queries`` applies them
to the tables of a data folder.  Functions that run on executors are sent by
value, so executors need numpy, pyarrow and xxhash but not this package.
"""

import sys

from tripflow.functions.python import ship_by_value

ship_by_value(sys.modules[__name__])
