"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; :mod:`.jobs` holds the
runnable jobs that read ``documents`` and the tables beside it from a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
