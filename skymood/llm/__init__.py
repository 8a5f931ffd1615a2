"""Operators that prepare documents and vectors as training data for language models.

Their Python functions travel to the executors with each task, so the
package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
