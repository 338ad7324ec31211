"""Operators for preparing text corpora: filtering, near-duplicate joins, secrets, packing, tokens, page text.

Every operator takes DataFrames and returns DataFrames.  Functions of this
package that run inside Python workers are pickled by value, so workers do not
need the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
