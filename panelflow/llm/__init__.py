"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Nothing
else in the library depends on this subpackage. Code that runs on executors is pickled by value and
shipped with each job, so it must not reference the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
