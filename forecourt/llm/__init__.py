"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import forecourt

# Pickle the library's code by value with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(forecourt)
