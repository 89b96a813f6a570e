"""Text corpus preparation for language model training: filtering, deduplication and output.

Operators are DataFrame transformations; `jobs` applies them to the tables in a data directory.
"""

from pyspark import cloudpickle

import shoptrail

# Pickle the library by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(shoptrail)
