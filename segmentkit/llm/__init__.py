"""Training-data operators: filtering, deduplication, scanning, mixing, packing and search.

Each module holds one operator with its general interface and, below it, the job that runs
it over a folder of tables as ``job(spark, data_dir) -> DataFrame``.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with the job, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
