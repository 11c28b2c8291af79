"""verdant: data validation, drift analysis and classifier evaluation on Spark.

Every operator takes DataFrames and returns DataFrames, so checks, drift tests,
profiles and model metrics run as ordinary Spark jobs and their results are
tables that can be stored, queried or used to gate a pipeline.
"""

import sys

from pyspark import cloudpickle

# Python functions shipped to executors (pandas UDFs, grouped maps) are pickled by
# value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
