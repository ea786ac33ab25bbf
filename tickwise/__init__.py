"""tickwise: market time-series analytics on Spark.

Incremental ingestion of price, market-cap and volume data (batch and
streaming), per-series technical indicators, MLlib direction models, and the
monitoring checks that decide when to retrain them.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers may not have this package on their path (for example when it
# is used from a source checkout). Pickling its functions by value ships the
# code of pandas UDFs and grouped-map functions with the tasks that run them.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
