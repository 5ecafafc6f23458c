"""Sales, forecast, plan and inventory analytics for a multi-brand retailer, on Apache Spark."""

import sys

from pyspark import cloudpickle

from brandledger.settings import Settings

__all__ = ["Settings"]

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
