"""Session, image and revenue analytics for photo kiosks, built on PySpark.

``functions``    shared SQL expressions for timestamps, sums, text and JSON
``operators``    DataFrame transformations
``forecasting``  random forest forecasts of daily metrics
``sources``      readers, writers and persisted tables
``plans``        batch ETL jobs
``streaming``    streaming jobs that update tables as feeds arrive
``queries``      predefined queries that run the above on a directory of tables
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers that run on executors are serialized with their tasks
# and this package does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
